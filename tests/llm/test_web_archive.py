import hashlib
import io
from base64 import b32encode

import pytest
import zstandard

from eventlake.llm.web_archive import DICTIONARY_FRAME, archived_pages, frames, parse, read_archives, record, train_dictionary, write_archives
from tests.conftest import tables

PAYLOADS = ["<p>a</p>", None, "", "<p>a</p>", "é🙂" * 5000, "<p>a</p>", "x\r\n\r\ny", "é🙂" * 5000]


def digest(payload):
    return b32encode(hashlib.sha1(payload).digest()).decode()


def pages(spark, payloads=PAYLOADS, urls=None):
    rows = [(100 - i, urls[i] if urls else f"http://example.org/{i}", p, "kept", "kept") for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, key string, payload string")


@pytest.mark.parametrize("least", [0, 1, 100])
def test_archives_give_back_all_payloads_and_revisit_equal_ones(spark, tmp_path, least):
    write_archives(pages(spark), str(tmp_path / "out"), min_revisit_bytes=least)
    found = {int(r.record_id.rpartition(":")[2]): r for r in read_archives(spark, str(tmp_path / "out")).collect()}
    assert len(found) == len(PAYLOADS)
    for i, payload in enumerate(PAYLOADS):
        body, row = (payload or "").encode(), found[100 - i]
        holder = min(100 - j for j, other in enumerate(PAYLOADS) if (other or "") == (payload or ""))
        repeats = holder != 100 - i and len(body) >= least
        assert (row.problem, row.payload_bytes, row.payload_digest) == (None, len(body), "sha1:" + digest(body))
        assert (row.record_type, row.refers_to) == (("revisit", f"urn:page:{holder}") if repeats else ("response", None))
        assert row.payload == (b"" if repeats else body)


def test_odd_urls_keys_and_empty_tables(spark, tmp_path):
    odd = pages(spark, ["a", "b", "c"], [None, "http://e.org/a b\r\nWARC-Type: x", "é"])
    odd = odd.unionByName(odd.selectExpr("cast(null as long) page_id", "url", "html", "key", "payload"))
    write_archives(odd, str(tmp_path / "odd"))
    rows = read_archives(spark, str(tmp_path / "odd")).collect()
    assert [r.problem for r in rows] == [None] * 6 and {r.record_type for r in rows} == {"response"}
    assert {r.target_uri for r in rows} == {None, "http://e.org/a%20b%0D%0AWARC-Type:%20x", "%C3%A9"}
    write_archives(odd.limit(0), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0


def test_dictionary_frames_are_used_and_broken_archives_reported(spark):
    held = train_dictionary(pages(spark, [f"<html><body><p>page {i} {i * i} of many</p></body></html>" * 9 for i in range(400)]))
    made = record("1", "u", b"text", "sha1:" + digest(b"text"), None, "2026-01-01T00:00:00Z")
    frame = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(held)).compress(made)
    for stored in (held, zstandard.ZstdCompressor().compress(held)):
        lead = DICTIONARY_FRAME.to_bytes(4, "little") + len(stored).to_bytes(4, "little") + stored
        assert [f.content for f in frames(io.BytesIO(lead + frame + frame))] == [made, made]
    # Archives broken on purpose: cut off, without the dictionary, not compressed.
    cut = list(frames(io.BytesIO(lead + frame + frame[:-5])))
    assert cut[0].content == made and cut[1].problem and len(cut) == 2
    assert [bool(f.problem) for f in frames(io.BytesIO(frame))] == [True]
    assert [bool(f.problem) for f in frames(io.BytesIO(made))] == [True]
    assert list(frames(io.BytesIO(b""))) == []
    assert parse(made)[1:] == (b"text", None)
    for broken in (made[:-1], made + b"x", made.replace(b"text", b"test"), made.replace(b"WARC-Date", b"Date"), made.replace(b"WARC/1.1", b"HTTP/1.1"), b""):
        assert parse(broken)[2], broken


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_all_pages_equal_plain_hashes(spark, scale):
    given = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(tables(scale) + "/pages.parquet").collect()}
    holders = {}
    for page in sorted(given):
        holders.setdefault(given[page], page)
    rows = {tuple(r) for r in archived_pages(spark, tables(scale)).collect()}
    assert rows == {(p, len(b), digest(b), *(("response", None) if holders[b] == p else ("revisit", holders[b])), None) for p, b in given.items()}
