"""Write web pages to Zstandard-compressed WARC archives, and read such archives.

An archive starts with a skippable frame that holds a compression dictionary;
every record after it is a frame of its own, so a reader can begin at any
record whose offset it knows. Pages with equal payloads are stored once: the
others are revisit records that name the record holding the payload.

Spark's text writer makes the files, one for each task, and so commits all of
them or none. It ends each frame with an empty skippable frame, which every
Zstandard reader passes over. Reading streams each file through one task and
keeps one record in memory at a time.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from base64 import b32encode
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.llm.common import read_table, staged
from eventlake.session import new_run_dir

SKIPPABLE = range(0x184D2A50, 0x184D2A60)  # first numbers of skippable frames
DICTIONARY_FRAME = 0x184D2A5D
EMPTY_FRAME = "P*M\x18\0\0\0\0"  # a skippable frame without content
ID_PREFIX = "urn:page:"
SAMPLE_PAGES, SAMPLE_BYTES, DICTIONARY_BYTES = 500, 8192, 2**16
SPREAD = 64  # parts of a group of equal payloads, so that no group meets in one task
FED_BYTES, READ_BYTES, SENT_BYTES = 2**14, 2**20, 2**24
NEEDED_FIELDS = ("warc-record-id", "warc-date", "warc-type", "content-length")


def _sha1(payload: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(payload).digest()).decode()


def train_dictionary(pages: DataFrame, key: str = "page_id", payload: str = "html") -> bytes | None:
    """A dictionary made from the beginnings of 500 pages picked by hash; None when they are too few for one.

    It only makes records smaller; what they say doesn't depend on it.
    """
    import zstandard

    picked = [r[0] for r in pages.select(key).orderBy(F.xxhash64(key), key).limit(SAMPLE_PAGES).collect()]
    start = F.substring(F.encode(F.col(payload), "UTF-8"), 1, SAMPLE_BYTES)
    rows = pages.where(F.col(key).isin(picked)).select(start).limit(SAMPLE_PAGES).collect()
    samples = [bytes(r[0]) for r in rows if r[0]]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return None


def record(key: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record of an HTTP response. With `refers_to` it is a revisit, which leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<{ID_PREFIX}{key}>"), ("WARC-Date", date)]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe="%:/?#[]@!$&'()*+,;=~")))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<{ID_PREFIX}{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("WARC-Payload-Digest", digest), ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   min_revisit_bytes: int = 0, dictionary: bytes | None = None, date: dt.datetime | None = None) -> None:
    """Write one record for each row of `pages` to new archives in the folder `path`.

    Of rows with equal payloads of `min_revisit_bytes` or more, the one with the
    smallest key is a response and the others revisit it; rows that repeat that
    key and rows without a key are responses too. A null payload is empty, a
    null URL is left out, and characters that URLs can't hold are escaped.
    """
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.encode(F.col(payload), "UTF-8"), F.lit(b""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), body.alias("payload"))
    same, part = F.sha1("payload").alias("same"), F.pmod(F.xxhash64("key"), F.lit(SPREAD)).alias("part")

    # The smallest key of each payload held more than once, for each part of its group.
    of_payload = Window.partitionBy("same")
    firsts = (rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy(same, part)
              .agg(F.min("key").alias("first"), F.count("*").alias("n"))
              .select("same", "part", F.min("first").over(of_payload).alias("first"), F.sum("n").over(of_payload).alias("n"))
              .where("n > 1").drop("n"))
    rows = rows.select("*", same, part).join(staged(firsts, "shared-payloads"), ["same", "part"], "left")
    refers_to = F.when(F.col("first") < F.col("key"), F.col("first").cast("string"))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=known, write_checksum=True)
        frames = []
        if dictionary:
            frames.append(DICTIONARY_FRAME.to_bytes(4, "little") + len(dictionary).to_bytes(4, "little") + dictionary)
        for batch in batches:
            for name, link, content, earlier in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                frames.append(compressor.compress(record(name, link, content, _sha1(content), earlier, stamp)))
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])
            frames = []

    named = rows.select(F.coalesce(F.col("key").cast("string"), F.lit("")), "url", "payload", refers_to)
    named.mapInArrow(compress, "frame binary").select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME).text(path)


class Frame(NamedTuple):
    offset: int
    content: bytes
    problem: str | None = None


def frames(file: BinaryIO) -> Iterator[Frame]:
    """The decoded frames of an archive, read piece by piece; skippable ones are passed over.

    What can't be decoded ends the archive, with a last frame that names the problem.
    """
    import zstandard

    decompressor = zstandard.ZstdDecompressor()
    held, at, offset = b"", 0, 0

    def more(n: int) -> bytes:
        """The next `n` bytes, fewer at the end of the file."""
        nonlocal held, at
        while len(held) - at < n and (read := file.read(max(READ_BYTES, n))):
            held, at = held[at:] + read, 0
        return held[at:at + n]

    while head := more(8):
        start, kind = offset, int.from_bytes(head[:4], "little")
        if kind in SKIPPABLE:
            size = 8 + int.from_bytes(head[4:], "little")
            content = more(size)[8:]
            if len(head) < 8 or len(content) < size - 8:
                yield Frame(start, b"", "skippable frame is cut off")
                return
            if start == 0 and kind == DICTIONARY_FRAME:
                if content.startswith(b"\x28\xb5\x2f\xfd"):  # the dictionary may be compressed itself
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            at, offset = at + size, offset + size
            continue
        decoder, parts = decompressor.decompressobj(), []
        try:
            while not decoder.eof:
                fed = more(FED_BYTES)
                if not fed:
                    raise zstandard.ZstdError("frame is cut off")
                parts.append(decoder.decompress(fed))
                used = len(fed) - len(decoder.unused_data)
                at, offset = at + used, offset + used
        except zstandard.ZstdError as problem:
            yield Frame(start, b"", f"frame can't be decoded: {problem}")
            return
        yield Frame(start, b"".join(parts))


def parse(content: bytes) -> tuple[dict[str, str], bytes, str | None]:
    """Fields (names in lower case), payload and problem of the one record a frame must hold."""
    head, found, rest = content.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, colon, value in (line.partition(":") for line in lines) if colon}
    if not found or not version.startswith("WARC/1."):
        return {}, b"", "no WARC header"
    if len(fields) < len(lines):
        return fields, b"", "header line without a name, or a name given twice"
    if missing := [name for name in NEEDED_FIELDS if name not in fields]:
        return fields, b"", f"header lacks {missing[0]}"
    length = fields["content-length"]
    if not (length.isascii() and length.isdigit()) or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        return fields, b"", "record isn't as long as its header says"
    http, found, payload = rest[:-4].partition(b"\r\n\r\n")
    if not found and fields.get("content-type", "").startswith("application/http"):
        return fields, b"", "no end of the HTTP header"
    sizes = [line.partition(b":")[2].strip() for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    if sizes and sizes[0].isdigit():
        fields["payload-bytes"] = sizes[0].decode()
    if fields["warc-type"] != "revisit":
        if int(fields.get("payload-bytes", len(payload))) != len(payload):
            return fields, payload, "payload isn't as long as the HTTP header says"
        if fields.get("warc-payload-digest", _sha1(payload)) != _sha1(payload):
            return fields, payload, "payload doesn't have the digest that the header gives"
    return fields, payload, None


ARCHIVE_ROW = ("path string, offset long, record_id string, record_type string, target_uri string, date string, refers_to string, "
               "payload_digest string, payload_bytes long, payload binary, problem string")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the archives below `path`: where it lies, its fields and its payload.

    `payload_bytes` and `payload_digest` are those of the full payload, for
    revisits too. `problem` is null for records that are right. A file that
    can't be decoded further gives one row that says so, after the records
    before it. Executors open the files through Arrow.
    """
    names = [column.split()[0] for column in ARCHIVE_ROW.split(", ")]

    def rows(path: str) -> Iterator[tuple]:
        from pyarrow import fs

        store, name = fs.FileSystem.from_uri(path)
        with store.open_input_stream(name) as file:
            for frame in frames(file):
                fields, payload, problem = ({}, b"", frame.problem) if frame.problem else parse(frame.content)
                size = fields.get("payload-bytes")
                yield (path, frame.offset, fields.get("warc-record-id", "").strip("<>") or None, fields.get("warc-type"), fields.get("warc-target-uri"),
                       fields.get("warc-date"), fields.get("warc-refers-to", "").strip("<>") or None, fields.get("warc-payload-digest"),
                       int(size) if size else len(payload), payload, problem)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [{"long": pa.int64(), "binary": pa.binary()}.get(column.split()[1], pa.string()) for column in ARCHIVE_ROW.split(", ")]

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)], names)

        for batch in batches:
            for path in batch.column(0).to_pylist():
                found, size = [], 0
                for row in rows(path):
                    found.append(row)
                    size += 1000 + len(row[9])
                    if size > SENT_BYTES:
                        yield batch_of(found)
                        found, size = [], 0
                if found:
                    yield batch_of(found)

    # Only paths and lengths are read here. Spark deals the files to tasks by their lengths.
    files = spark.read.format("binaryFile").load(path).select(F.regexp_replace("path", "^file:/+", "file:///"))
    return files.mapInArrow(read, ARCHIVE_ROW)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and say, from the archives, how each of them is held."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    path = new_run_dir(spark, "web-archives")
    write_archives(pages, path, dictionary=train_dictionary(pages))

    def page(record_id: str):
        return F.replace(record_id, F.lit(ID_PREFIX), F.lit("")).try_cast("long")

    return read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", F.replace("payload_digest", F.lit("sha1:"), F.lit("")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"), "problem")
