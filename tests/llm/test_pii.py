import re
import time

from eventlake.llm.pii import find_personal_data, mask_personal_data
from tests.llm.rows import ODD_TEXTS, documents

# All made up for the test.
TEXTS = [
    "write to a.b+c@d-e.example.org. or x@y", "a@b@c.de@f.gh a@b..c", "ip 10.0.0.1 and 256.1.1.1 1.2.3.4.5 001.002.003.004", "1.2.3", "9.9.9.9999",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112", "5500005555555559 4111  1111 1111 1111 00000000000000000000", "0000 0000 0000",
    "call +1 (555) 010-9999 or +123 +49 30 1234567890123456", "+1 555 010 99 99\n+44", "é🙂 a@b.cd 🙂 1.1.1.1",
    "IBAN GB82 WEST 1234 5698 7654 32 and GB82 WEST 1234 5698 7654 33", "ssn 123-45-6789", "no. 123-45-6789", "+" * 50 + "1" * 30,
]


def digits(match):
    return re.sub("[^0-9]", "", match)


def luhn(match):
    total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits(match))))
    return 12 <= len(digits(match)) <= 19 and total % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
}


def test_base_kinds_equal_plain_patterns(spark):
    texts = TEXTS + ODD_TEXTS
    rows = {r.doc_id: r.spans for r in find_personal_data(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        expected = {(m.start(), m.end(), kind) for kind, (pattern, check) in PLAIN.items()
                    for m in re.finditer(pattern, text or "") if check(m[0])}
        assert {(s.start, s.end, s.kind) for s in rows[i] if s.kind in PLAIN} == expected, text


def test_checksums_and_context_decide_on_other_kinds(spark):
    rows = {r.doc_id: [s.kind for s in r.spans] for r in find_personal_data(documents(spark, TEXTS)).collect()}
    assert rows[11].count("iban") == 1
    assert "national_id" in rows[12] and "national_id" not in rows[13]


def test_account_numbers_end_at_their_country_s_length(spark):
    # Account numbers made up for the test or known as examples.
    gb, de = "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"
    cases = {
        f"IBAN {gb} Please pay": [gb], f"Konto {de} Bank": [de], f"PAY {gb} PLEASE PAY NOW": [gb], f"{gb} {de} {gb}": [gb, de, gb],
        f"SE12 {de[:4]} {de[4:]} OK": [f"{de[:4]} {de[4:]}"], f"{de}0 {de}X {de}x x{de}": [], f"é🙂 {gb}, {de}.": [gb, de]}
    rows = find_personal_data(documents(spark, list(cases))).collect()
    assert {r.text: [r.text[s.start:s.end] for s in r.spans if s.kind == "iban"] for r in rows} == cases


def test_one_context_word_speaks_for_all_national_ids_of_a_text(spark):
    # Numbers made up for the test.
    ids = [f"{n}-45-6789" for n in range(123, 163)]
    far = " far away " * 5
    cases = {
        f"SSN {ids[0]}, {ids[1]}": 2, f"{ids[0]} (SSN)": 1, "SSN: " + ", ".join(ids): 40, "\n".join(ids) + "\nNational ids": 40,
        "name,ssn,town\n" + "\n".join(f"Name,{n},{far}" for n in ids): 40,
        f"{ids[0]}, {ids[1]}": 0, f"ssn{far}{ids[0]}{far}ssn": 0}
    rows = find_personal_data(documents(spark, list(cases))).collect()
    assert {r.text: [s.kind for s in r.spans].count("national_id") for r in rows} == cases


def test_masking_keeps_rows_columns_and_clean_texts(spark):
    docs = documents(spark, ["mail a@b.cd now", *ODD_TEXTS])
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert [r.text for r in masked.orderBy("doc_id").collect()] == ["mail [EMAIL] now", *ODD_TEXTS]
    assert {r.row for r in masked.collect()} == {"kept"}
    assert mask_personal_data(docs.limit(0)).count() == 0


def test_time_grows_with_the_number_of_matches(spark):
    # Addresses made up for the test; a fold that copies what it found before would take minutes.
    text = " ".join(f"10.{i // 250 % 250}.{i % 250}.7" for i in range(100_000))
    began = time.monotonic()
    docs = documents(spark, [text, "x 1.1.1.1 " * 130])
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).select("doc_id", "text").collect()}
    assert masked == {0: "[IP] " * 99_999 + "[IP]", 1: "x [IP] " * 130}
    spans = find_personal_data(docs).where("doc_id = 0").first().spans
    assert [(s.start, s.end) for s in spans if s.kind == "ip"] == [m.span() for m in re.finditer("[0-9.]+", text)]
    assert time.monotonic() - began < 60
