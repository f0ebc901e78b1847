"""Find and mask personal data with patterns, checksums and context words.

Patterns propose spans; a checksum or range check confirms them; words just
before or after a match raise the score of all matches of its kind in the text,
so that one heading or remark speaks for a whole list or table. Emails, IPv4 addresses, payment cards and
international phone numbers are always kept once their check passes. Bank
account numbers must pass mod 97, and national ids, which carry no checksum,
are kept only when a context word lifts them over the threshold.

Everything is built-in Spark expressions on one row at a time: no shuffle, so
neither hot sources nor copies matter. A null text counts as empty and has no
spans; repeated rows each keep their own result.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.common import free_name, in_runs, once, read_table

CONTEXT_CHARS = 40
MIN_SCORE = 0.6
RUN = 64  # matches handled together


class Kind(NamedTuple):
    name: str
    pattern: str
    check: object  # matched text -> boolean column
    score: float  # of a match that passes its check
    context: str  # pattern of words that add 0.3 when they stand near a match
    always: bool  # kept whatever its score
    step: int = 0  # if set, the pattern takes only so many characters and looks ahead at the match, its group 1


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _n_digits_between(low: int, high: int):
    return lambda m: F.length(_digits(m)).between(low, high)


def luhn(match: Column) -> Column:
    """True when the digits of `match` pass the Luhn check."""
    backwards = F.split(F.reverse(_digits(match)), "")
    weighed = F.transform(backwards, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)))
    return F.aggregate(weighed, F.lit(0), lambda total, x: total + x) % 10 == 0


def mod97(match: Column) -> Column:
    """True when `match`, a bank account number with country code, leaves 1 modulo 97."""
    plain = F.regexp_replace(match, " ", "")
    turned = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))
    values = F.transform(F.split(turned, ""), lambda c: F.when(
        c >= "A", F.ascii(c) - 55).otherwise(F.ascii(c) - 48))
    return F.aggregate(values, F.lit(0), lambda rest, v: (rest * F.when(v > 9, 100).otherwise(10) + v) % 97) == 1


def _ip_parts(match: Column) -> Column:
    parts = F.transform(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
    return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.lpad(p, 3, "0") <= "255"))


# Countries by the length of their bank account numbers, spaces left out.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, codes in IBAN_LENGTHS.items())

# Possessive repeats, and starts only where a run of the first class starts (or
# where the last match ended), keep each search linear in the text's length
# without changing what the plain pattern finds.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.8, "mail|contact|write to", True),
    Kind("ip", r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _ip_parts, 0.6, r"\bip\b|address|host|server", True),
    # A run of 12 to 19 digits joined by single spaces or hyphens, whole.
    Kind("card", r"[0-9](?<![0-9][0-9])(?<![0-9][ -][0-9])(?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])", luhn, 0.7,
         "card|visa|credit|debit|payment", True),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _n_digits_between(9, 15), 0.6, "phone|call|tel|mobile|fax", True),
    # Of its country's length. A number may start inside a run that fails its check, so only the first four characters are taken.
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?=((?:{_IBAN})(?![A-Za-z0-9])))[A-Z0-9]{{4}}", mod97, 0.7,
         "iban|account|bank|konto", False, 4),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda m: ~m.startswith("000"), 0.4,
         r"\bssn\b|social security|national id", False),
)
BASE_KINDS = tuple(k.name for k in KINDS if k.always)

_SPAN = "struct<start:int,kind_no:int,end:int,score:double>"


def _spans(text: Column, found: Column, no: int, kind: Kind) -> Column:
    """Confirmed spans among the matches `found`, placed by the gaps between them."""
    gaps = F.split(text, kind.pattern, -1)
    pieces = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda gap, match: F.struct(
        gap.alias("gap"), match.alias("match")))

    def rest(i: Column) -> Column:
        """How much of the match before gap `i` stands in the gap."""
        return F.length(F.get(found, i - 1)) - kind.step if kind.step else F.lit(0)

    # What stands after the match before each gap, and before the match after it.
    near = F.transform(gaps, lambda gap, i: F.concat_ws(
        "\n", F.when(i > 0, F.substring(gap, rest(i) + 1, CONTEXT_CHARS)),
        F.when(i < F.size(found), F.substring(gap, -CONTEXT_CHARS, CONTEXT_CHARS))))
    score = F.lit(kind.score) + F.when(F.lower(F.array_join(near, "\n")).rlike(kind.context), 0.3).otherwise(0.0)
    score = score.alias("score")
    none = F.array().cast(f"array<{_SPAN}>")

    def step(piece: Column) -> Column:
        return F.length(piece["gap"]) + (F.lit(kind.step) if kind.step else F.length(piece["match"]))

    def add(so_far: Column, piece: Column, score: Column) -> Column:
        start = so_far["at"] + F.length(piece["gap"])
        keep = kind.check(piece["match"])
        if not kind.always:
            keep = keep & (score >= MIN_SCORE)
        span = F.struct(start.alias("start"), F.lit(no).alias("kind_no"), (start + F.length(piece["match"])).alias("end"), score.alias("score"))
        return F.struct((so_far["at"] + step(piece)).alias("at"),
                        F.when(keep, F.array_append(so_far["spans"], span.cast(_SPAN))).otherwise(so_far["spans"]).alias("spans"))

    def place(runs: Column, score: Column) -> Column:
        """Spans of all runs. A run's place is the sum of those before it, so no long array grows by one match at a time."""
        starts = F.aggregate(runs, F.array(F.lit(0)), lambda starts, run: F.array_append(
            starts, F.aggregate(run, F.element_at(starts, -1), lambda at, piece: at + step(piece))))
        return F.flatten(F.zip_with(runs, F.slice(starts, F.lit(1), F.size(runs)), lambda run, at: F.aggregate(
            run, F.struct(at.alias("at"), none.alias("spans")), lambda so_far, piece: add(so_far, piece, score), lambda s: s["spans"])))

    placed = once(F.struct(in_runs(pieces, RUN).alias("runs"), score), lambda held: place(held["runs"], held["score"]))
    return F.when(F.size(found) > 0, placed).otherwise(none)


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "spans") -> DataFrame:
    """Add the column `into`: spans of personal data in `text`, by start, then kind.

    A span is a struct of start and end (code points, end exclusive), kind and
    score. Columns of `docs` are kept; `into` replaces a column of that name.
    """
    given = docs.columns
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    work = docs.select(F.struct("*").alias("row"), body.alias("body"))
    work = work.select("row", "body", *[
        F.regexp_extract_all("body", F.lit(k.pattern), F.lit(1 if k.step else 0)).alias(f"found{i}") for i, k in enumerate(KINDS)])
    work = work.select("row", F.array_sort(F.concat(*[
        _spans(F.col("body"), F.col(f"found{i}"), i, k) for i, k in enumerate(KINDS)])).alias("found"))
    names = F.array(*[F.lit(k.name) for k in KINDS])
    spans = F.transform("found", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), names[s["kind_no"]].alias("kind"), s["score"].alias("score")))
    return work.select(*[F.col("row")[c].alias(c) for c in given if c != into], spans.alias(into))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace each span of personal data in `text` by its kind, like `[EMAIL]`.

    Overlapping spans give one mark, that of the first. Texts without personal
    data, null ones included, stay as they are, and so do all other columns.
    """
    at = free_name(docs, "found")
    body, found = F.col(f"`{text}`"), F.col(at)

    def ends(runs: Column) -> Column:
        """Where the text before each run of spans has been dealt with, and where all has."""
        return F.aggregate(runs, F.array(F.lit(0)), lambda ends, run: F.array_append(
            ends, F.aggregate(run, F.element_at(ends, -1), lambda at, span: F.greatest(at, span["end"]))))

    def mask(run: Column, begin: Column) -> Column:
        """The text from `begin` to the end of the run, masked; only this part of the text is searched for each span."""
        last = F.array_max(F.transform(run, lambda span: span["end"]))
        return once(F.substr(body, begin + 1, F.greatest(last - begin, F.lit(0))), lambda part: F.aggregate(
            run, F.struct(begin.alias("at"), F.array().cast("array<string>").alias("parts")), lambda so_far, span: F.struct(
                F.greatest(so_far["at"], span["end"]).alias("at"),
                F.when(span["start"] < so_far["at"], so_far["parts"]).otherwise(F.array_append(so_far["parts"], F.concat(
                    F.substr(part, so_far["at"] - begin + 1, span["start"] - so_far["at"]), F.lit("["), F.upper(span["kind"]), F.lit("]")))).alias("parts")),
            lambda s: F.array_join(s["parts"], "")))

    def joined(held: Column) -> Column:
        runs, ends = held["runs"], held["ends"]
        masked = F.zip_with(runs, F.slice(ends, F.lit(1), F.size(runs)), mask)
        return F.concat(F.array_join(masked, ""), F.substr(body, F.element_at(ends, -1) + 1))

    masked = once(in_runs(found, RUN), lambda runs: once(F.struct(runs.alias("runs"), ends(runs).alias("ends")), joined))
    return (find_personal_data(docs, text, at)
            .select(*[(F.when(F.size(found) > 0, masked).otherwise(body) if c == text else F.col(f"`{c}`")).alias(c)
                      for c in docs.columns]))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of the checked base kinds."""
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
        F.transform("spans", lambda s: F.round(s["score"], 2)).alias("scores"))
