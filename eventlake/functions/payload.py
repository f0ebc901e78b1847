"""Strict JSON reading of raw payloads.

`from_json` with an all-text schema yields each key's value as text: strings
with escapes resolved, numbers and booleans as text, nested values as JSON.
It reads only the first value of the text, so whatever follows is checked
with a bracket fold.
A key given twice keeps its last value, as JSONB does. A separate corrupt
record column tells a payload that is no JSON object from an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.schema import PAYLOAD_KEYS

CORRUPT = "_corrupt_record"

PAYLOAD_TEXT_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in PAYLOAD_KEYS] + [T.StructField(CORRUPT, T.StringType())]
)

# Strict JSON: no NaN or Infinity literals, no single quotes, no comments.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}
STRICT_JSON_VALUES = {k: v for k, v in STRICT_JSON.items() if k != "columnNameOfCorruptRecord"}


def payload_struct(payload: Column) -> Column:
    """Struct of the thirteen keys as text (plus the corrupt record marker)."""
    return F.from_json(payload, PAYLOAD_TEXT_SCHEMA, STRICT_JSON)


def exact_amount(payload: Column, text: Column) -> Column:
    """`text`, the amount as read, or its exact decimal text when the payload writes a long number.

    The reader turns fractions into doubles, which would round twice. Only
    payloads with such a number are parsed again.
    """
    exact = F.from_json(payload, "amount decimal(38,28)", STRICT_JSON_VALUES)["amount"]
    return F.when(text.isNotNull() & payload.rlike(r'"amount"\s*:\s*[-0-9.eE+]{15}'), F.coalesce(exact.cast("string"), text)).otherwise(text)


def top_level(payload: Column) -> Column:
    """The members of a JSON object as text, with nested objects and lists left out.

    Innermost ones go first, once for each opening bracket at most. Strings are
    matched whole, so their brackets don't count.
    """
    body = F.btrim(payload, F.lit(" \t\r\n"))
    inner = body.substr(F.lit(2), F.length(body) - 2)
    string = r'"(?:[^"\\]|\\.)*+"'
    innermost = rf'({string})|[{{\[](?:[^{{}}\[\]"]|{string})*+[}}\]]'
    depth = F.regexp_count(inner, F.lit(r"[{\[]"))
    return F.when(depth == 0, inner).otherwise(F.aggregate(
        F.sequence(F.lit(1), F.greatest(depth, F.lit(1))), inner, lambda rest, _: F.regexp_replace(rest, innermost, "$1")))


def _closes_at_end(payload: Column) -> Column:
    """True when the first bracket opened closes at the last one, with none after.

    String literals are removed first (their brackets are text), then only
    brackets are kept and their depth is folded left to right: reaching depth
    0 before the last bracket means a second value or stray text follows.
    """
    # Unrolled and possessive, so long strings are matched in a loop, not by recursion.
    no_strings = F.regexp_replace(payload, r'"[^"\\]*+(?:\\.[^"\\]*+)*+"', "")
    brackets = F.split(F.regexp_replace(no_strings, r"[^{}\[\]]", ""), "")
    start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("seen"), F.lit(False).alias("early"))

    def step(acc: Column, ch: Column) -> Column:
        delta = F.when(ch.isin("{", "["), F.lit(1)).otherwise(F.lit(-1))
        return F.struct(
            (acc["depth"] + delta).alias("depth"),
            (acc["seen"] + 1).alias("seen"),
            (acc["early"] | ((acc["seen"] > 0) & (acc["depth"] == 0))).alias("early"),
        )

    return F.aggregate(brackets, start, step, lambda acc: ~acc["early"] & (acc["depth"] == 0))


def is_object(payload: Column, parsed: Column) -> Column:
    """True when the payload is exactly one JSON object under strict JSON.

    The parser stops after the first value, so text after the object's
    closing brace is caught apart: the payload must end with a brace, and
    the brace that opens it must close only there.
    """
    # With no brace between the first and last characters, the object's own
    # braces are those two and nothing can follow; only payloads with more
    # braces need the fold.
    body = F.btrim(payload, F.lit(" \t\r\n"))
    inner = F.substr(payload, F.lit(2), F.length(payload) - 2)
    return (
        parsed.isNotNull()
        & parsed[CORRUPT].isNull()
        & F.when(payload.startswith("{") & payload.endswith("}") & ~inner.contains("{") & ~inner.contains("}"), F.lit(True))
        .otherwise(body.startswith("{") & body.endswith("}") & _closes_at_end(payload))
    )
