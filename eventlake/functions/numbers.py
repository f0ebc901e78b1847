"""Numeric text to INT, SMALLINT and DECIMAL(10,2)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlake.schema import AMOUNT_BOUND

_WHOLE = r"^\s*[+-]?[0-9]+\s*$"


def to_whole(text: Column, spark_type: str) -> Column:
    """A whole number in range of `spark_type` ('int' or 'smallint'), spaces ignored; else null.

    Fractions, exponents and anything out of range give null.
    """
    return F.when(text.rlike(_WHOLE), F.trim(text).try_cast(spark_type))


def to_amount(text: Column) -> Column:
    """Amount rounded to cents, half away from zero, from the exact decimal text.

    Casting the text straight to two places rounds once, from the full value.
    NaN, infinities, non-numeric text and values of 10^8 or more give null.
    """
    cents = text.try_cast("decimal(38,2)")
    return F.when(F.abs(cents) < F.lit(AMOUNT_BOUND), cents.cast("decimal(10,2)"))
