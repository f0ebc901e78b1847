"""VARCHAR(n) limits: excess made only of spaces is cut, anything else breaks the limit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def over_length(text: Column, limit: int) -> Column:
    """True when the text is longer than `limit` characters beyond trailing spaces."""
    return (F.length(text) > limit) & (F.length(F.rtrim(text)) > limit)


def fit_length(text: Column, limit: int) -> Column:
    """The text, cut to `limit` characters when the excess is only spaces."""
    return F.when(F.length(text) > limit, F.substring(text, 1, limit)).otherwise(text)
