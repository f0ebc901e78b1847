"""Exact percent shares, rounded half up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def share_percent(count: Column, total: Column, places: int = 2) -> Column:
    """100 * count / total rounded half up to `places` decimals, in exact integer arithmetic.

    Half-up rounding of 100 * c / n at 10^-p is the integral quotient of
    (2 * 100 * 10^p * c + n) by 2n, computed in LONG arithmetic, so no tie can
    move whatever the counts.
    """
    scale = 10 ** places
    num = count.cast("long") * F.lit(200 * scale) + total.cast("long")
    den = total.cast("long") * F.lit(2)
    return F.call_function("div", num, den).cast("double") / F.lit(float(scale))
