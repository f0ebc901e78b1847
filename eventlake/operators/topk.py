"""Exact top-k per group without sending a whole group to one task.

Ranking a group with one window puts every member of the group in one task; a
group holding a third of the data would then sort on one core. Here candidates
are first ranked inside salted sub-groups, keeping k per sub-group, and only
those k * salts candidates per group meet in the final ranking. A member of the
global top k is always in the top k of its own sub-group, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALTS = 64


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list,
    member_col: str,
    k: int,
    rank_col: str = "rank",
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Rows ranked 1..k within each group by `order_cols`, ties broken by the order given.

    `df` holds one row per (group, member); `member_col` is hashed for the salt.
    """
    salt = F.pmod(F.xxhash64(F.col(member_col)), F.lit(salts))
    local = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
    candidates = (
        df.withColumn("_salt", salt)
        .withColumn("_local_rank", F.row_number().over(local))
        .where(F.col("_local_rank") <= k)
        .drop("_salt", "_local_rank")
    )
    final = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return candidates.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
