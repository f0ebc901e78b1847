"""Steps several operators share: reading tables, staged tables, component search."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.session import new_run_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores added until no column of `df` has it (whatever the case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def once(value: Column, use) -> Column:
    """`use(value)`, with `value` computed once however often `use` names it."""
    return F.transform(F.array(value), use)[0]


def in_runs(values: Column, length: int) -> Column:
    """An array cut into arrays of `length` values; the last may be shorter."""
    return once(values, lambda v: F.transform(
        F.when(F.size(v) > 0, F.sequence(F.lit(1), F.size(v), F.lit(length))).otherwise(F.array().cast("array<int>")), lambda i: F.slice(v, i, length)))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the cluster's shared folder and read it back.

    Cuts the lineage, so a lost executor costs a reread rather than the work
    above, and gives the optimizer the table's real size: Spark then broadcasts
    it in a join only when it is below the session's threshold.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_slices(batches: Iterator[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """The same rows in smaller frames, so that results larger than their texts take little memory at a time."""
    for batch in batches:
        for i in range(0, len(batch), rows):
            yield batch.iloc[i:i + rows]


def components(links: DataFrame) -> DataFrame:
    """Connected components of `links` (columns a, b): one row (node, root) per linked node.

    `root` is the smallest node of the component. Each pass moves every node's
    larger neighbours to its smallest one, then every node's smaller neighbours
    likewise, until the links form one star per component. That takes a number
    of passes that grows with the logarithm of the links. They stay
    distributed, and each pass is written to the shared folder.
    """
    def towards_least(edges: DataFrame, both_ways: bool) -> DataFrame:
        turned = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
        around = edges.unionByName(turned) if both_ways else edges
        least = around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        if both_ways:
            moved = turned.join(least, "a").select("b", "m")
        else:
            moved = edges.join(least, "a").select("b", "m").unionByName(least.select(F.col("a").alias("b"), "m"))
        return moved.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()

    edges = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct(), "links")
    before = state(edges)
    while True:
        edges = staged(towards_least(towards_least(edges, True), False), "links")
        now = state(edges)
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = now
