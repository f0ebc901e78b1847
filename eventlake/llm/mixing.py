"""Mix sources to target weights by repeating or leaving out documents.

Each source gets a mean repetition rate that brings its share of the text to
the target. A document's number of copies is a Poisson draw with that mean,
found by inverting the distribution at a number hashed from the document and a
seed: the same input and seed always give the same mixture, however the rows
are partitioned or recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.common import free_name, read_table, staged

TEMPERATURE = 0.7


def source_rates(docs: DataFrame, temperature: float = TEMPERATURE, size_factor: float = 1.0,
                 source: str = "source", text: str = "text") -> DataFrame:
    """Mean copies per source (name, rate) for shares proportional to size ** temperature.

    Size is counted in characters, plus one per document, over all rows; null
    sources form one source. The mixture's expected size is `size_factor` times
    the input's.
    """
    length = F.length(F.coalesce(F.col(text), F.lit(""))) + 1
    sizes = docs.groupBy(F.col(source).alias("name")).agg(F.sum(length).cast("double").alias("size"))
    sizes = staged(sizes, "source-sizes")
    whole = sizes.agg(F.sum("size").alias("total"), F.sum(F.col("size") ** temperature).alias("weights"))  # one row
    return sizes.crossJoin(F.broadcast(whole)).select("name", (
        F.lit(size_factor) * F.col("size") ** (temperature - 1) * F.col("total") / F.col("weights")).alias("rate"))


def _cumulative(rate: Column) -> Column:
    """P(copies <= k) for k = 0, 1, ... far into the upper tail, summed from logarithms so that no rate underflows."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    return F.aggregate(
        F.sequence(F.lit(1), last),
        F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("upto")),
        lambda s, k: F.struct(
            (s["log_p"] + F.log(rate) - F.log(k.cast("double"))).alias("log_p"),
            F.array_append(s["upto"], F.element_at(s["upto"], -1) + F.exp(
                s["log_p"] + F.log(rate) - F.log(k.cast("double")))).alias("upto")),
        lambda s: s["upto"])


def mix(docs: DataFrame, rates: DataFrame, seed: int = 0, key: str = "doc_id", source: str = "source",
        text: str = "text", copy: str | None = None) -> DataFrame:
    """Repeat each document by its Poisson draw and deal all copies out in random order.

    `rates` has name and rate; a source it lacks is left out, a rate of zero
    too. The columns of `docs` are kept, and `copy`, if named, numbers a
    document's copies from 1 and replaces a column of that name. Texts are shuffled once, by a hash of document
    and copy, so neither a hot source nor a much repeated document gathers in
    one task.
    """
    number, place, name, upto = (free_name(docs, c) for c in ("copy_no", "place", "rate_name", "upto"))
    table = staged(rates.where("rate > 0").select(F.col("name").alias(name), _cumulative(F.col("rate")).alias(upto)),
                   "source-rates")
    drawn = F.xxhash64(F.lit(seed), F.col(key), F.col(text)).bitwiseAND(F.lit(2**53 - 1)) / F.lit(float(2**53))
    copies = F.size(F.filter(F.col(upto), lambda p: p <= F.lit(0.0) + F.col(place)))
    out = (docs.join(table, F.col(source).eqNullSafe(F.col(name)))
           .withColumn(place, drawn).withColumn(number, copies).where(F.col(number) > 0)
           .withColumn(number, F.explode(F.sequence(F.lit(1), F.col(number))))
           .withColumn(place, F.xxhash64(F.lit(seed + 1), F.col(key), F.col(number), F.col(text))))
    out = out.repartition(F.col(place)).sortWithinPartitions(place)
    return out.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != (copy or "").lower()], *([F.col(number).alias(copy)] if copy else []))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document repeated so that small sources gain weight, in random order, with its copy number."""
    docs = read_table(spark, tables_dir, "documents")
    return mix(docs, source_rates(docs), copy="copy")
