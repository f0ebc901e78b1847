"""Quality rules per document, and a verdict on each document's host.

A document fails by itself when it is very short or mostly repeats itself. The
failures are then counted per host, each host's failure rate is shrunk towards
the corpus rate by a beta prior fitted to all hosts, and documents of a host
that fails far more often than not are rejected with it.

Null and empty texts have no words and fail. Documents without a host are
judged by themselves only. Repeated rows are judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.common import read_table, staged

WHITE_SPACE = r"[ \x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
MAX_HOST_FAILURE_RATE = 0.7
RESULTS = ("n_symbols", "n_words", "word_chars", "n_dup_lines", "n_repeat_words", "base_failed", "host_rate", "kept")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts the rules use, and `base_failed`, to the columns of `docs` other than `text` and the `RESULTS`.

    `n_repeat_words` counts the words inside windows of eight words that occur
    at least twice in the text. Windows are compared by 64-bit hash within one
    text. Only texts with a repeated hash go on to the sort that places equal
    windows side by side, so clean texts cost one hash per word.
    """
    others = [c for c in docs.columns if c != text and c.lower() not in RESULTS]
    kept = F.struct(*[F.col(f"`{c}`") for c in others], F.lit(0).alias("_")).alias("row")
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    work = docs.select(kept, body.alias("body")).select(
        "row", F.regexp_count("body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.filter(F.split("body", "\n"), lambda line: F.trim(F.translate(line, "\t\x0b\f\r", "    ")) != "").alias("lines"),
        F.filter(F.split("body", WHITE_SPACE + "+"), lambda w: w != "").alias("words"))
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    work = work.select(
        "row", "n_symbols", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        hashes.alias("hashes"))
    windows = F.when(F.col("n_words") >= WINDOW_WORDS, F.transform(
        F.sequence(F.lit(1), F.col("n_words").cast("int") - WINDOW_WORDS + 1),
        lambda i: F.xxhash64(F.slice("hashes", i, WINDOW_WORDS)))).otherwise(F.array().cast("array<bigint>"))
    counts = ["n_symbols", "n_words", "word_chars", "n_dup_lines"]
    work = work.select("row", *counts, windows.alias("windows"))
    placed = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))))
    work = work.select("row", *counts, placed.alias("placed"))
    twice = F.filter("placed", lambda w, i: (
        F.coalesce(F.get("placed", i - 1)["hash"] == w["hash"], F.lit(False))
        | F.coalesce(F.get("placed", i + 1)["hash"] == w["hash"], F.lit(False))))
    covered = F.aggregate(
        F.sort_array(F.transform(twice, lambda w: w["at"])),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
        lambda s, at: F.struct((at + WINDOW_WORDS).alias("end"),
                               (s["total"] + at + WINDOW_WORDS - F.greatest(at, s["end"])).alias("total")),
        lambda s: s["total"])
    repeated = F.coalesce(covered, F.lit(0)).cast("long")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (work.select("row", *counts, repeated.alias("n_repeat_words"))
            .select(*[F.col("row")[c].alias(c) for c in others],
                    *counts, "n_repeat_words", failed.alias("base_failed")))


def host_rates(measured: DataFrame, host: str) -> DataFrame:
    """Failure rate per host, shrunk by a beta prior whose mean and strength come from all hosts.

    The strength follows from how much more the hosts' rates vary than chance
    would make them: hosts that are all alike give a strong prior, so a small
    host needs much evidence to stand out.
    """
    hosts = (measured.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host"))
             .agg(F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed")))
    rate = F.col("failed") / F.col("n")
    prior = hosts.agg((F.sum("failed") / F.sum("n")).alias("mean"),
                      F.sum(F.col("n") * rate * rate).alias("squares"), F.sum("n").alias("total"),
                      F.count("*").alias("hosts"))
    chance = F.col("mean") * (1 - F.col("mean"))
    between = F.col("squares") / F.col("total") - F.col("mean") ** 2 - chance * F.col("hosts") / F.col("total")
    strength = F.least(F.greatest(chance / F.greatest(between, F.lit(1e-9)) - 1, F.lit(1.0)), F.lit(1000.0))
    prior = prior.select("mean", strength.alias("strength"))  # one row
    return hosts.crossJoin(F.broadcast(prior)).select("host", (
        (F.col("failed") + F.col("mean") * F.col("strength")) / (F.col("n") + F.col("strength"))).alias("host_rate"))


def judge(docs: DataFrame, host: str, text: str = "text") -> DataFrame:
    """`measure`, with `host_rate` and the final verdict `kept`; columns of `docs` named like a result are replaced.

    The measured counts, without the texts, are staged once: they feed both the
    host rates and the join back. The host table is staged too, so Spark sends
    it to all tasks only if it is small, and splits a hot host otherwise.
    """
    measured = staged(measure(docs, text), "quality-counts")
    hosts = staged(host_rates(measured, host), "quality-hosts")
    kept = ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= MAX_HOST_FAILURE_RATE)
    return (measured.join(hosts, measured[host] == hosts["host"], "left").drop(hosts["host"])
            .withColumn("kept", kept))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdicts for every document, taking its source as its host."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return judge(docs, "source").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate")
