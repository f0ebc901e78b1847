"""Judge URLs by block and allow rules on hosts and paths.

A URL is expanded into every pair of a host suffix and a path prefix, as a rule
could name it, and each pair is hashed. Pairs and rules meet in an equi-join on
a short prefix of the hash; the full digest then confirms the match, and the
longest rule that fits decides. The rules may be many millions: they are joined
like any other table, and sent to all tasks only when Spark finds them small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.common import free_name

PREFIX_DIGITS = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DEFAULT_VERDICT = "allow"


def url_host(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?` or `#`, A to Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to `?` or `#`; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit(" "), path), 256)


def expressions(host: Column, path: Column, lengths: Column) -> Column:
    """Digests of all pairs of a host suffix and a path prefix.

    Suffixes start at the host's labels; prefixes have the distinct `lengths`
    that rule paths have. An empty host or path has no pair, as no rule fits it.
    """
    labels = F.split(host, r"\.")
    suffixes = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    prefixes = F.transform(F.filter(lengths, lambda n: n <= F.length(path)), lambda n: F.substring(path, 1, n))
    pairs = F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: _digest(s, p))))
    return F.when((host != "") & (path != ""), pairs).otherwise(F.array().cast("array<string>"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Add host, path, rule and verdict to `pages`; columns of these names are replaced.

    `rules` has host, path (from its first slash) and verdict. A rule fits its
    host and all subdomains when the URL's path starts with the rule's, at a
    slash or not. The longest rule wins, of equally long ones that with the
    longer host, then a block.
    URLs that no rule fits, null and malformed ones included, are allowed.

    Each distinct URL is matched once, however many pages share it.
    """
    key, best = free_name(pages, "judged_url"), free_name(pages, "best_rule")
    known = rules.select(
        F.concat("host", "path").alias("rule"), "verdict", F.length("host").alias("host_length"),
        _digest(F.col("host"), F.col("path")).alias("rule_digest"))
    known = known.withColumn("short", F.substring("rule_digest", 1, PREFIX_DIGITS))
    # One row, as paths have few distinct lengths however many rules there are.
    lengths = rules.where(F.col("path").startswith("/")).agg(F.collect_set(F.length("path")).alias("lengths"))
    urls = (pages.where(F.col(url).isNotNull()).select(F.col(url).alias(key)).distinct()
            .withColumn("host", url_host(F.col(key))).withColumn("path", url_path(F.col(key)))
            .crossJoin(F.broadcast(lengths))
            .select(key, F.explode(expressions(F.col("host"), F.col("path"), F.col("lengths"))).alias("digest"))
            .withColumn("short", F.substring("digest", 1, PREFIX_DIGITS)))
    rank = F.struct(F.length("rule"), "host_length", F.col("verdict") == "block", "rule")
    found = (urls.join(known, "short").where("digest = rule_digest")
             .groupBy(key).agg(F.max_by(F.struct("rule", "verdict"), rank).alias(best)))
    others = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    return (pages.select(*others).join(found, F.col(url) == F.col(key), "left")
            .select(*others, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"),
                    F.col(best)["rule"].alias("rule"), F.coalesce(F.col(best)["verdict"], F.lit(DEFAULT_VERDICT)).alias("verdict")))
