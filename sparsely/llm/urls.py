"""Judging URLs by rules for hosts and paths, through hashes of their expressions.

A URL is expanded into expressions: each suffix of its host, with each start of its
path that is as long as some rule's path. Rules and expressions meet by the first 32
bits of their SHA-256 digests; whole digests then confirm. The longest fitting rule
decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsely.llm.tables import small

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), UPPER, LOWER), F.coalesce(path, F.lit(""))


def judged(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages(page_id, url)``.

    ``rules(rule, verdict)`` has rules such as ``example.org/en/1``: a host and the start of
    a path. A rule fits its host and all subdomains. Of several that fit, the longest
    wins; of equal rules, the verdict that sorts last. Without a rule the verdict is
    ``otherwise`` and rule is null. Rules without a slash fit nothing.
    """
    rules = rules.where("rule like '%/%'").groupBy("rule").agg(F.max("verdict").alias("rule_verdict"))
    digest = F.sha2("rule", 256)
    rules = rules.select("rule", "rule_verdict", digest.alias("rule_digest"), F.left(digest, F.lit(8)).alias("short"))
    lengths = rules.select((F.length("rule") - F.instr("rule", "/") + 1).alias("n")).distinct().orderBy("n")
    lengths = [r.n for r in lengths.collect()]
    depths = rules.select(F.size(F.split(F.substring_index("rule", "/", 1), r"\.")).alias("n")).distinct().orderBy("n")
    depths = [r.n for r in depths.collect()]

    host, path = host_and_path(F.col("url"))
    rows = pages.select(F.monotonically_increasing_id().alias("row"), "page_id", host.alias("host"), path.alias("path"))
    # only suffixes of as many labels as some rule's host has, so that a very long host costs no more than others
    labels = F.size(F.split("host", r"\."))
    suffixes = F.filter(F.array(*(F.when(labels >= n, F.substring_index("host", ".", -n)) for n in depths)), lambda s: s.isNotNull())
    starts = F.filter(F.array(*(F.when(F.length("path") >= n, F.left("path", F.lit(n))) for n in lengths)), lambda p: p.isNotNull())
    expressions = F.flatten(F.transform(suffixes, lambda s: F.transform(starts, lambda p: F.concat(s, p)))) if lengths else F.array(F.lit(""))
    rows = rows.withColumn("expression", F.explode_outer(expressions))
    rows = rows.withColumn("digest", F.sha2("expression", 256)).withColumn("short", F.left("digest", F.lit(8)))
    met = rows.join(small(rules), "short", "left")
    fits = F.when(F.col("digest") == F.col("rule_digest"), F.struct(F.length("rule").alias("n"), "rule", "rule_verdict"))
    best = met.groupBy("row", "page_id", "host", "path").agg(F.max(fits).alias("best"))
    return best.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.rule_verdict", F.lit(otherwise)).alias("verdict"))
