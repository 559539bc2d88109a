"""Blocking and allowing urls by rules on a host and the start of a path.

A rule fits its host and all subdomains when the url's path starts with the
rule's path; the longest fitting rule decides.  Each url is expanded into
host-suffix and path-prefix expressions, but only of the shapes that some rule
has (so many labels, so many path characters).  A short hash prefix of each
expression is equi-joined with the rules; the full SHA-256 then confirms a hit.
All steps are built-in functions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.storage import free_name, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Rules from (rule, verdict) pairs, a rule written as host and path in one, like ``example.net/en/``."""
    return spark.createDataFrame(list(rules), "rule string, verdict string")


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path), 256)


def _short(digest: Column) -> Column:
    """The first 32 bits of a hexadecimal digest."""
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of every url.

    ``rules`` holds ``rule`` (a host, then a path that starts with ``/``) and
    ``verdict``.  Where no rule fits, ``rule`` is null and ``verdict`` is
    ``default``.  A null url, or one without ``://``, has an empty host and path
    and fits no rule.  Of rules of equal text the smallest verdict counts.
    Columns of ``pages`` with one of the four names are replaced.  Repeated rows
    are judged one by one.
    """
    listed = (rules.where("rule is not null").groupBy("rule").agg(F.min("verdict").alias("rule_verdict"))
              .withColumn("slash", F.instr("rule", "/"))
              .where("slash > 1")
              .select("rule", "rule_verdict",
                      F.translate(F.expr("left(rule, slash - 1)"), UPPER, LOWER).alias("rule_host"),
                      F.expr("substring(rule, slash)").alias("rule_path")))
    digest = _digest(F.col("rule_host"), F.col("rule_path"))
    listed = stored(listed.select(
        "rule", "rule_verdict", digest.alias("rule_digest"), _short(digest).alias("short"),
        F.size(F.split("rule_host", r"\.")).alias("labels"), F.length("rule_path").alias("path_chars")), "url-rules")
    shapes = listed.agg(F.collect_set(F.struct("labels", "path_chars")).alias("shapes"))

    tag, known = free_name(pages, "row_tag"), free_name(pages, "rule_shapes")
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    urls = pages.select(*own, url_host(url).alias("host"), url_path(url).alias("path"),
                        F.monotonically_increasing_id().alias(tag), shapes.scalar().alias(known))
    labels = F.split("host", r"\.")
    fitting = F.filter(known, lambda s: (s["labels"] <= F.size(labels))
                       & (s["path_chars"] <= F.length("path")))
    expressions = F.transform(fitting, lambda s: _digest(
        F.array_join(F.slice(labels, F.size(labels) - s["labels"] + 1, s["labels"]), "."),
        F.substring(F.col("path"), F.lit(1), s["path_chars"])))
    expanded = urls.withColumn("digest", F.explode_outer(expressions)).withColumn("short", _short(F.col("digest")))
    hits = expanded.join(listed, (expanded["short"] == listed["short"]) & (expanded["digest"] == listed["rule_digest"]),
                         "left")
    best = F.max(F.when(F.col("rule").isNotNull(), F.struct(F.length("rule").alias("chars"), "rule", "rule_verdict")))
    carried = [F.first(F.col(c)).alias(c) for c in [*own, "host", "path"]]
    return (hits.groupBy(tag).agg(*carried, best.alias("best"))
            .select(*own, "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict")))
