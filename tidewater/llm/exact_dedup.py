"""Exact duplicates by progressive refinement: length, then a prefix hash, then a full hash.

Texts are equal when they are identical after deleting every ASCII white-space
character.  A first read of the texts counts rows by (length, hash of the first
characters); rows alone in their group are settled there.  A second read takes
the full SHA-256 of the texts whose group holds more than one row, and only
their digests are shuffled, never the texts.  All steps are built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.key_filter import split_by_keys
from tidewater.llm.storage import free_name, stored

PREFIX_CHARS = 256


def without_spaces(text: str) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", "")


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     digest_all: bool = False) -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays.

    Columns: ``doc_id``, ``keep_id`` (id of the row that stays), ``group_size``,
    ``kept`` and ``text_sha256`` (of the text without white space).  The digest
    is null for texts settled by length and prefix, unless ``digest_all`` asks
    for it on every row.

    The row with the most code points in its original text stays, then the one
    with the smallest id; a null id comes last.  Of wholly repeated rows exactly
    one is kept.  All null, empty and blank texts form one group.  An empty
    table gives an empty result.
    """
    body = F.col("body")
    texts = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.length(F.coalesce(F.col(text), F.lit(""))).alias("n_points"),
        without_spaces(text).alias("body"))
    keyed = texts.withColumns({
        "n_body": F.length(body),
        "prefix_hash": F.xxhash64(F.substring(body, 1, PREFIX_CHARS))})

    shared = stored(
        keyed.groupBy("n_body", "prefix_hash").count().where("count > 1")
        .select("n_body", "prefix_hash", F.lit(True).alias("contested")), "contested-prefixes")
    digest = F.sha2(body, 256)
    rows = stored(
        keyed.join(shared, ["n_body", "prefix_hash"], "left")
        .select("doc_id", "n_points", F.monotonically_increasing_id().alias("row_tag"),
                F.coalesce("contested", F.lit(False)).alias("contested"),
                (digest if digest_all else F.when(F.col("contested"), digest)).alias("text_sha256")),
        "text-digests")

    first = F.min(F.struct((-F.col("n_points")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"),
                           "doc_id", "row_tag"))
    groups = stored(
        rows.where("contested").groupBy("text_sha256")
        .agg(first.alias("first"), F.count("*").alias("group_size")).where("group_size > 1"), "equal-texts")
    alone = (F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    settled = rows.where("not contested").select("doc_id", *alone, "text_sha256")
    has_group = F.col("first").isNotNull()
    compared = rows.where("contested").join(groups, "text_sha256", "left").select(
        "doc_id", F.when(has_group, F.col("first.doc_id")).otherwise(F.col("doc_id")).alias("keep_id"),
        F.when(has_group, F.col("group_size")).otherwise(1).alias("group_size"),
        F.when(has_group, F.col("first.row_tag") == F.col("row_tag")).otherwise(True).alias("kept"), "text_sha256")
    return settled.unionByName(compared)


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged.

    Only rows whose id may be that of a dropped row are compared with the (id,
    digest) pairs of dropped rows; all other texts are not shuffled.  Rows that
    repeat both id and text are reduced to one, the longest original text, in a
    step of their own.
    """
    pairs = (exact_duplicates(docs, doc_id, text).where("group_size > 1")
             .groupBy("doc_id", "text_sha256")
             .agg(F.count("*").alias("n"), F.max("kept").alias("one_stays"))
             .where("n > 1 or not one_stays"))
    pairs = stored(pairs, "dropped-rows")
    digest, points = free_name(docs, "text_digest"), free_name(docs, "text_points")
    same = F.col("d." + doc_id).eqNullSafe(F.col("p.doc_id")) & (F.col("d." + digest) == F.col("p.text_sha256"))

    def marked(rows: DataFrame) -> DataFrame:
        return rows.withColumn(digest, F.sha2(without_spaces(text), 256)).alias("d")

    possible, others = split_by_keys(docs, doc_id, pairs.select("doc_id"))
    once = marked(possible).join(pairs.alias("p"), same, "left_anti")
    order = Window.partitionBy(doc_id, digest).orderBy(F.length(text).desc_nulls_last(), *[
        F.col(c) for c, kind in docs.dtypes if c not in (doc_id, text) and not kind.startswith(("map", "variant"))])
    staying = pairs.where("one_stays")
    repeated = (marked(split_by_keys(docs, doc_id, staying.select("doc_id"))[0])
                .join(staying.alias("p"), same, "left_semi")
                .withColumn(points, F.row_number().over(order)).where(F.col(points) == 1))
    return others.unionByName(once.select(*docs.columns)).unionByName(repeated.select(*docs.columns))
