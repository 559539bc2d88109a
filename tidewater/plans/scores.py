"""Batch jobs over ``subject_scores`` (student_id, subject, score), some joined to ``student_rows``.

Subjects and ids compare as exact text and a null subject is a group of its
own.  Sums are bigint and skip nulls; means are doubles and null over no
values.  The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

import string

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import aggregates, partitions, relational, sorting, transforms
from tidewater.session import checkpointed
from tidewater.sources import files, writers
from tidewater.sources.tables import read_table


def scores(spark: SparkSession, folder: str) -> DataFrame:
    """The subject_scores table as it is."""
    return read_table(spark, folder, "subject_scores")


def students(spark: SparkSession, folder: str) -> DataFrame:
    """The student_rows table as it is."""
    return read_table(spark, folder, "student_rows")


def subject_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per subject: total of its non-null scores (0 if none)."""
    return aggregates.sum_by_key(scores(spark, folder), "subject", "score", "total")


SUBJECT_TOTALS_SQL = """
SELECT subject, coalesce(sum(score), 0)::BIGINT AS total FROM subject_scores GROUP BY subject
"""


def subject_score_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Per subject: every score, repeats and nulls kept, ascending with nulls first."""
    return relational.sorted_lists(scores(spark, folder), "subject", "score", "scores")


SUBJECT_SCORE_LISTS_SQL = """
SELECT subject, list(score ORDER BY score ASC NULLS FIRST) AS scores
FROM subject_scores GROUP BY subject
"""


def subject_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per subject: mean of its non-null scores."""
    return aggregates.mean_by_key(scores(spark, folder), "subject", "score", "mean")


SUBJECT_MEANS_SQL = "SELECT subject, avg(score)::DOUBLE AS mean FROM subject_scores GROUP BY subject"


def total_score(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the sum of all non-null scores (0 if none)."""
    return aggregates.table_total(scores(spark, folder), "score")


TOTAL_SCORE_SQL = "SELECT coalesce(sum(score), 0)::BIGINT AS total FROM subject_scores"


def sum_count_mean(spark: SparkSession, folder: str) -> DataFrame:
    """One row from one pass: total, n, mean."""
    return aggregates.table_sum_count_mean(scores(spark, folder), "score")


SUM_COUNT_MEAN_SQL = """
SELECT coalesce(sum(score), 0)::BIGINT AS total, count(score)::BIGINT AS n,
       CASE WHEN count(score) > 0 THEN sum(score)::DOUBLE / count(score) END AS mean
FROM subject_scores
"""


def subject_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Per subject: (total, n) folded from a zero state, finished as a mean."""
    return aggregates.fold_by_key(scores(spark, folder), "subject", "score")


SUBJECT_TOTAL_N_MEAN_SQL = """
SELECT subject, coalesce(sum(score), 0)::BIGINT AS total, count(score)::BIGINT AS n,
       CASE WHEN count(score) > 0 THEN sum(score)::DOUBLE / count(score) END AS mean
FROM subject_scores GROUP BY subject
"""


def subject_combine(spark: SparkSession, folder: str) -> DataFrame:
    """Per subject: (total, n) states built per partition, merged, finished as a mean."""
    return aggregates.combine_parts_by_key(scores(spark, folder), "subject", "score")


def _ordered_totals(spark: SparkSession, folder: str, descending: bool) -> DataFrame:
    totals = aggregates.sum_by_key(scores(spark, folder), "subject", "score", "total")
    order = F.desc("total") if descending else F.asc("total")
    ranked = sorting.ranked(totals, [order, F.asc_nulls_last("subject")])
    return ranked.withColumn("rank", F.col("rank").cast("int"))


SUBJECTS_BY_TOTAL_DESC_SQL = f"""
SELECT subject, total,
       row_number() OVER (ORDER BY total DESC, subject ASC NULLS LAST)::INTEGER AS rank
FROM ({SUBJECT_TOTALS_SQL}) ORDER BY rank
"""
SUBJECTS_BY_TOTAL_ASC_SQL = f"""
SELECT subject, total,
       row_number() OVER (ORDER BY total ASC, subject ASC NULLS LAST)::INTEGER AS rank
FROM ({SUBJECT_TOTALS_SQL}) ORDER BY rank
"""


def subjects_by_total_desc(spark: SparkSession, folder: str) -> DataFrame:
    """Subjects with their totals and rank, largest total first (ties by subject, null last)."""
    return _ordered_totals(spark, folder, True)


def subjects_by_total_asc(spark: SparkSession, folder: str) -> DataFrame:
    """Subjects with their totals and rank, smallest total first (ties by subject, null last)."""
    return _ordered_totals(spark, folder, False)


def orphan_score_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Score rows' student_id with no student row (null-safe), one row per score row."""
    left = scores(spark, folder).select("student_id")
    return relational.subtract_rows(left, students(spark, folder), "student_id", "id")


ORPHAN_SCORE_IDS_SQL = """
SELECT student_id FROM subject_scores s
WHERE NOT EXISTS (SELECT 1 FROM student_rows r WHERE r.id IS NOT DISTINCT FROM s.student_id)
"""


def score_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """Per score row: score and its derived arithmetic columns."""
    return transforms.arithmetic_columns(scores(spark, folder), "score")


SCORE_ARITHMETIC_SQL = """
SELECT score, score::BIGINT + 1 AS plus1, score::BIGINT - 1 AS minus1,
       score::BIGINT * 2 AS times2, score::DOUBLE / 2 AS half,
       (score::BIGINT % 7)::BIGINT AS mod7, score::BIGINT * score AS square,
       score::BIGINT * score * score AS cube
FROM subject_scores
"""


def subject_total_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Per subject: the label ``subject,total`` (a null subject written ``null``)."""
    totals = aggregates.sum_by_key(scores(spark, folder), "subject", "score", "total")
    return totals.select(F.concat(F.coalesce("subject", F.lit("null")), F.lit(","),
                                  F.col("total").cast("string")).alias("label"))


SUBJECT_TOTAL_LABELS_SQL = """
SELECT coalesce(subject, 'null') || ',' || coalesce(sum(score), 0)::BIGINT::VARCHAR AS label
FROM subject_scores GROUP BY subject
"""


def subject_scores_joined(spark: SparkSession, folder: str) -> DataFrame:
    """Per subject: all scores ascending, nulls first, joined by ``_`` (null written ``null``)."""
    lists = relational.sorted_lists(scores(spark, folder), "subject", "score", "__scores")
    return lists.select("subject", F.array_join(F.col("__scores").cast("array<string>"), "_",
                                                "null").alias("joined"))


SUBJECT_SCORES_JOINED_SQL = """
SELECT subject,
       string_agg(coalesce(score::VARCHAR, 'null'), '_' ORDER BY score ASC NULLS FIRST) AS joined
FROM subject_scores GROUP BY subject
"""


def score_default_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Per score row: student_id, subject and the score or 0 when missing."""
    s = scores(spark, folder)
    return s.select("student_id", "subject",
                    transforms.default_zero("score").alias("score_or_zero"))


SCORE_DEFAULT_ZERO_SQL = """
SELECT student_id, subject, coalesce(score, 0)::INTEGER AS score_or_zero FROM subject_scores
"""


def scores_even(spark: SparkSession, folder: str) -> DataFrame:
    """Score rows whose score is even."""
    return transforms.keep_even(scores(spark, folder).select("student_id", "subject", "score"),
                                "score")


SCORES_EVEN_SQL = "SELECT student_id, subject, score FROM subject_scores WHERE score % 2 = 0"


def score_squares(spark: SparkSession, folder: str) -> DataFrame:
    """Per score row: student_id, score and its square, computed a partition at a time."""
    return partitions.squares(scores(spark, folder), ("student_id", "score"), "score")


SCORE_SQUARES_SQL = """
SELECT student_id, score, score::BIGINT * score AS square FROM subject_scores
"""


def score_cubes_with_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Per score row: student_id, score, its cube and the number of the partition that made it."""
    return partitions.cubes_with_partition(scores(spark, folder), ("student_id", "score"), "score")


def scores_with_max(spark: SparkSession, folder: str) -> DataFrame:
    """Every score row with the table's greatest score attached."""
    s = scores(spark, folder).select("student_id", "subject", "score")
    return transforms.attach_max(s, "score", "max_score")


SCORES_WITH_MAX_SQL = """
SELECT student_id, subject, score, (SELECT max(score) FROM subject_scores) AS max_score
FROM subject_scores
"""


def scores_with_student_names(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join of score rows with student rows on id (null matches null)."""
    s = scores(spark, folder).select("student_id", "subject", "score")
    r = students(spark, folder).select("id", "name", "age")
    joined = relational.join_null_safe(s, r, "student_id", "id")
    return joined.select("student_id", "subject", "score", "name", "age")


SCORES_WITH_STUDENT_NAMES_SQL = """
SELECT s.student_id, s.subject, s.score, r.name, r.age
FROM subject_scores s JOIN student_rows r ON s.student_id IS NOT DISTINCT FROM r.id
"""


def subject_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every ordered pair of distinct non-null subjects."""
    return relational.self_pairs(scores(spark, folder), "subject", "subject_a", "subject_b")


SUBJECT_PAIRS_SQL = """
WITH d AS (SELECT DISTINCT subject FROM subject_scores WHERE subject IS NOT NULL)
SELECT a.subject AS subject_a, b.subject AS subject_b FROM d a, d b
"""


def student_names_and_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per id on either side: the names of its student rows and the scores of its score rows."""
    return relational.cogroup_lists(
        students(spark, folder), scores(spark, folder), "id", "student_id", "name", "score",
        "student_id", "names", "scores")


STUDENT_NAMES_AND_SCORES_SQL = """
WITH k AS (SELECT id AS student_id FROM student_rows UNION SELECT student_id FROM subject_scores)
SELECT k.student_id,
       coalesce((SELECT list(name ORDER BY name ASC NULLS FIRST) FROM student_rows r
                 WHERE r.id IS NOT DISTINCT FROM k.student_id), []::VARCHAR[]) AS names,
       coalesce((SELECT list(score ORDER BY score ASC NULLS FIRST) FROM subject_scores s
                 WHERE s.student_id IS NOT DISTINCT FROM k.student_id), []::INTEGER[]) AS scores
FROM k
"""


def student_ids_union(spark: SparkSession, folder: str) -> DataFrame:
    """Student ids of both tables in one column, every repeat kept."""
    a = students(spark, folder).select(F.col("id"))
    b = scores(spark, folder).select(F.col("student_id").alias("id"))
    return relational.union_all(a, b)


STUDENT_IDS_UNION_SQL = """
SELECT id FROM student_rows UNION ALL SELECT student_id AS id FROM subject_scores
"""


def student_score_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct non-null student id: number and mean of its non-null scores.

    Scores are aggregated per id first (partial aggregation), then joined to
    the distinct student ids, so the join sees one row per id on each side.
    """
    ids = students(spark, folder).where(F.col("id").isNotNull()).select(
        F.col("id").alias("student_id")).distinct()
    per_id = (scores(spark, folder).where(F.col("student_id").isNotNull())
              .groupBy("student_id")
              .agg(F.count("score").alias("n"), F.avg(F.col("score").cast("double")).alias("m")))
    joined = ids.join(per_id, "student_id", "left")
    return joined.select("student_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_scores"),
                         F.col("m").alias("mean_score"))


STUDENT_SCORE_REPORT_SQL = """
SELECT r.student_id, count(s.score)::BIGINT AS n_scores, avg(s.score)::DOUBLE AS mean_score
FROM (SELECT DISTINCT id AS student_id FROM student_rows WHERE id IS NOT NULL) r
LEFT JOIN subject_scores s ON s.student_id = r.student_id
GROUP BY r.student_id
"""


def aggregates_persisted(spark: SparkSession, folder: str,
                         level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Per subject total and mean from one stored copy of the table, released when done.

    The table is persisted at ``level``; two aggregates (sum/count and mean)
    read that copy.  Their small joined result (one row per subject) is
    checkpointed before the stored table is released, so nothing stays cached.
    """
    stored = scores(spark, folder).select("subject", "score").persist(level)
    try:
        totals = stored.groupBy("subject").agg(*aggregates.sum_count_columns("score"))
        means = stored.groupBy("subject").agg(F.avg(F.col("score").cast("double")).alias("mean"))
        return checkpointed(totals.join(means, totals["subject"].eqNullSafe(means["subject"])).select(
            totals["subject"], "total", "n", "mean"))
    finally:
        stored.unpersist()


def subject_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per non-null subject: exact count and approximate median and 90th percentile."""
    return aggregates.approx_quantiles_by_key(scores(spark, folder), "subject", "score",
                                              (0.5, 0.9), ("p50", "p90"))


def export_scores_per_task(spark: SparkSession, folder: str, out_folder: str) -> DataFrame:
    """Write every score row from the executors, one file per task; read the files back."""
    rows = scores(spark, folder).select("student_id", "subject", "score")
    writers.write_rows_per_task(rows, out_folder)
    return spark.read.schema(rows.schema).json(out_folder)


def score_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct score of each subject with its number of rows; null is a score of its own."""
    return scores(spark, folder).groupBy("subject", "score").agg(F.count("*").alias("cnt"))


SCORE_RUNS_SQL = "SELECT subject, score, count(*)::BIGINT AS cnt FROM subject_scores GROUP BY subject, score"


def subject_ranking(spark: SparkSession, folder: str, quarantine_folder: str) -> DataFrame:
    """Students ranked by their mean score within each subject; unusable score rows are written to a quarantine.

    A row is usable when nothing in it is null, its score is from 0 to 100 and
    its student is registered.  Subjects that differ only in case or outer
    spaces are one.  Equal means share a rank.
    """
    ids = read_table(spark, folder, "student_rows").select(F.col("id").alias("student_id"), F.lit(True).alias("known")).distinct()
    whole = F.col("subject").isNotNull() & F.col("score").between(0, 100) & F.col("known")
    checked = checkpointed(scores(spark, folder).select("student_id", "subject", "score").join(ids, "student_id", "left")
                           .withColumn("usable", F.coalesce(whole, F.lit(False))))
    files.write_parquet(checked.where("not usable").select("student_id", "subject", "score"), quarantine_folder)
    clean = F.translate(F.trim("subject"), string.ascii_uppercase, string.ascii_lowercase)
    means = (checked.where("usable").groupBy(clean.alias("subject"), "student_id")
             .agg(F.count("*").alias("n"), (F.sum("score") / F.count("*")).alias("mean")))
    ranked = sorting.tied_ranks(means, "subject", "mean", cell=1.0)
    return ranked.select("subject", "student_id", "n", "mean", F.col("rank").cast("int").alias("rank"))


SUBJECT_RANKING_SQL = """
SELECT subject, student_id, n, mean, (rank() OVER (PARTITION BY subject ORDER BY mean DESC))::INTEGER AS rank
FROM (SELECT translate(trim(subject, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS subject, student_id,
             count(*)::BIGINT AS n, sum(score)::DOUBLE / count(*) AS mean
      FROM subject_scores
      WHERE subject IS NOT NULL AND score BETWEEN 0 AND 100 AND student_id IN (SELECT id FROM student_rows WHERE id IS NOT NULL)
      GROUP BY 1, 2)
"""
