"""Batch jobs over ``topic_records``, messages as a Kafka source delivers them.

(topic, partition, offset) names a record and redelivered copies repeat the
whole row.  The ``*_SQL`` constants state the results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import decode_utf8
from tidewater.operators import relational, sketches, topics, wordcount
from tidewater.sources.tables import read_table

LINES_TOPIC = "feed.lines"


def records(spark: SparkSession, folder: str) -> DataFrame:
    """The topic_records table as it is."""
    return read_table(spark, folder, "topic_records")


def key_skew_report(spark: SparkSession, folder: str, topic: str = LINES_TOPIC) -> DataFrame:
    """Per key of one topic: distinct records, distinct partitions and share of the topic."""
    return topics.key_skew_report(records(spark, folder), topic)


KEY_SKEW_REPORT_SQL = """
WITH d AS (SELECT DISTINCT key, "partition", "offset" FROM topic_records WHERE topic = 'feed.lines')
SELECT key, count(*)::BIGINT AS records, count(DISTINCT "partition")::BIGINT AS partitions,
       count(*)::DOUBLE / (SELECT count(*) FROM d) AS share
FROM d GROUP BY key
"""


def partition_offset_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per (topic, partition): records, copies, offset range and missing offsets."""
    return topics.partition_offset_audit(records(spark, folder))


PARTITION_OFFSET_AUDIT_SQL = """
SELECT topic, "partition", count(DISTINCT "offset")::BIGINT AS records,
       (count(*) - count(DISTINCT "offset"))::BIGINT AS copies,
       min("offset")::BIGINT AS min_offset, max("offset")::BIGINT AS max_offset,
       (max("offset") - min("offset") + 1 - count(DISTINCT "offset"))::BIGINT AS missing
FROM topic_records GROUP BY topic, "partition"
"""


def late_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records older than a record of lower offset in their partition, with the lateness."""
    return topics.late_records(records(spark, folder))


LATE_RECORDS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts FROM topic_records),
m AS (SELECT *, max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM d)
SELECT topic, "partition", "offset", ts,
       (epoch_us(mark) - epoch_us(ts))::BIGINT AS lateness_us
FROM m WHERE ts < mark
"""


def hourly_word_counts(spark: SparkSession, folder: str, topic: str = LINES_TOPIC) -> DataFrame:
    """Per hour of record time and token: occurrences, each record counted once."""
    return topics.hourly_word_counts(records(spark, folder), topic)


def records_per_interval(spark: SparkSession, folder: str, topic: str = LINES_TOPIC,
                         seconds: int = 4) -> DataFrame:
    """Distinct records of one topic per epoch-aligned interval of record time."""
    return topics.records_per_interval(records(spark, folder), topic, seconds)


RECORDS_PER_4S_SQL = """
SELECT to_timestamp(floor(epoch_us("timestamp") / 4000000) * 4) AS batch_start,
       count(*)::BIGINT AS records
FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_records
      WHERE topic = 'feed.lines')
GROUP BY 1
"""


def latest_by_key(spark: SparkSession, folder: str, topic: str = LINES_TOPIC) -> DataFrame:
    """Each key's latest record of one topic as a table; tombstoned keys are absent."""
    return topics.latest_by_key(records(spark, folder), topic)


def topic_word_count(spark: SparkSession, folder: str, topic: str = LINES_TOPIC) -> DataFrame:
    """Word count over the decoded values of one topic, each record counted once."""
    return topics.topic_word_count(records(spark, folder), topic)


def top_words_approx(spark: SparkSession, folder: str, topic: str = LINES_TOPIC,
                     k: int = 100, capacity: int = 4000) -> DataFrame:
    """The ``k`` most frequent words of a topic's values with estimated counts, in bounded memory.

    See :func:`tidewater.operators.sketches.heavy_hitters` for the error that ``capacity`` allows.
    """
    lines = topics.value_lines(topics.without_copies(topics.of_topic(records(spark, folder), topic),
                                                     ("value",)))
    return sketches.heavy_hitters(wordcount.tokens(lines, "text", token="word"), "word", k, capacity)


def ingest_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct record, key and value decoded, invalid text flagged."""
    recs = records(spark, folder)
    return topics.decoded(topics.without_copies(recs, tuple(recs.columns)))


def audit_context(spark: SparkSession, folder: str, audit: str = "feed.audit", lines: str = LINES_TOPIC) -> DataFrame:
    """Each audit record with the newest line that the same key had sent by then."""
    columns = ("partition", "offset", "timestamp", "key", "value")
    asked, given = (topics.without_copies(topics.of_topic(records(spark, folder), name), columns) for name in (audit, lines))
    found = relational.join_as_of(asked, given, "key", "timestamp", ties=["partition", "offset"], values=["value"], name="sent")
    return found.select("partition", "offset", F.col("timestamp").alias("ts"), "key", F.col("sent.partition").alias("line_partition"),
                        F.col("sent.offset").alias("line_offset"), F.col("sent.timestamp").alias("line_ts"),
                        decode_utf8("sent.value").alias("line"))
