"""Operators over message-topic records (the Kafka record schema).

A record has ``key`` and ``value`` bytes, ``topic``, ``partition``,
``offset``, ``timestamp`` and ``timestampType``.  (topic, partition, offset)
names a record; a redelivered copy repeats the whole row.  Operators that
must count a record once deduplicate on that identity; everything else works
on the rows as they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.text import decode_utf8, is_valid_utf8
from tidewater.functions.time import floor_time
from tidewater.operators.transforms import attach_scalar
from tidewater.operators.wordcount import count_words

RECORD_ID = ["topic", "partition", "offset"]


def distinct_records(records: DataFrame) -> DataFrame:
    """Keep one row per (topic, partition, offset).

    On a stream this keeps the identities seen so far in the state store, so
    a copy delivered in a later batch is dropped as well.
    """
    return records.dropDuplicates(RECORD_ID)


def without_copies(records: DataFrame, columns: tuple[str, ...] = ()) -> DataFrame:
    """Batch form of :func:`distinct_records`: the identity plus ``columns``, each record once.

    A redelivered copy repeats the whole row, so a plain ``distinct`` over the
    projected columns removes it.  That plans as a hash aggregate on the
    projected row, about twice as fast as keeping the first value per
    identity, which needs a sort-based aggregate for binary values.
    """
    cols = list(dict.fromkeys(RECORD_ID + list(columns)))
    return records.select(*cols).distinct()


def of_topic(records: DataFrame, topic: str | None) -> DataFrame:
    """Rows of one topic (all rows when ``topic`` is None); pushed down to the scan."""
    return records if topic is None else records.where(F.col("topic") == topic)


def decoded(records: DataFrame) -> DataFrame:
    """Records with key and value decoded as UTF-8 (invalid sequences become U+FFFD)."""
    return records.select(
        "topic", "partition", "offset",
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("line"),
        is_valid_utf8("value").alias("valid_utf8"),
        F.col("timestamp").alias("ts"),
        F.col("timestampType").alias("ts_type"),
    )


def value_lines(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The ``keep`` columns and ``text``, each value decoded; null values are dropped."""
    return records.where(F.col("value").isNotNull()).select(*keep, decode_utf8("value").alias("text"))


def topic_word_count(records: DataFrame, topic: str) -> DataFrame:
    """Word count over the decoded values of one topic, each record counted once."""
    lines = value_lines(without_copies(of_topic(records, topic), ("value",)))
    return count_words(lines, "text")


def hourly_word_counts(records: DataFrame, topic: str) -> DataFrame:
    """Word counts per hour of record time (UTC), each record counted once, late ones included."""
    recs = without_copies(of_topic(records, topic), ("value", "timestamp"))
    lines = value_lines(recs.withColumn("hour_start", floor_time("timestamp", 3600)),
                        keep=("hour_start",))
    return count_words(lines, "text", by=("hour_start",))


def records_per_interval(records: DataFrame, topic: str, seconds: int = 4,
                         out: str = "batch_start") -> DataFrame:
    """Distinct records per interval of ``seconds`` aligned to the epoch, by record time."""
    recs = without_copies(of_topic(records, topic), ("timestamp",))
    return (recs.groupBy(floor_time("timestamp", seconds).alias(out))
            .agg(F.count(F.lit(1)).alias("records")))


def key_skew_report(records: DataFrame, topic: str) -> DataFrame:
    """Per message key: distinct records, distinct partitions and share of the topic.

    Counted in two partial aggregations, per (key, partition) and then per
    key, so a hot key reaches the final stage as one row per task.  The topic
    total is a scalar subquery attached to every row.
    """
    ids = of_topic(records, topic).select("key", "partition", "offset")
    per_record = ids.distinct()
    per_part = per_record.groupBy("key", "partition").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_part.groupBy("key").agg(F.sum("n").alias("records"),
                                          F.count(F.lit(1)).alias("partitions"))
    with_total = attach_scalar(per_key, per_key.select(F.sum("records")), "__total")
    return with_total.select("key", "records", "partitions",
                             (F.col("records") / F.col("__total")).alias("share"))


def partition_offset_audit(records: DataFrame) -> DataFrame:
    """Per (topic, partition): distinct offsets, redelivered copies, offset range and gaps."""
    per_offset = (records.groupBy("topic", "partition", "offset")
                  .agg(F.count(F.lit(1)).alias("rows")))
    per_part = per_offset.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("rows").alias("__rows"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )
    return per_part.select(
        "topic", "partition", "records",
        (F.col("__rows") - F.col("records")).alias("copies"),
        "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
    )


def late_records(records: DataFrame, chunk: int = 1_000_000) -> DataFrame:
    """Records whose time is below the greatest time of any lower offset in their partition.

    The running maximum is computed as a two-level prefix scan so that a hot
    partition is not sorted in one task: offsets are cut into chunks of
    ``chunk``; each chunk's maximum is carried forward over the (few) chunks
    of its partition, and within a chunk a window over at most ``chunk``
    offsets finishes the scan.  Copies share their offset and time, so they
    never make each other late; the late rows are deduplicated at the end.
    """
    rows = records.select("topic", "partition", "offset", F.col("timestamp").alias("ts"),
                          F.expr(f"`offset` div {int(chunk)}").alias("__chunk"))
    part_key = ["topic", "partition"]
    chunk_key = part_key + ["__chunk"]
    carried = (rows.groupBy(*chunk_key).agg(F.max("ts").alias("__cmax"))
               .withColumn("__carry", F.max("__cmax").over(
                   Window.partitionBy(*part_key).orderBy("__chunk")
                   .rowsBetween(Window.unboundedPreceding, -1)))
               .select(*chunk_key, "__carry"))
    within = rows.withColumn("__local", F.max("ts").over(
        Window.partitionBy(*chunk_key).orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, -1)))
    marked = within.join(carried, chunk_key).withColumn(
        "__mark", F.greatest("__local", "__carry"))
    late = marked.where(F.col("ts") < F.col("__mark"))
    return late.select(
        "topic", "partition", "offset", "ts",
        (F.unix_micros("__mark") - F.unix_micros("ts")).alias("lateness_us"),
    ).dropDuplicates(RECORD_ID)


def latest_by_key(records: DataFrame, topic: str) -> DataFrame:
    """Each key's latest record (greatest time, then partition, then offset); tombstones delete.

    ``max`` over a struct compares its fields in order and aggregates
    partially, so copies and hot keys cost one row per key and task.
    """
    recs = of_topic(records, topic).where(F.col("key").isNotNull())
    latest = recs.groupBy("key").agg(
        F.max(F.struct("timestamp", "partition", "offset", "value")).alias("__m"))
    return latest_rows(latest)


def latest_rows(latest: DataFrame) -> DataFrame:
    """Render (key, max-struct) rows; a key whose latest value is null is left out."""
    return latest.where(F.col("__m.value").isNotNull()).select(
        "key",
        decode_utf8(F.col("__m.value")).alias("line"),
        F.col("__m.timestamp").alias("ts"),
        F.col("__m.partition").alias("partition"),
        F.col("__m.offset").alias("offset"),
    )
