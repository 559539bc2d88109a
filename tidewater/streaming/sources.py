"""Streaming sources: text sockets, Kafka topics and watched folders.

Socket input cannot be replayed, so a job that must survive restarts reads a
replayable source instead (Kafka, or files in a watched folder); every job in
:mod:`tidewater.streaming.jobs` takes the streaming DataFrame, not the source,
so the same job runs on any of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# The columns a Kafka source delivers, in order.
KAFKA_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int")


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines received on a TCP text socket, one row per line (column ``value``).

    ``includeTimestamp`` adds the arrival time as ``timestamp``.  The socket
    source keeps no offsets, so it gives no delivery guarantee across restarts.
    """
    return (spark.readStream.format("socket").option("host", host).option("port", int(port))
            .option("includeTimestamp", True).load())


def kafka_options(brokers: str, topic: str, group_id: str | None = None,
                  consumer_threads: int | None = None, starting_offsets: str = "earliest",
                  max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options for subscribing to one topic.

    ``group_id`` names the consumer group (``kafka.group.id``);
    ``consumer_threads`` asks for at least that many read tasks per batch
    (``minPartitions``), so a hot topic partition is split across tasks.
    ``max_offsets_per_trigger`` bounds the size of one micro-batch.  Offsets that
    expired before they were read fail the query, so no loss goes unnoticed.
    """
    opts = {"kafka.bootstrap.servers": brokers, "subscribe": topic,
            "startingOffsets": starting_offsets}
    if group_id:
        opts["kafka.group.id"] = group_id
    if consumer_threads:
        opts["minPartitions"] = str(int(consumer_threads))
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    return opts


def read_kafka(spark: SparkSession, brokers: str, topic: str, **options) -> DataFrame:
    """Records of one topic read directly from its brokers (needs the Kafka connector)."""
    return spark.readStream.format("kafka").options(**kafka_options(brokers, topic, **options)).load()


def watch_folder(spark: SparkSession, folder: str, schema: StructType | str | None = None,
                 fmt: str = "parquet", max_files_per_trigger: int | None = None,
                 recursive: bool = True) -> DataFrame:
    """New files in ``folder`` as a stream; files already there are read first.

    A micro-batch takes all new files, or the oldest ``max_files_per_trigger``;
    the checkpoint records which files were read, so each file is read once
    across restarts.  Text folders need no schema; other formats do.
    """
    reader = spark.readStream.format(fmt).option("recursiveFileLookup", str(recursive).lower())
    if schema is not None:
        reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder)
