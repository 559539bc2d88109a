"""File readers and writers on small made-up rows with awkward text."""

from __future__ import annotations

import os
from tidewater.streaming.sources import read_socket_lines

# Made-up rows: quotes, commas, a line break, surrounding spaces, nulls and non-ASCII text.
ROWS = [("1", 'Ada "the" Li', "23"), ("2", "Bo, Jr.", " 24"), ("3", "Cy\nDe", None),
        ("4", "  Édith ", "023"), (None, "李小明", "x")]
SCHEMA = "id string, name string, age string"


def _write(spark, tmp_path, sep=","):
    out = str(tmp_path / "csv")
    rows = spark.createDataFrame(ROWS, SCHEMA).coalesce(1)
    (rows.write.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(out))
    return out


def test_socket_lines_come_with_their_arrival_time(spark):
    lines = read_socket_lines(spark, "localhost", 9)
    assert lines.isStreaming and lines.dtypes == [("value", "string"), ("timestamp", "timestamp")]
