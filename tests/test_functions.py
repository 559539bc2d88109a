"""Column expressions: tokenizing, number reading, UTF-8 and UTF-16 handling, time buckets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidewater.functions import (bracket_record, decode_utf8, floor_time,
                                 is_valid_utf8, split_tokens, utf16_length)


def test_split_follows_jvm_split_rules(spark):
    cases = [("a  b", ["a", "", "b"]), (" a", ["", "a"]), ("a b  ", ["a", "b"]),
             ("", [""]), (" ", []), ("   ", []), ("a\tb", ["a\tb"]),
             ("x y z", ["x y", "z"]), ("end.  ", ["end."]), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(split_tokens("t")).collect()]
    assert got == [e for _, e in cases]


def test_tokens_rejoin_to_the_line_without_trailing_spaces(spark):
    lines = ["  lead", "mid  dle", "trail   ", "", "   ", "a\tb c"]
    df = spark.createDataFrame([(x,) for x in lines], "t string")
    for line, toks in zip(lines, [r[0] for r in df.select(split_tokens("t")).collect()]):
        assert " ".join(toks) == line.rstrip(" ")


def test_utf8_decoding_replaces_each_maximal_invalid_sequence(spark):
    # Made-up byte strings, some deliberately corrupted.
    raw = [b"plain", b"\xff\xfeab", b"a\xe2\x82b", b"\xf0\x9f\x98", b"\xc0\xaf", b"ok\r", None]
    df = spark.createDataFrame([(r,) for r in raw], "b binary")
    got = df.select(decode_utf8("b"), is_valid_utf8("b")).collect()
    for r, row in zip(raw, got):
        assert row[0] == (None if r is None else r.decode("utf-8", "replace"))
        if r is None:
            assert row[1] is None
        else:
            try:
                r.decode("utf-8")
                assert row[1] is True
            except UnicodeDecodeError:
                assert row[1] is False


def test_utf16_length_counts_surrogate_pairs(spark):
    df = spark.createDataFrame([("a😀",), ("Ada",), ("é",), (None,), (" x ",)], "s string")
    assert [r[0] for r in df.select(utf16_length("s")).collect()] == [3, 3, 2, None, 3]
    assert [r[0] for r in df.select(F.length("s")).collect()][0] == 2


def test_bracket_record_writes_null_fields(spark):
    # Made-up names.
    df = spark.createDataFrame([("7", "Ada Li", None), ("1", "a,b", "3")], "id string, n string, a string")
    assert [r[0] for r in df.select(bracket_record("id", "n", "a")).collect()] == [
        "[7,Ada Li,null]", "[1,a,b,3]"]


def test_floor_time_ignores_session_time_zone(spark):
    ts = dt.datetime(2026, 3, 2, 10, 59, 59, 999999)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        a = df.select(F.unix_micros(floor_time("ts", 3600))).first()[0]
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        b = df.select(F.unix_micros(floor_time("ts", 3600))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert a == b and a % 3_600_000_000 == 0
