"""Operators on small inputs shaped like the classic word-count and keyed-collection examples."""

from __future__ import annotations

import os

import pytest
from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.compare import assert_same_bag
from tidewater.operators import (aggregates, partitions, relational, sampling, transforms, udfs,
                                 validation, wordcount)
from tidewater.operators.validation import MissingFieldError


@pytest.fixture(scope="module")
def numbers(spark):
    return spark.createDataFrame([(x,) for x in range(1, 7)], "x int")


@pytest.fixture(scope="module")
def score_pairs(spark):
    rows = [("art", 100), ("bio", 98), ("law", 88), ("art", 99), ("bio", 98), ("law", 100)]
    return spark.createDataFrame(rows, "subject string, score int")


def test_word_count(spark):
    lines = spark.createDataFrame([("red fox",), ("red owl",), ("red elk",)], "text string")
    got = wordcount.count_words(lines).collect()
    assert_same_bag(got, [("red", 3), ("fox", 1), ("owl", 1), ("elk", 1)])
    text = wordcount.pair_lines(wordcount.count_words(lines))
    assert sorted(r[0] for r in text.collect()) == ["(elk,1)", "(fox,1)", "(owl,1)", "(red,3)"]


def test_pair_lines_round_trip_keeps_commas_and_parentheses(spark):
    counts = spark.createDataFrame([("a,b", 2), ("(x)", 1), ("", 5), ("1,2)", 3)], "word string, cnt bigint")
    back = wordcount.parse_pair_lines(wordcount.pair_lines(counts))
    assert_same_bag(back.collect(), counts.collect())


def test_projections_and_filters(spark, numbers):
    assert [r[0] for r in numbers.select((F.col("x") + 1)).orderBy(1).collect()] == [2, 3, 4, 5, 6, 7]
    assert [r[0] for r in transforms.keep_even(numbers, "x").collect()] == [2, 4, 6]


def test_squares_do_not_depend_on_partitioning(spark, numbers):
    for n in (1, 3):
        got = partitions.squares(numbers.repartition(n), ("x",), "x").collect()
        assert_same_bag(got, [(x, x * x) for x in range(1, 7)])


def test_cubes_carry_the_partition_number(spark):
    df = spark.range(1, 7, 1, 3).select(F.col("id").cast("int").alias("x"))
    got = partitions.cubes_with_partition(df, ("x",), "x").collect()
    assert sorted((r.x, r.cube, r.part) for r in got) == [
        (1, 1, 0), (2, 8, 0), (3, 27, 1), (4, 64, 1), (5, 125, 2), (6, 216, 2)]


def test_sample_with_replacement_is_keyed_and_partition_independent(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "k")
    a = sampling.sample_with_replacement(df.repartition(1), 0.5, ("k",), seed=7)
    b = sampling.sample_with_replacement(df.repartition(7), 0.5, ("k",), seed=7)
    assert_same_bag(a.collect(), b.collect())
    n = a.count()
    assert abs(n - 10000) <= 5 * (10000 ** 0.5)
    hit = a.select("k").distinct().count() / 20000
    assert abs(hit - 0.3935) <= 5 * (0.24 / 20000) ** 0.5


def test_sample_exact_draws_distinct_rows(spark, numbers):
    got = sampling.sample_exact(numbers, 3, ("x",), seed=1).collect()
    assert len({r.x for r in got}) == 3
    assert sampling.sample_exact(numbers, 10, ("x",), seed=1).count() == 6
    again = sampling.sample_exact(numbers.repartition(3), 3, ("x",), seed=1).collect()
    assert sorted(r.x for r in got) == sorted(r.x for r in again)


def test_poisson_thresholds_sum_to_one():
    t = sampling.poisson_thresholds(0.5)
    assert t[0] == pytest.approx(0.60653, abs=1e-5) and 1 - t[-1] < 1e-15


def test_whole_table_folds(spark, numbers):
    assert aggregates.table_sum_count_mean(numbers, "x").first() == (21, 6, 3.5)
    empty = numbers.where("x > 100")
    assert aggregates.table_sum_count_mean(empty, "x").first() == (0, 0, None)
    assert aggregates.table_total(empty, "x").first() == (0,)
    big = spark.createDataFrame([(2147483647,), (1,)], "x int")
    assert aggregates.table_total(big, "x").first()[0] == 2147483648


def test_cross_union_subtract(spark):
    left = spark.createDataFrame([(1,), (2,), (3,)], "x int")
    right = spark.createDataFrame([(2,), (5,), (7,)], "x int")
    assert relational.self_pairs(left.unionByName(right), "x", "a", "b").count() == 25
    assert sorted(r[0] for r in relational.union_all(left, right).collect()) == [1, 2, 2, 3, 5, 7]
    assert sorted(r[0] for r in relational.subtract_rows(left, right, "x", "x").collect()) == [1, 3]


def test_subtract_keeps_surviving_duplicates_and_matches_null(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (2,), (3,), (None,)], "x int")
    right = spark.createDataFrame([(2,), (None,)], "x int")
    assert sorted(r[0] for r in relational.subtract_rows(left, right, "x", "x").collect()) == [1, 1, 3]


def test_keyed_join_gives_every_pair_and_null_matches_null(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "n")], "k int, v string")
    right = spark.createDataFrame([(1, "p"), (2, "q"), (2, "r"), (None, "m")], "k2 int, w string")
    got = relational.join_null_safe(left, right, "k", "k2").select("k", "v", "w").collect()
    assert_same_bag(got, [(1, "a", "p"), (2, "b", "q"), (2, "b", "r"), (2, "c", "q"),
                          (2, "c", "r"), (None, "n", "m")])


def test_cogroup_lists_both_sides(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "k int, v string")
    right = spark.createDataFrame([(1, 5), (2, 7), (2, 6)], "k int, w int")
    got = relational.cogroup_lists(left, right, "k", "k", "v", "w", "k", "vs", "ws").collect()
    assert_same_bag(got, [(1, ["a"], [5]), (2, ["b", "c"], [6, 7])])
    left = spark.createDataFrame([(1, "a"), (1, None)], "k int, v string")
    right = spark.createDataFrame([(2, 9)], "k int, w int")
    got = relational.cogroup_lists(left, right, "k", "k", "v", "w", "k", "vs", "ws").collect()
    assert_same_bag(got, [(1, [None, "a"], []), (2, [], [9])])


def test_keyed_aggregates_agree(spark, score_pairs):
    assert_same_bag(aggregates.sum_by_key(score_pairs, "subject", "score").collect(),
                    [("art", 199), ("bio", 196), ("law", 188)])
    assert_same_bag(relational.sorted_lists(score_pairs, "subject", "score", "s").collect(),
                    [("art", [99, 100]), ("bio", [98, 98]), ("law", [88, 100])])
    expected = [("art", 99.5), ("bio", 98.0), ("law", 94.0)]
    assert_same_bag(aggregates.mean_by_key(score_pairs, "subject", "score").collect(), expected)
    folded = aggregates.fold_by_key(score_pairs, "subject", "score").select("subject", "mean")
    assert_same_bag(folded.collect(), expected)
    for n in (1, 2, 5):
        combined = aggregates.combine_parts_by_key(score_pairs.repartition(n), "subject", "score")
        assert_same_bag(combined.select("subject", "mean").collect(), expected)


def test_sorted_lists_keep_nulls_first_and_a_null_key(spark):
    df = spark.createDataFrame([(None, 3), (None, None), ("a", 2), ("a", 2), ("a", None)],
                               "k string, v int")
    assert_same_bag(relational.sorted_lists(df, "k", "v", "vs").collect(),
                    [(None, [None, 3]), ("a", [None, 2, 2])])


def test_attach_max_is_one_value_for_all_rows(spark, numbers):
    got = transforms.attach_max(numbers, "x", "m").collect()
    assert {r.m for r in got} == {6} and len(got) == 6


def test_arithmetic_never_wraps(spark):
    df = spark.createDataFrame([(99,), (-1,), (None,), (2147483647,)], "score int")
    rows = transforms.arithmetic_columns(df, "score").collect()
    assert rows[0][1:] == (100, 98, 198, 49.5, 1, 9801, 970299)
    assert rows[1].mod7 == -1
    assert rows[2][1:] == (None,) * 7
    assert rows[3].square == 2147483647 ** 2
    assert rows[3].cube is None


def test_typed_records_reject_a_missing_field(spark):
    from tidewater.plans.students import Person, record_schema

    people = spark.createDataFrame([("Ada",)], "name string")
    with pytest.raises(MissingFieldError, match="'id'"):
        validation.typed_records(people, record_schema(Person))


def test_record_type_and_explicit_schema_build_the_same_rows(spark):
    from tidewater.plans.students import people_from_record_type, people_from_schema, positional_records

    names = spark.createDataFrame([("Ada",), (None,), ("Ada",)], "name string")  # made-up names
    a = people_from_record_type(names)
    b = people_from_schema(positional_records(a))
    assert a.columns == b.columns == ["name", "id"]
    assert_same_bag(a.collect(), b.collect())


def test_json_records_and_quarantine(spark):
    # Made-up JSON lines, some deliberately malformed.
    lines = [(1, '{"name":"Ada","id":"6"}'), (2, ' {"id": 12, "name": "Bo\\u00e9", "x": [1, 2]} '),
             (3, '{"name": null}'), (4, 'not json'), (5, ''), (6, '[1, 2]'), (7, '   '),
             (8, '{"name": {"a": 1}, "id": true}'), (9, '{"name":"x"} trailing'),
             (10, '{"a":1},{"b":2}'), (11, '{"name":"y"} {"id":"z"}')]
    df = spark.createDataFrame(lines, "line_no bigint, line string")
    records, quarantine = validation.split_json_records(df, ("name", "id"))
    assert_same_bag(records.collect(), [(1, "Ada", "6"), (2, "Boé", "12"), (3, None, None),
                                        (8, '{"a":1}', "true")])
    assert sorted(r.line_no for r in quarantine.collect()) == [4, 5, 6, 7, 9, 10, 11]
    validation.require_fields(df, ("name", "id"))
    only_malformed = df.union(spark.createDataFrame([(12, '{"age": 1} x')], df.schema))
    with pytest.raises(MissingFieldError, match="'age'"):
        validation.require_fields(only_malformed, ("name", "age"))
    with pytest.raises(MissingFieldError, match="'age'"):
        validation.require_fields(df, ("name", "age"))


def test_student_validation_splits_every_row(spark):
    # Made-up student rows, several deliberately unusable.
    rows = [("1", "Ada", "23"), ("2", "Bo", "23.5"), ("x", "Cy", "20"), ("3", "  ", "20"),
            ("4", "Di", " 024"), ("5", "Ed", "240"), ("6", "Fa", None), (None, "Gu", "2"),
            ("7", "Hu", "23.0")]
    df = spark.createDataFrame(rows, "id string, name string, age string")
    valid, quarantine = validation.split_student_rows(df)
    assert_same_bag(valid.collect(), [("1", "Ada", 23), ("4", "Di", 24), ("7", "Hu", 23)])
    assert quarantine.count() == 6


def test_persisted_table_is_released(spark, small_dir):
    from tidewater.plans import scores

    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    assert scores.aggregates_persisted(spark, small_dir, StorageLevel.DISK_ONLY).count() > 0
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before


def test_length_histogram_and_line_stats(spark):
    lines = spark.createDataFrame([(1, "ab  c"), (2, ""), (3, "  "), (4, "ab é")], "line_id long, text string")
    assert_same_bag(wordcount.word_length_histogram(lines).collect(),
                    [(0, 1, 2), (1, 2, 2), (2, 1, 2)])
    assert_same_bag(wordcount.line_token_stats(lines).collect(),
                    [(1, 3, 1), (2, 1, 1), (3, 0, 0), (4, 2, 0)])


def test_local_collections_and_row_export(spark):
    from tidewater.sources.collections import export_rows, from_records, number_range

    df = from_records(spark, [(1, "a"), (2, None)], "k int, v string", num_partitions=2)
    assert df.rdd.getNumPartitions() == 2
    assert sorted(tuple(r) for r in export_rows(df)) == [(1, "a"), (2, None)]
    assert number_range(spark, 1, 7, 3, "x").rdd.getNumPartitions() == 3


def test_per_task_export_holds_each_row_once(spark, tmp_path):
    from tidewater.sources import writers

    rows = spark.createDataFrame([(str(i), i % 3) for i in range(50)], "id string, v int").repartition(4)
    out = str(tmp_path / "export")
    writers.write_rows_per_task(rows, out)
    with pytest.raises(AnalysisException):
        writers.write_rows_per_task(rows, out)
    assert len(list((tmp_path / "export").glob("part-*.json"))) == 4
    back = spark.read.schema(rows.schema).json(out)
    assert_same_bag(back.collect(), rows.collect())


def test_ranks_are_consecutive_across_partitions(spark):
    from tidewater.operators.sorting import ranked

    df = spark.range(0, 500).select((F.col("id") % 37).alias("g"), F.col("id")).repartition(9)
    got = ranked(df, [F.desc("g"), F.asc("id")]).collect()
    expected = sorted(((r.g, r.id) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    assert [(r.g, r.id) for r in got] == expected
    assert [r["rank"] for r in got] == list(range(1, 501))


def test_ranks_of_wide_rows_do_not_depend_on_a_second_sort(spark):
    from tidewater.operators.sorting import ranked

    rows = spark.range(0, 2_000_000, 1, 8).select(F.xxhash64("id").alias("k"), "id", F.hash("id").alias("extra"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = ranked(rows, [F.asc("k"), F.asc("id")]).agg(
            F.count_distinct("rank"), F.min("rank"), F.max("rank"), F.count("*")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(got) == (2_000_000, 1, 2_000_000, 2_000_000)


def test_json_values_keep_their_text(spark):
    # Made-up lines: repeated names, numbers as written, nested values, text after the object.
    lines = [(1, '{"name": 0.10, "id": 1e3}'), (2, '{"name": "a", "name": "b", "id": "{ x }"}'),
             (3, '{"name": {"a b": [1.50, "c \\" d"]}, "id": 12345678901234567890.123456789}'),
             (4, '{"name": 1}] [{}'), (5, '{"name": 1}} {"a": {}'), (6, "{'name': 1}"), (7, '{"name": NaN}'), (8, "{}")]
    records, quarantine = validation.split_json_records(spark.createDataFrame(lines, "line_no bigint, line string"), ("name", "id"))
    assert_same_bag(records.collect(), [
        (1, "0.10", "1e3"), (2, "b", "{ x }"), (3, '{"a b":[1.50,"c \\" d"]}', "12345678901234567890.123456789"),
        (8, None, None)])
    assert sorted(r.line_no for r in quarantine.collect()) == [4, 5, 6, 7]


def test_powers_that_do_not_fit_are_null(spark):
    from tidewater.operators import partitions

    rows = spark.createDataFrame([(v,) for v in (2097151, 2097152, -2097152, -2097153, None)], "score int")
    got = {r.score: r.cube for r in partitions.cubes_with_partition(rows, ["score"], "score").collect()}
    assert got == {2097151: 2097151**3, 2097152: None, -2097152: -(2**63), -2097153: None, None: None}


def test_pair_lines_read_back_words_with_line_separators(spark):
    words = ["a b", "c\u0085d", "e\rf", "g,1)", ""]
    counts = spark.createDataFrame([(w, 3) for w in words], "word string, cnt long")
    back = wordcount.parse_pair_lines(wordcount.pair_lines(counts)).collect()
    assert sorted((r.word, r.cnt) for r in back) == sorted((w, 3) for w in words)


def test_poisson_thresholds_are_short_and_large_means_refused():
    for mean in (0.1, 0.5, 10.0, 500.0):
        thresholds = sampling.poisson_thresholds(mean)
        assert len(thresholds) < mean + 12 * (mean ** 0.5 + 2) and thresholds[-1] > 1 - 1e-9
    with pytest.raises(ValueError):
        sampling.poisson_thresholds(800)


def test_sql_calls_the_mean_on_a_column(spark):
    udfs.register_mean(spark, "my_mean")
    rows = [("a", 1), ("a", None), ("a", 4), ("b", None)]
    spark.createDataFrame(rows, "class string, age int").createOrReplaceTempView("ages")
    assert_same_bag(spark.sql("SELECT class, my_mean(age) FROM ages GROUP BY class").collect(), [("a", 2.5), ("b", None)])
