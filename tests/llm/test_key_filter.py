"""Rows are told apart by keys, and texts stay where they are when a few documents are dropped."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm.exact_dedup import drop_exact_duplicates
from tidewater.llm.key_filter import split_by_keys, without_keys


@pytest.fixture
def no_small_tables(spark):
    """A session in which no table is small enough to be broadcast unasked."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield spark
    spark.conf.set(name, before)


def test_no_key_is_missed_and_every_row_is_on_one_side(spark):
    rows = spark.createDataFrame([(k,) for k in [*range(3000), 5, None]], "block int")
    keys = spark.createDataFrame([(k,) for k in [*range(0, 6000, 3), 3, None]], "bits long")
    possible, others = ([r.block for r in part.collect()] for part in split_by_keys(rows, "block", keys))
    assert {*range(0, 3000, 3), None} <= set(possible) and len(possible) < 1100
    assert len(possible) + len(others) == 3002 and not set(possible) & set(others)
    left = sorted((r.block for r in without_keys(rows, "block", keys).collect()), key=lambda k: (k is None, k))
    assert left == sorted([k for k in [*range(3000), 5] if k % 3]) + [None]
    assert without_keys(rows, "block", keys.where("false")).count() == 3002


@pytest.mark.parametrize("drop", [drop_exact_duplicates, lambda d: corpus_pipeline.drop_near_duplicates(d.sparkSession, d, "")],
                         ids=["equal texts", "near duplicates"])
def test_only_texts_that_may_be_dropped_are_shuffled(no_small_tables, drop):
    words = F.expr("concat_ws(' ', transform(sequence(1, 9), k -> concat('w', if(id % 50 = 7, 7, id), 'x', k)))")
    docs = no_small_tables.range(0, 600, 1, 6).select(F.col("id").alias("doc_id"), words.alias("text"))
    left = drop(docs).select("doc_id", F.spark_partition_id().alias("at")).collect()
    assert {r.doc_id for r in left} == {k for k in range(600) if k % 50 != 7 or k == 7}
    assert [r for r in left if r.doc_id != 7 and r.at != r.doc_id // 100] == []
