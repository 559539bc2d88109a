"""Physical plans: native jobs stay in the JVM, aggregate partially and read only needed columns."""

from __future__ import annotations

import pytest

from tidewater.plans import corpus, scores, topics

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas",
                "FlatMapGroupsInPandas", "AggregateInPandas", "PythonUDTF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


NATIVE_JOBS = {
    "word_count": corpus.word_count,
    "words_not_blocked": corpus.words_not_blocked,
    "word_length_histogram": corpus.word_length_histogram,
    "line_copies": corpus.line_copies,
    "subject_totals": scores.subject_totals,
    "subject_score_lists": scores.subject_score_lists,
    "student_names_and_scores": scores.student_names_and_scores,
    "key_skew_report": topics.key_skew_report,
    "late_records": topics.late_records,
    "topic_word_count": topics.topic_word_count,
}


@pytest.mark.parametrize("name", sorted(NATIVE_JOBS))
def test_native_jobs_have_no_python_node(name, spark, sf_dir):
    text = plan_text(NATIVE_JOBS[name](spark, sf_dir))
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize("name", ["word_count", "subject_totals", "key_skew_report", "line_copies"])
def test_aggregates_have_a_partial_stage(name, spark, sf_dir):
    text = plan_text(NATIVE_JOBS[name](spark, sf_dir))
    assert "partial_" in text


def test_word_count_reads_only_the_text_column(spark, sf_dir):
    text = plan_text(corpus.word_count(spark, sf_dir))
    assert "ReadSchema: struct<text:string>" in text


def test_topic_filter_reaches_the_scan(spark, sf_dir):
    text = plan_text(topics.topic_word_count(spark, sf_dir))
    pushed = text.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "EqualTo(topic,feed.lines)" in pushed


def test_top_k_per_group_is_limited_before_the_shuffle(spark):
    from tidewater.streaming.jobs import top_per_group

    df = spark.createDataFrame([(1, "a", 3), (1, "b", 2)], "g int, word string, cnt bigint")
    assert "WindowGroupLimit" in plan_text(top_per_group(df, "g", 3))
