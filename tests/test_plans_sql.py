"""Each batch job against its cross-check SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_bag, assert_same_list
from tidewater.plans import corpus, scores, students, topics

BAG_CASES = {
    "word_count": (corpus.word_count, corpus.WORD_COUNT_SQL),
    "words_not_blocked": (corpus.words_not_blocked, corpus.WORDS_NOT_BLOCKED_SQL),
    "word_count_by_file": (corpus.word_count_by_file, corpus.WORD_COUNT_BY_FILE_SQL),
    "line_copies": (corpus.line_copies, corpus.LINE_COPIES_SQL),
    "token_arrays": (corpus.token_arrays, corpus.TOKEN_ARRAYS_SQL),
    "tokens_with_position": (corpus.tokens_with_position, corpus.TOKENS_WITH_POSITION_SQL),
    "line_token_stats": (corpus.line_token_stats, corpus.LINE_TOKEN_STATS_SQL),
    "word_length_histogram": (corpus.word_length_histogram, corpus.WORD_LENGTH_HISTOGRAM_SQL),
    "file_keywords": (corpus.file_keywords, corpus.FILE_KEYWORDS_SQL),
    "daily_digest": (corpus.daily_digest, corpus.DAILY_DIGEST_SQL),
    "next_words": (corpus.next_words, corpus.NEXT_WORDS_SQL),
    "score_runs": (scores.score_runs, scores.SCORE_RUNS_SQL),
    "line_no_plus_one": (corpus.line_no_plus_one, corpus.LINE_NO_PLUS_ONE_SQL),
    "subject_totals": (scores.subject_totals, scores.SUBJECT_TOTALS_SQL),
    "subject_score_lists": (scores.subject_score_lists, scores.SUBJECT_SCORE_LISTS_SQL),
    "subject_means": (scores.subject_means, scores.SUBJECT_MEANS_SQL),
    "total_score": (scores.total_score, scores.TOTAL_SCORE_SQL),
    "sum_count_mean": (scores.sum_count_mean, scores.SUM_COUNT_MEAN_SQL),
    "subject_fold": (scores.subject_fold, scores.SUBJECT_TOTAL_N_MEAN_SQL),
    "subject_combine": (scores.subject_combine, scores.SUBJECT_TOTAL_N_MEAN_SQL),
    "aggregates_persisted": (scores.aggregates_persisted, scores.SUBJECT_TOTAL_N_MEAN_SQL),
    "orphan_score_ids": (scores.orphan_score_ids, scores.ORPHAN_SCORE_IDS_SQL),
    "score_arithmetic": (scores.score_arithmetic, scores.SCORE_ARITHMETIC_SQL),
    "subject_total_labels": (scores.subject_total_labels, scores.SUBJECT_TOTAL_LABELS_SQL),
    "subject_scores_joined": (scores.subject_scores_joined, scores.SUBJECT_SCORES_JOINED_SQL),
    "score_default_zero": (scores.score_default_zero, scores.SCORE_DEFAULT_ZERO_SQL),
    "scores_even": (scores.scores_even, scores.SCORES_EVEN_SQL),
    "score_squares": (scores.score_squares, scores.SCORE_SQUARES_SQL),
    "scores_with_max": (scores.scores_with_max, scores.SCORES_WITH_MAX_SQL),
    "scores_with_student_names": (scores.scores_with_student_names,
                                  scores.SCORES_WITH_STUDENT_NAMES_SQL),
    "subject_pairs": (scores.subject_pairs, scores.SUBJECT_PAIRS_SQL),
    "student_names_and_scores": (scores.student_names_and_scores,
                                 scores.STUDENT_NAMES_AND_SCORES_SQL),
    "student_ids_union": (scores.student_ids_union, scores.STUDENT_IDS_UNION_SQL),
    "student_score_report": (scores.student_score_report, scores.STUDENT_SCORE_REPORT_SQL),
    "age_24_minus_one": (students.age_24_minus_one, students.AGE_24_MINUS_ONE_SQL),
    "global_view_age_24_minus_one": (students.global_view_age_24_minus_one,
                                     students.AGE_24_MINUS_ONE_SQL),
    "age_cast": (students.age_cast, students.AGE_CAST_SQL),
    "valid_students": (students.valid_students, students.VALID_STUDENTS_SQL),
    "row_records": (students.row_records, students.ROW_RECORDS_SQL),
    "names_to_people": (students.names_to_people, students.NAMES_TO_PEOPLE_SQL),
    "person_records": (students.person_records, students.PERSON_RECORDS_SQL),
    "name_parts": (students.name_parts, students.NAME_PARTS_SQL),
    "key_skew_report": (topics.key_skew_report, topics.KEY_SKEW_REPORT_SQL),
    "partition_offset_audit": (topics.partition_offset_audit, topics.PARTITION_OFFSET_AUDIT_SQL),
    "late_records": (topics.late_records, topics.LATE_RECORDS_SQL),
    "records_per_interval": (topics.records_per_interval, topics.RECORDS_PER_4S_SQL),
}

ORDERED_CASES = {
    "preview_first_lines": (corpus.preview_first_lines, corpus.PREVIEW_FIRST_LINES_SQL),
    "subjects_by_total_desc": (scores.subjects_by_total_desc, scores.SUBJECTS_BY_TOTAL_DESC_SQL),
    "subjects_by_total_asc": (scores.subjects_by_total_asc, scores.SUBJECTS_BY_TOTAL_ASC_SQL),
}


@pytest.mark.parametrize("name", sorted(BAG_CASES))
def test_job_matches_sql(name, spark, sf_dir, duck):
    job, sql = BAG_CASES[name]
    assert_same_bag(job(spark, sf_dir).collect(), duck.execute(sql).fetchall())


@pytest.mark.parametrize("name", sorted(ORDERED_CASES))
def test_ordered_job_matches_sql(name, spark, sf_dir, duck):
    job, sql = ORDERED_CASES[name]
    assert_same_list(job(spark, sf_dir).collect(), duck.execute(sql).fetchall())


def test_student_quarantine_holds_the_rest(spark, sf_dir, duck):
    valid = students.valid_students(spark, sf_dir).count()
    quarantined = students.student_quarantine(spark, sf_dir)
    total = duck.execute("SELECT count(*) FROM student_rows").fetchall()[0][0]
    assert valid + quarantined.count() == total
    assert quarantined.where("reason IS NULL").count() == 0


def test_validation_writes_clean_and_quarantine_tables(spark, sf_dir, duck, tmp_path):
    clean = students.validate_students_to_tables(spark, sf_dir, str(tmp_path / "clean"),
                                                 str(tmp_path / "quarantine"))
    assert_same_bag(clean.collect(), duck.execute(students.VALID_STUDENTS_SQL).fetchall())
    quarantined = spark.read.parquet(str(tmp_path / "quarantine"))
    total = duck.execute("SELECT count(*) FROM student_rows").fetchall()[0][0]
    assert clean.count() + quarantined.count() == total


def test_person_records_write_a_quarantine_table(spark, sf_dir, tmp_path):
    records = students.person_records_to_tables(spark, sf_dir, str(tmp_path / "records"),
                                                str(tmp_path / "quarantine"))
    assert_same_bag(records.collect(), students.person_records(spark, sf_dir).collect())
    assert_same_bag(spark.read.parquet(str(tmp_path / "quarantine")).collect(),
                    students.person_quarantine(spark, sf_dir).collect())
