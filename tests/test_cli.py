"""The command-line entry lists the batch jobs and writes a job's result to a new folder."""

from __future__ import annotations

import os

from tidewater.__main__ import batch_jobs, main


def test_jobs_are_listed(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "corpus.word_count" in out and "topics.late_records" in out
    assert all(name.count(".") == 1 for name in batch_jobs())


def test_a_job_writes_its_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "counts")
    assert main(["corpus.word_count", small_dir, out, "--format", "json"]) == 0
    assert any(name.endswith(".json") for name in os.listdir(out))
