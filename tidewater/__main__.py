"""Run a batch job over a folder of tables and write its result.

    python -m tidewater --list
    python -m tidewater corpus.word_count /data/tables /data/out/word_counts
    python -m tidewater topics.late_records /data/tables /data/out/late --format json

Jobs are the functions of ``tidewater.plans`` that take ``(spark, folder)``
and need no other argument.  The result is written into a new folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from tidewater.plans import corpus, scores, students, topics

MODULES = {"corpus": corpus, "scores": scores, "students": students, "topics": topics}


def batch_jobs() -> dict[str, Callable]:
    """Every plan function whose only required parameters are (spark, folder)."""
    jobs = {}
    for prefix, module in MODULES.items():
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p.name for p in params if p.default is inspect.Parameter.empty]
            if required == ["spark", "folder"]:
                jobs[f"{prefix}.{name}"] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tidewater", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, such as corpus.word_count")
    parser.add_argument("folder", nargs="?", help="folder holding the tables as <name>.parquet")
    parser.add_argument("out", nargs="?", help="new folder for the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = batch_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not (args.folder and args.out):
        parser.error("give a listed job, the tables folder and a new output folder")
    from pyspark.sql import SparkSession

    from tidewater.session import build_session

    active = SparkSession.getActiveSession()
    spark = active or build_session(app=f"tidewater {args.job}")
    try:
        result = jobs[args.job](spark, args.folder)
        writer = result.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.save(args.out)
    finally:
        if active is None:
            spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
