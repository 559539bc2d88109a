"""Writers with side channels: per-task export files and counters taken while writing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation


def write_rows_per_task(df: DataFrame, folder: str) -> None:
    """Each task writes the rows it holds to one JSON-lines file of its own in a new ``folder``.

    Nothing is returned to the driver.  A task's file counts only once the task
    is committed, so a retried task does not leave its rows twice.
    """
    df.write.json(folder)


def write_parquet_observed(df: DataFrame, path: str, counters: dict[str, Column],
                           mode: str = "errorifexists") -> dict[str, int]:
    """Write ``df`` as Parquet and return aggregate ``counters`` taken in the same pass.

    ``observe`` evaluates the aggregates inside the writing job; metrics of a
    failed task attempt are discarded, so a retried row counts once.
    """
    obs = Observation("write_counters")
    observed = df.observe(obs, *[c.alias(name) for name, c in counters.items()])
    observed.write.mode(mode).parquet(path)
    return dict(obs.get)
