"""tidewater: word counting, table jobs and message-stream jobs on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators (``operators``),
column expressions (``functions``), readers and writers (``sources``), batch
jobs over named tables (``plans``) and Structured Streaming jobs
(``streaming``).  Everything is expressed with the DataFrame / SQL API so that
Catalyst plans it and Tungsten runs it; Python code runs on executors only
where a job needs per-partition logic (Arrow batches) or user state.
"""

__version__ = "0.1.0"
