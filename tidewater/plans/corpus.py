"""Batch jobs over ``corpus_lines``: the lines of a folder of text files.

Each job takes ``(spark, folder)`` where ``folder`` holds the tables as
``<name>.parquet``.  The ``*_SQL`` constants state the same results in DuckDB
SQL over views named like the tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.tokens import duckdb_tokens
from tidewater.operators import sampling, sketches, wordcount
from tidewater.sources import files
from tidewater.sources.tables import read_table

TOKENS = duckdb_tokens("text")


def corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus_lines table as it is."""
    return read_table(spark, folder, "corpus_lines")


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every token over all corpus lines: (word, cnt)."""
    return wordcount.count_words(corpus(spark, folder).select("text"), "text")


WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest({TOKENS}) AS word FROM corpus_lines)
GROUP BY word
"""


def words_not_blocked(spark: SparkSession, folder: str) -> DataFrame:
    """Word count after dropping tokens equal to a ``block_tokens`` entry: (word, cnt)."""
    return wordcount.count_words_not_blocked(corpus(spark, folder).select("text"),
                                             read_table(spark, folder, "block_tokens"))


WORDS_NOT_BLOCKED_SQL = f"""
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest({TOKENS}) AS word FROM corpus_lines)
WHERE word NOT IN (SELECT token FROM block_tokens WHERE token IS NOT NULL)
GROUP BY word
"""


def word_count_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per file: (file_name, word, cnt)."""
    return wordcount.count_words(corpus(spark, folder).select("file_name", "text"), "text",
                                 by=("file_name",))


WORD_COUNT_BY_FILE_SQL = f"""
SELECT file_name, word, count(*)::BIGINT AS cnt
FROM (SELECT file_name, unnest({TOKENS}) AS word FROM corpus_lines)
GROUP BY file_name, word
"""


def line_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Texts carried by two or more lines: (text, copies, files)."""
    return wordcount.line_copies(corpus(spark, folder), "text", "file_name")


LINE_COPIES_SQL = """
SELECT text, count(*)::BIGINT AS copies, count(DISTINCT file_name)::BIGINT AS files
FROM corpus_lines GROUP BY text HAVING count(*) >= 2
"""


def preview_first_lines(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` lines with the smallest line_id, in line_id order, text not cut short.

    ``orderBy().limit()`` is planned as a per-partition top-n plus one small
    merge, never a full sort.
    """
    return (corpus(spark, folder).select("line_id", "file_name", "line_no", "text")
            .orderBy("line_id").limit(n))


PREVIEW_FIRST_LINES_SQL = """
SELECT line_id, file_name, line_no, text FROM corpus_lines ORDER BY line_id LIMIT 20
"""


def token_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Per line: (line_id, tokens)."""
    return wordcount.token_arrays(corpus(spark, folder), "text", keep=("line_id",))


TOKEN_ARRAYS_SQL = f"SELECT line_id, {TOKENS} AS tokens FROM corpus_lines"


def tokens_with_position(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token: (line_id, pos, token)."""
    return wordcount.tokens(corpus(spark, folder), "text", keep=("line_id",), pos="pos")


TOKENS_WITH_POSITION_SQL = f"""
SELECT line_id, (generate_subscripts(toks, 1) - 1)::INTEGER AS pos, unnest(toks) AS token
FROM (SELECT line_id, {TOKENS} AS toks FROM corpus_lines)
"""


def line_token_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per line: (line_id, n_tokens, n_empty)."""
    return wordcount.line_token_stats(corpus(spark, folder), "text", "line_id")


LINE_TOKEN_STATS_SQL = f"""
SELECT line_id, len(toks)::INTEGER AS n_tokens,
       len(list_filter(toks, lambda x: x = ''))::INTEGER AS n_empty
FROM (SELECT line_id, {TOKENS} AS toks FROM corpus_lines)
"""


def word_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per token length in code points: (len, words, tokens)."""
    return wordcount.word_length_histogram(corpus(spark, folder).select("text"), "text")


WORD_LENGTH_HISTOGRAM_SQL = f"""
SELECT length(word)::INTEGER AS len, count(*)::BIGINT AS words, sum(cnt)::BIGINT AS tokens
FROM (SELECT word, count(*) AS cnt
      FROM (SELECT unnest({TOKENS}) AS word FROM corpus_lines) GROUP BY word)
GROUP BY length(word)
"""


def line_no_plus_one(spark: SparkSession, folder: str) -> DataFrame:
    """Per line: (line_id, next_line_no) with the line number widened to bigint."""
    return corpus(spark, folder).select(
        "line_id", (F.col("line_no").cast("bigint") + 1).alias("next_line_no"))


LINE_NO_PLUS_ONE_SQL = "SELECT line_id, line_no::BIGINT + 1 AS next_line_no FROM corpus_lines"


def distinct_words_approx(spark: SparkSession, folder: str) -> DataFrame:
    """An estimate of the number of distinct tokens, within 2% relative error."""
    toks = wordcount.tokens(corpus(spark, folder).select("text"), "text", token="word")
    return sketches.approx_distinct(toks, "word", "distinct_words")


def sample_with_replacement(spark: SparkSession, folder: str, fraction: float = 0.5,
                            seed: int | None = None) -> DataFrame:
    """Lines drawn with replacement: each appears Poisson(fraction) times: (line_id, text)."""
    return sampling.sample_with_replacement(corpus(spark, folder).select("line_id", "text"),
                                            fraction, keys=("line_id",), seed=seed)


def sample_exact(spark: SparkSession, folder: str, n: int = 3,
                 seed: int | None = None) -> DataFrame:
    """Exactly ``min(n, N)`` different lines chosen uniformly: (line_id, text)."""
    return sampling.sample_exact(corpus(spark, folder).select("line_id", "text"), n,
                                 keys=("line_id",), seed=seed)


def word_frequency_sampled(spark: SparkSession, folder: str, fraction: float = 0.1,
                           seed: int | None = None) -> DataFrame:
    """Corpus word counts estimated from a ``fraction`` sample of lines: (word, est_cnt)."""
    kept = sampling.sample_fraction(corpus(spark, folder).select("line_id", "text"), fraction,
                                    keys=("line_id",), seed=seed)
    counts = wordcount.count_words(kept, "text")
    scale = 1.0 / float(fraction)
    return counts.select("word", (F.col("cnt") * F.lit(scale)).alias("est_cnt"))


def word_count_files(spark: SparkSession, input_folder: str, output_folder: str) -> DataFrame:
    """Count every token of every line of every text file under ``input_folder``.

    The counts are written as ``(word,cnt)`` text lines into ``output_folder``
    (which must not exist yet); the returned frame reads those lines back as
    (word, cnt).
    """
    lines = files.read_text_lines(spark, input_folder)
    counts = wordcount.count_words(lines, "value")
    files.write_text(wordcount.pair_lines(counts), output_folder)
    return wordcount.parse_pair_lines(spark.read.text(output_folder))


def file_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words that best set each file apart from the others: (file_name, rank, word, tf, df, score)."""
    return wordcount.telling_words(corpus(spark, folder).select("file_name", "text"), "file_name")


FILE_KEYWORDS_SQL = f"""
WITH tf AS ({WORD_COUNT_BY_FILE_SQL}), df AS (SELECT word, count(*)::BIGINT AS df FROM tf GROUP BY word),
scored AS (SELECT file_name, word, cnt AS tf, df, cnt * ln((SELECT count(DISTINCT file_name) FROM corpus_lines) / df) AS score
           FROM tf JOIN df USING (word))
SELECT file_name, rank::INTEGER AS rank, word, tf, df, score FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY round(score, 6) DESC, word) AS rank FROM scored) WHERE rank <= 10
"""


def daily_digest(spark: SparkSession, folder: str) -> DataFrame:
    """How much text each day's files bring, and how many words no earlier day had."""
    return wordcount.daily_digest(corpus(spark, folder), "file_time", "file_name")


DAILY_DIGEST_SQL = f"""
WITH toks AS (SELECT file_time::DATE AS day, unnest({TOKENS}) AS word FROM corpus_lines),
first AS (SELECT word, min(day) AS day FROM toks GROUP BY word)
SELECT day, count(DISTINCT file_name) AS files, count(*) AS lines,
       (SELECT count(*) FROM toks t WHERE t.day = d.day) AS tokens,
       (SELECT count(DISTINCT word) FROM toks t WHERE t.day = d.day) AS words,
       (SELECT count(*) FROM first f WHERE f.day = d.day) AS new_words,
       (SELECT count(*) FROM first f WHERE f.day <= d.day) AS vocabulary
FROM (SELECT file_time::DATE AS day, file_name FROM corpus_lines) d GROUP BY day
"""


def next_words(spark: SparkSession, folder: str) -> DataFrame:
    """The three words that most often come right after each word of the corpus."""
    return wordcount.next_words(corpus(spark, folder).select("text"))


NEXT_WORDS_SQL = """
WITH w AS (SELECT line_id, generate_subscripts(ws, 1) AS pos, unnest(ws) AS word
           FROM (SELECT line_id, [t FOR t IN string_split(text, ' ') IF t <> ''] AS ws FROM corpus_lines)),
p AS (SELECT word, next_word, count(*)::BIGINT AS cnt
      FROM (SELECT word, lead(word) OVER (PARTITION BY line_id ORDER BY pos) AS next_word FROM w)
      WHERE next_word IS NOT NULL GROUP BY ALL)
SELECT word, rank::INTEGER AS rank, next_word, cnt, followed FROM (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY cnt DESC, next_word) AS rank,
         sum(cnt) OVER (PARTITION BY word)::BIGINT AS followed FROM p) WHERE rank <= 3
"""


def archive_by_day(lines: DataFrame, archive_folder: str) -> None:
    """Write lines into an archive split by the UTC day of ``file_time``.

    Days among ``lines`` replace what the archive holds of them, and no other
    day changes; give all lines of a day at once.  A large day is written by
    several tasks.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("file_time") / wordcount.DAY_US).cast("int"))
    (lines.withColumn("day", day).hint("rebalance", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(archive_folder))


def read_archive(spark: SparkSession, archive_folder: str) -> DataFrame:
    """The archive's lines with their ``day`` first; a filter on it reads only those days."""
    rows = spark.read.parquet(archive_folder)
    return rows.select("day", *[c for c in rows.columns if c != "day"])


DAILY_ARCHIVE_SQL = "SELECT file_time::DATE AS day, line_id, file_name, file_time, line_no, text FROM corpus_lines"
