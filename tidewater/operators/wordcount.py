"""Word counting and the token-level reports built on it.

All operators take a DataFrame of text lines and the name of its text column.
Tokens come from :func:`tidewater.functions.tokens.split_tokens`.  Counting is
a ``groupBy().count()``: Spark aggregates partially inside each map task, so a
word that holds a third of all tokens still leaves every task as one row and
the shuffle carries at most one row per distinct word and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.text import pair_line
from tidewater.functions.tokens import split_tokens
from tidewater.operators.transforms import attach_scalar

DAY_US = 86_400_000_000


def token_arrays(lines: DataFrame, text: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """One row per line: the ``keep`` columns and ``tokens``, the line's token array."""
    return lines.select(*keep, split_tokens(text).alias("tokens"))


def tokens(
    lines: DataFrame,
    text: str = "text",
    keep: Sequence[str] = (),
    pos: str | None = None,
    token: str = "token",
) -> DataFrame:
    """One row per token: the ``keep`` columns, optionally its 0-based ``pos``, and ``token``.

    A line of only spaces gives no row; an empty line gives one empty token.
    """
    arr = split_tokens(text)
    if pos is None:
        return lines.select(*keep, F.explode(arr).alias(token))
    return lines.select(*keep, F.posexplode(arr).alias(pos, token))


def count_words(
    lines: DataFrame,
    text: str = "text",
    by: Sequence[str] = (),
    word: str = "word",
    cnt: str = "cnt",
) -> DataFrame:
    """Occurrences of each distinct token, optionally per group of ``by`` columns."""
    toks = tokens(lines, text, keep=by, token=word)
    return toks.groupBy(*by, word).agg(F.count(F.lit(1)).alias(cnt))


def drop_blocked(toks: DataFrame, blocklist: DataFrame, token: str = "token",
                 block_col: str = "token") -> DataFrame:
    """Remove tokens equal (exact code points, no trimming) to any blocklist entry.

    A left-anti join against the distinct entries; Spark picks the join by size.
    """
    listed = blocklist.select(F.col(block_col).alias("__blocked")).where(
        F.col("__blocked").isNotNull()).distinct()
    return toks.join(listed, toks[token] == listed["__blocked"], "left_anti")


def count_words_not_blocked(lines: DataFrame, blocklist: DataFrame, text: str = "text",
                            block_col: str = "token") -> DataFrame:
    """Count of every word that isn't on the blocklist: (word, cnt).

    Words are counted first, so the blocklist meets one row per distinct word
    and a frequent word never crosses the shuffle token by token.
    """
    return drop_blocked(count_words(lines, text), blocklist, token="word", block_col=block_col)


def word_length_histogram(lines: DataFrame, text: str = "text") -> DataFrame:
    """Per token length in code points: distinct words and total occurrences.

    Counts words first (map-side combined), then folds the small per-word
    table by length, so no raw token crosses the second shuffle.
    """
    counts = count_words(lines, text)
    return (counts.groupBy(F.length("word").alias("len"))
            .agg(F.count(F.lit(1)).alias("words"), F.sum("cnt").alias("tokens")))


def line_token_stats(lines: DataFrame, text: str = "text", key: str = "line_id") -> DataFrame:
    """Per line: number of tokens and number of empty tokens (no explode, no shuffle)."""
    arr = split_tokens(text)
    return lines.select(
        key,
        F.size(arr).alias("n_tokens"),
        F.size(F.filter(arr, lambda t: t == F.lit(""))).alias("n_empty"),
    )


def line_copies(lines: DataFrame, text: str = "text", source: str = "file_name") -> DataFrame:
    """Texts carried by two or more lines, with the number of lines and of distinct sources.

    Two partial aggregations instead of a distinct count: first per (text,
    source), then per text, so a text repeated in many files never gathers
    its raw lines in one task.
    """
    per_source = lines.groupBy(text, source).agg(F.count(F.lit(1)).alias("n"))
    return (per_source.groupBy(text)
            .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("files"))
            .where(F.col("copies") >= 2))


def pair_lines(counts: DataFrame, key: str = "word", value: str = "cnt") -> DataFrame:
    """Render (key, value) rows as ``(key,value)`` text lines in a ``value`` column."""
    return counts.select(pair_line(key, value).alias("value"))


def parse_pair_lines(lines: DataFrame, key: str = "word", value: str = "cnt",
                     line: Column | str = "value") -> DataFrame:
    """Inverse of :func:`pair_lines`: the count is the digits after the last comma."""
    col = F.col(line) if isinstance(line, str) else line
    pattern = r"(?s)^\((.*),(-?[0-9]+)\)\z"
    return lines.select(
        F.regexp_extract(col, pattern, 1).alias(key),
        F.regexp_extract(col, pattern, 2).cast("bigint").alias(value),
    )


def telling_words(lines: DataFrame, source: str, text: str = "text", k: int = 10) -> DataFrame:
    """The ``k`` words that set each source apart: (source, rank, word, tf, df, score).

    ``tf`` is a word's count in the source, ``df`` the number of sources that hold
    it, and the score ``tf * ln(sources / df)``.  Ties, to six decimals, go to the
    lesser word.
    """
    counts = count_words(lines, text, by=(source,), cnt="tf")
    held = counts.groupBy("word").agg(F.count("*").alias("df"))
    with_total = attach_scalar(counts.join(held, "word"), lines.select(source).distinct().select(F.count("*")), "__sources")
    scored = with_total.withColumn("score", F.col("tf") * F.log(F.col("__sources") / F.col("df")))
    order = Window.partitionBy(source).orderBy(F.desc(F.round("score", 6)), "word")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(source, "rank", "word", "tf", "df", "score"))


def daily_digest(lines: DataFrame, ts: str, source: str, text: str = "text") -> DataFrame:
    """Per UTC day of ``ts``: (day, files, lines, tokens, words, new_words, vocabulary).

    A word is new on the first day that has it, so the vocabulary is the running
    sum of new words.  Only one row per day is ever put in order.
    """
    dated = lines.select(F.date_from_unix_date(F.floor(F.unix_micros(ts) / DAY_US).cast("int")).alias("day"), source, text)
    brought = dated.groupBy("day", source).agg(F.count("*").alias("n")).groupBy("day").agg(
        F.count("*").alias("files"), F.sum("n").alias("lines"))
    counts = count_words(dated, text, by=("day",))
    used = counts.groupBy("day").agg(F.sum("cnt").alias("tokens"), F.count("*").alias("words"))
    first = counts.groupBy("word").agg(F.min("day").alias("day")).groupBy("day").agg(F.count("*").alias("new_words"))
    days = brought.join(used, "day", "left").join(first, "day", "left").fillna(0)
    return days.withColumn("vocabulary", F.sum("new_words").over(Window.orderBy("day")))


def next_words(lines: DataFrame, text: str = "text", k: int = 3) -> DataFrame:
    """The ``k`` words that most often follow each word in a line: (word, rank, next_word, cnt, followed)."""
    words = F.filter(split_tokens(text), lambda t: t != "")
    pairs = lines.select(words.alias("w")).where(F.size("w") > 1).select(F.explode(F.arrays_zip(
        F.slice("w", F.lit(1), F.size("w") - 1).alias("word"), F.slice("w", F.lit(2), F.size("w")).alias("next_word"))).alias("p"))
    counts = pairs.groupBy("p.word", "p.next_word").agg(F.count("*").alias("cnt"))
    followed = counts.groupBy("word").agg(F.sum("cnt").alias("followed"))
    order = Window.partitionBy("word").orderBy(F.desc("cnt"), "next_word")
    return (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(followed, "word")
            .select("word", "rank", "next_word", "cnt", "followed"))
