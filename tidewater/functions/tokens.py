"""Tokenizing text at single spaces.

Lines are split at every U+0020 the way ``String.split(" ")`` does on the JVM:
empty tokens from leading or doubled spaces are kept, trailing empty tokens are
dropped, an empty line gives one empty token and a line of only spaces gives
none.  Tabs, no-break and zero-width spaces are ordinary characters and stay
inside tokens.  The expression is pure Catalyst, so it runs inside whole-stage
code generation with no Python worker involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(text: Column | str) -> Column:
    """Array of the space-separated tokens of ``text``; null for a null text.

    ``rtrim`` removes only U+0020, so trailing empty tokens disappear while
    leading and inner ones survive ``split(..., -1)``.
    """
    col = F.col(text) if isinstance(text, str) else text
    trimmed = F.rtrim(col)
    return (
        F.when(col.isNull(), F.lit(None).cast("array<string>"))
        .when(col == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


# DuckDB form of the same rule, used by the cross-check SQL in tests.
DUCKDB_SPLIT_TOKENS = (
    "CASE WHEN {c} IS NULL THEN NULL "
    "WHEN {c} = '' THEN [''] "
    "WHEN rtrim({c}, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim({c}, ' '), ' ') END"
)


def duckdb_tokens(column: str) -> str:
    """The DuckDB expression that tokenizes ``column`` like ``split_tokens``."""
    return DUCKDB_SPLIT_TOKENS.format(c=column)
