"""Text and byte expressions: UTF-8 decoding, UTF-16 lengths, record rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(raw: Column | str) -> Column:
    """Decode bytes as UTF-8, each maximal invalid byte sequence becoming one U+FFFD.

    Casting binary to string keeps the bytes as they are; ``make_valid_utf8``
    then applies the Unicode replacement rule (the same one Python's
    ``bytes.decode('utf-8', 'replace')`` uses).  Null stays null.
    """
    return F.make_valid_utf8(_col(raw).cast("string"))


def is_valid_utf8(raw: Column | str) -> Column:
    """Whether the bytes are well-formed UTF-8; null for null."""
    return F.is_valid_utf8(_col(raw).cast("string"))


def utf16_length(text: Column | str) -> Column:
    """Length in UTF-16 code units: characters above U+FFFF count two; null for null."""
    return (F.octet_length(F.encode(_col(text), "UTF-16BE")) / 2).cast("int")


def bracket_record(*cols: Column | str) -> Column:
    """Render fields as ``[a,b,c]`` in the given order; a null field is written ``null``.

    No quoting or escaping: this is the positional record text of a JVM ``Row``.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit("null")) for c in cols]
    return F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]"))


def pair_line(key: Column | str, value: Column | str) -> Column:
    """Render a key and a value as the text line ``(key,value)``."""
    return F.format_string("(%s,%s)", _col(key), _col(value))
