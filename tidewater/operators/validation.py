"""Binding raw rows to typed records, with quarantines for rows that do not fit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tidewater.functions.numbers import decimal_text

ID_PATTERN = r"^[0-9]+\z"


class MissingFieldError(ValueError):
    """A record type names a field that the data does not have."""


def typed_records(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind a frame to a record type by field name, failing when a field is missing.

    Columns are reordered to the schema, extra columns are dropped and values
    are cast to the field types; a missing field raises instead of being
    filled with nulls.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise MissingFieldError(f"no field named {', '.join(repr(m) for m in missing)} in the input")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def bind_schema_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind the columns of ``df`` to ``schema`` by position: rename and cast."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, got {len(df.columns)}")
    return df.select(*[F.col(c).cast(f.dataType).alias(f.name)
                       for c, f in zip(df.columns, schema.fields)])


def split_student_rows(rows: DataFrame, id_col: str = "id", name_col: str = "name",
                       age_col: str = "age", max_age: int = 150) -> tuple[DataFrame, DataFrame]:
    """Split raw text rows into typed valid rows and a quarantine with a reason.

    Valid: the id is one or more digits, the name is not null and not only
    spaces, and the age reads as a whole number from 0 to ``max_age``
    (``'23.0'`` passes, ``'23.5'`` does not).  Valid rows come back as
    (id, name, age int); every other row comes back unchanged with ``reason``.
    Both outputs are filters of one projection, so together they hold every
    input row exactly once.
    """
    age = decimal_text(age_col)
    reason = (
        F.when(F.col(id_col).isNull() | ~F.col(id_col).rlike(ID_PATTERN), F.lit("bad id"))
        .when(F.col(name_col).isNull() | (F.trim(F.col(name_col)) == ""), F.lit("bad name"))
        .when(age.isNull() | (age != F.floor(age)) | (age < 0) | (age > max_age), F.lit("bad age"))
    )
    checked = rows.withColumn("__reason", reason).withColumn("__age", age)
    valid = checked.where(F.col("__reason").isNull()).select(
        id_col, name_col, F.col("__age").cast("int").alias(age_col))
    quarantine = checked.where(F.col("__reason").isNotNull()).select(
        *rows.columns, F.col("__reason").alias("reason"))
    return valid, quarantine


#: Marks a number kept as text; Unicode reserves this code point for internal use.
NUMBER_MARK = "\ufdd0"
#: The rest of a line up to its next number outside quoted strings, and that number.
NEXT_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def _json_object(line: Column, fields: Sequence[str]) -> Column:
    """``line`` as one JSON object with its ``fields`` as text; null when it is anything else.

    The line is parsed as the only element of an array, and must also stand as
    the value of an object, so no text after the object passes.  A repeated
    field name is allowed; the last one counts.  Parsing rewrites numbers, so
    the values are read from a copy whose numbers are marked strings.
    """
    schema = ArrayType(StructType([StructField(f, StringType()) for f in fields]))

    def parsed(text: Column) -> Column:
        return F.from_json(F.concat(F.lit("["), text, F.lit("]")), schema,
                           {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})

    alone = F.json_object_keys(F.concat(F.lit('{"line":'), line, F.lit("}"))) == F.array(F.lit("line"))
    valid = line.rlike(r"^[ \t\r\n]*\{") & alone & (F.size(parsed(line)) == 1)
    return F.when(valid, parsed(F.regexp_replace(line, NEXT_NUMBER, f'$1"{NUMBER_MARK}$2"'))[0])


def parse_json_records(lines: DataFrame, fields: Sequence[str], line_col: str = "line", key_col: str = "line_no") -> DataFrame:
    """(key, line, ``record``, ``names``) of each line: its fields as text and all its field names, null if it is no record."""
    record = lines.select(key_col, line_col, _json_object(F.col(line_col), fields).alias("record"))
    return record.withColumn("names", F.when(F.col("record").isNotNull(), F.json_object_keys(line_col)))


def split_parsed(parsed: DataFrame, fields: Sequence[str], line_col: str = "line",
                 key_col: str = "line_no") -> tuple[DataFrame, DataFrame]:
    """Records as (key, *fields) and the quarantine as (key, line) of parsed lines."""
    number = f'"?{NUMBER_MARK}([^",\\]}}]+)"?'
    records = parsed.where("record is not null").select(
        key_col, *[F.regexp_replace(F.col("record")[f], number, "$1").alias(f) for f in fields])
    return records, parsed.where("record is null").select(key_col, line_col)


def split_json_records(lines: DataFrame, fields: Sequence[str], line_col: str = "line",
                       key_col: str = "line_no") -> tuple[DataFrame, DataFrame]:
    """Parse JSON Lines into text fields, setting aside lines that are not one JSON object.

    A record is a line that parses as exactly one JSON object (white space
    around it allowed).  Each field is its string value with escapes decoded;
    any other JSON value is given as its compact JSON text, numbers as they
    are written; a missing field or JSON null gives null.  Returns (records,
    quarantine): records as (key, *fields), quarantine as (key, line).
    """
    return split_parsed(parse_json_records(lines, fields, line_col, key_col), fields, line_col, key_col)


def require_fields(lines: DataFrame, fields: Sequence[str], line_col: str = "line") -> None:
    """Raise :class:`MissingFieldError` when no record among the lines has one of ``fields``."""
    require_parsed_fields(parse_json_records(lines.withColumn("line_no", F.lit(0)), fields, line_col), fields)


def require_parsed_fields(parsed: DataFrame, fields: Sequence[str]) -> None:
    """Raise :class:`MissingFieldError` when no parsed record has one of ``fields``."""
    found = parsed.agg(*[F.max(F.coalesce(F.array_contains("names", f), F.lit(False))).alias(f) for f in fields]).first()
    missing = [f for f in fields if not (found and found[f])]
    if missing:
        raise MissingFieldError(f"no record has the field {', '.join(repr(m) for m in missing)}")
