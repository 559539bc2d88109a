"""Batch jobs over ``student_rows`` (id, name, age, all text) and ``person_lines`` (JSON Lines).

Ages are typed by hand, so every numeric use reads them with
:func:`tidewater.functions.numbers.decimal_text`: unreadable values become
null and never raise.  The ``*_SQL`` constants state the results in DuckDB SQL.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidewater.functions.numbers import decimal_text, duckdb_decimal
from tidewater.functions.text import bracket_record
from tidewater.operators import transforms, udfs, validation
from tidewater.session import checkpointed
from tidewater.sources import files, jdbc, writers
from tidewater.sources.catalog import register_global_view, register_view
from tidewater.sources.tables import read_table

AGE = duckdb_decimal("age")

# The session-view query: name and age minus one of every student aged exactly 24.
# The age test reads the stored text, not the computed column.
AGE_24_MINUS_ONE_TEMPLATE = (
    "SELECT name, try_cast(trim(age) AS DOUBLE) - 1 AS age FROM {view} "
    r"WHERE trim(age) RLIKE '^[+-]?[0-9]+([.][0-9]+)?\\z' "
    "AND try_cast(trim(age) AS DOUBLE) = 24"
)


def students(spark: SparkSession, folder: str) -> DataFrame:
    """The student_rows table as it is."""
    return read_table(spark, folder, "student_rows")


def students_below_age(rows: DataFrame, limit: float = 24) -> DataFrame:
    """Name and age, as stored, of rows whose age reads as a number below ``limit``."""
    return rows.where(decimal_text("age") < F.lit(float(limit))).select("name", "age")


STUDENTS_BELOW_24_SQL = f"SELECT name, age FROM student_rows WHERE {AGE} < 24"


def age_24_minus_one(spark: SparkSession, folder: str, view: str = "students") -> DataFrame:
    """SQL over a session view: (name, age - 1) for every student aged exactly 24."""
    register_view(students(spark, folder), view)
    return spark.sql(AGE_24_MINUS_ONE_TEMPLATE.format(view=view))


AGE_24_MINUS_ONE_SQL = f"SELECT name, {AGE} - 1 AS age FROM student_rows WHERE {AGE} = 24"


def global_view_age_24_minus_one(spark: SparkSession, folder: str,
                                 view: str = "students_everywhere") -> DataFrame:
    """The age-24 query run from a second session against an application-wide view."""
    qualified = register_global_view(students(spark, folder), view)
    other = spark.newSession()
    return other.sql(AGE_24_MINUS_ONE_TEMPLATE.format(view=qualified))


def age_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Per row: id, age as stored and age_num, the age read as a double (null when unreadable)."""
    return students(spark, folder).select("id", "age", decimal_text("age").alias("age_num"))


AGE_CAST_SQL = f"SELECT id, age, {AGE} AS age_num FROM student_rows"


def valid_students(spark: SparkSession, folder: str) -> DataFrame:
    """Typed valid rows (id, name, age int); the quarantine is :func:`student_quarantine`."""
    valid, _ = validation.split_student_rows(students(spark, folder))
    return valid


def student_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that failed validation, unchanged, with a reason."""
    _, quarantine = validation.split_student_rows(students(spark, folder))
    return quarantine


VALID_STUDENTS_SQL = f"""
SELECT id, name, ({AGE})::INTEGER AS age FROM student_rows
WHERE regexp_full_match(id, '[0-9]+') AND name IS NOT NULL AND trim(name, ' ') <> ''
  AND {AGE} IS NOT NULL AND {AGE} = floor({AGE}) AND {AGE} BETWEEN 0 AND 150
"""


def nest_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Per row: the row nested as a record ``person`` and its fields read back out."""
    return transforms.nest_and_flatten(students(spark, folder), ("id", "name", "age"), "person")


def row_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per row: the positional record text ``[id,name,age]`` (null fields written ``null``)."""
    return students(spark, folder).select(bracket_record("id", "name", "age").alias("record"))


ROW_RECORDS_SQL = """
SELECT '[' || coalesce(id, 'null') || ',' || coalesce(name, 'null') || ','
       || coalesce(age, 'null') || ']' AS record
FROM student_rows
"""


@dataclass
class Person:
    """A person record: both fields are nullable text."""

    name: str | None
    id: str | None


def record_schema(record_type: type) -> StructType:
    """A ``StructType`` of nullable text fields named after a dataclass's fields, in order."""
    return StructType([StructField(f.name, StringType(), True) for f in fields(record_type)])


PERSON_SCHEMA = StructType([StructField("name", StringType(), True),
                            StructField("id", StringType(), True)])


def people_from_record_type(names: DataFrame, name_col: str = "name") -> DataFrame:
    """Person rows with constant id ``'6'``, bound to the :class:`Person` fields by name."""
    raw = names.select(F.col(name_col).alias("name"), F.lit("6").alias("id"))
    return validation.typed_records(raw, record_schema(Person))


def people_from_schema(records: DataFrame) -> DataFrame:
    """Positional records (column ``fields``) bound to an explicit schema of two text columns."""
    raw = records.select(*[F.col("fields")[k] for k in range(len(PERSON_SCHEMA.fields))])
    return validation.bind_schema_by_position(raw, PERSON_SCHEMA)


def positional_records(df: DataFrame) -> DataFrame:
    """The rows as positional records (one array of field values per row)."""
    return df.select(F.array(*[F.col(c).cast("string") for c in df.columns]).alias("fields"))


def names_to_people(spark: SparkSession, folder: str) -> DataFrame:
    """Every student name (nulls and repeats kept) as a person row (name, id='6').

    The rows are built from the record type, handed on as positional records
    and bound again to the explicit schema.
    """
    people = people_from_record_type(students(spark, folder).select("name"))
    return people_from_schema(positional_records(people))


NAMES_TO_PEOPLE_SQL = "SELECT name, '6' AS id FROM student_rows"


def name_parts(spark: SparkSession, folder: str, view: str = "student_names") -> DataFrame:
    """One row per space-separated part of each name, through a SQL-callable table function."""
    register_view(students(spark, folder).select("id", "name"), view)
    return udfs.name_parts(spark, view, "id", "name")


NAME_PARTS_SQL = """
SELECT id, (generate_subscripts(parts, 1) - 1)::INTEGER AS pos, unnest(parts) AS part
FROM (SELECT id, CASE WHEN name = '' THEN ['']
                      WHEN rtrim(name, ' ') = '' THEN []::VARCHAR[]
                      ELSE string_split(rtrim(name, ' '), ' ') END AS parts
      FROM student_rows WHERE name IS NOT NULL)
"""


def person_records(spark: SparkSession, folder: str) -> DataFrame:
    """JSON person lines bound to (line_no, name, id); non-object lines are left out.

    Fails naming the field when no line carries ``name`` or ``id`` at all.
    Use :func:`person_quarantine` for the lines that are not records.
    """
    lines = read_table(spark, folder, "person_lines")
    validation.require_fields(lines, ("name", "id"))
    records, _ = validation.split_json_records(lines, ("name", "id"))
    return records


PERSON_RECORDS_SQL = """
SELECT line_no, json_extract_string(line, '$.name') AS name, json_extract_string(line, '$.id') AS id
FROM person_lines
WHERE json_valid(line) AND json_type(line::JSON) = 'OBJECT'
"""


def person_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of ``person_lines`` that are not one JSON object: (line_no, line)."""
    _, quarantine = validation.split_json_records(read_table(spark, folder, "person_lines"),
                                                  ("name", "id"))
    return quarantine


def csv_students_below_age(spark: SparkSession, csv_path: str, limit: float = 24) -> DataFrame:
    """From a student CSV read with its header (all text, no inference): name and age below ``limit``."""
    return students_below_age(files.read_csv_with_header(spark, csv_path), limit)


def parquet_round_trip(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet into a new folder and read that folder back."""
    files.write_parquet(df, folder)
    return df.sparkSession.read.parquet(folder)


def export_table_as_json(spark: SparkSession, url: str, table: str, folder: str,
                         properties: dict[str, str] | None = None, **slices) -> DataFrame:
    """Read a whole database table and write it as JSON Lines into a new folder; read it back.

    ``slices`` are the options of :func:`tidewater.sources.jdbc.read_jdbc_table`
    that split the read over several connections.  Fails, leaving the folder unchanged, when ``folder`` already exists.
    """
    rows = jdbc.read_jdbc_table(spark, url, table, properties, **slices)
    files.write_json_lines(rows, folder)
    return spark.read.schema(rows.schema).json(folder)


def write_with_age_counters(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    """Write the rows as Parquet and count, in the same pass, rows and unusable ages."""
    counts = writers.write_parquet_observed(rows, folder, {
        "rows": F.count(F.lit(1)),
        "bad_age": F.count(F.when(decimal_text("age").isNull(), F.lit(1))),
    })
    return spark.createDataFrame([(int(counts["rows"]), int(counts["bad_age"]))],
                                 "rows bigint, bad_age bigint")


def catalog_name_lengths(spark: SparkSession, qualified_table: str) -> DataFrame:
    """Each name of a catalog table with its UTF-16 length from a registered SQL function."""
    return udfs.utf16_lengths(spark, qualified_table, "name", out="namelength")


def catalog_mean_age(spark: SparkSession, qualified_table: str) -> DataFrame:
    """Mean of a catalog table's numeric ``age`` through the registered mean aggregate."""
    return udfs.mean_via_udaf(spark, qualified_table, "age", out="mean_age")


def validate_students_to_tables(spark: SparkSession, folder: str, clean_folder: str,
                                quarantine_folder: str) -> DataFrame:
    """Write typed valid student rows and the quarantine (rows with a reason) as two tables.

    Each write scans the table; that costs less than storing a copy of it on
    the executors.  The returned frame reads the clean table back.
    """
    valid, quarantine = validation.split_student_rows(students(spark, folder))
    files.write_parquet(valid, clean_folder)
    files.write_parquet(quarantine, quarantine_folder)
    return spark.read.parquet(clean_folder)


def person_records_to_tables(spark: SparkSession, folder: str, records_folder: str,
                             quarantine_folder: str) -> DataFrame:
    """Write bound person records and the quarantined lines (line_no, line) as two tables.

    Each line is parsed once, into a checkpoint from which all else is taken.
    """
    fields = ("name", "id")
    parsed = checkpointed(validation.parse_json_records(read_table(spark, folder, "person_lines"), fields))
    validation.require_parsed_fields(parsed, fields)
    records, quarantine = validation.split_parsed(parsed, fields)
    files.write_parquet(records, records_folder)
    files.write_parquet(quarantine, quarantine_folder)
    return spark.read.parquet(records_folder)


def merge_register(spark: SparkSession, folder: str, aside_folder: str) -> DataFrame:
    """One row per student id whose rows agree: (id, name, age, merged).

    Rows agree when they hold at most one name and one age besides nulls.  All
    rows of other ids, and those without an id, are written to ``aside_folder``.
    """
    rows = students(spark, folder).select("id", "name", "age")
    spans = rows.where("id is not null").groupBy("id").agg(
        *[f(c).alias(f"{f.__name__}_{c}") for c in ("name", "age") for f in (F.min, F.max)], F.count("*").alias("merged"))
    agree = F.col("min_name").eqNullSafe(F.col("max_name")) & F.col("min_age").eqNullSafe(F.col("max_age"))
    files.write_parquet(rows.join(spans.where(agree).select("id"), "id", "left_anti"), aside_folder)
    return spans.where(agree).select("id", F.col("min_name").alias("name"), F.col("min_age").alias("age"), "merged")


REGISTER_SQL = """
SELECT id, min(name) AS name, min(age) AS age, count(*)::BIGINT AS merged FROM student_rows
WHERE id IS NOT NULL GROUP BY id HAVING count(DISTINCT name) <= 1 AND count(DISTINCT age) <= 1
"""
