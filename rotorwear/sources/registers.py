"""Readers and parsers for the manually maintained turbine, model and farm register CSV files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    trim,
    when,
)

from rotorwear.operators.frames import cast_columns
from rotorwear.operators.ranking import add_row_number
from rotorwear.schemas import REGISTER_LINES, TURBINES, Columns, resolve_column_name

REGISTER_FIELDS = {**TURBINES, "remark": "string"}
USABLE_STATUSES = ("ok", "bad_value")

# Matches one CSV field: either fully quoted with inner quotes doubled, or with no quotes or commas.
# Possessive quantifiers avoid backtracking on long remarks.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'
_CSV_LINE_PATTERN = (
    r"\A" + ",".join([_CSV_FIELD_PATTERN] * len(REGISTER_FIELDS)) + r"\z"
)

# Spark's casts alone would also accept signed IDs and partial dates such as "2019-5".
_TYPE_PATTERNS = {
    "bigint": r"\A[0-9]+\z",
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def scan_metadata_csv(
    spark: SparkSession, path: str, columns: Columns | None = None
) -> DataFrame:
    """Read a register from CSV with a header.

    Declared ``columns`` are matched by header, in any order, and cast safely. If ``columns`` is
    omitted, the schema is inferred, which reads the file twice.
    """
    reader = spark.read.options(header=True, escape='"', enforceSchema=False)
    if columns is None:
        return reader.csv(path, inferSchema=True)
    raw_df = reader.csv(path)
    return try_cast_columns(
        raw_df.toDF(
            *[resolve_column_name(header, columns) for header in raw_df.columns]
        ),
        columns,
    )


def try_cast_columns(df: DataFrame, columns: Columns) -> DataFrame:
    """Cast string columns to their declared types; invalid values become null."""
    target_types = {name: columns[name] for name in df.columns if name in columns}
    # Tools without nullable integers export IDs as floats ("3.0") when the column contains nulls.
    integer_columns = [
        name for name, dtype in target_types.items() if dtype in ("int", "bigint")
    ]
    df = df.withColumns(
        {name: regexp_replace(name, r"\.0+\s*\z", "") for name in integer_columns}
    )
    return cast_columns(df, target_types)


def scan_register_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of register files as raw lines, assigning ``line_id`` in file name and line order."""
    sort_columns = {
        "file_name": col("_metadata.file_name"),
        "split_start": col("_metadata.file_block_start"),
        "read_order": monotonically_increasing_id(),
    }
    lines = (
        spark.read.text(folder)
        .withColumns(sort_columns)
        .withColumnRenamed("value", "line_text")
    )
    return add_row_number(lines, [], list(sort_columns), "line_id").select(
        *REGISTER_LINES
    )


def parse_register_lines(lines: DataFrame) -> DataFrame:
    """Parse raw turbine register lines and assign each a validation status.

    ``lines`` has ``line_id``, ``file_name`` and ``line_text``; each file's first line is its header.
    Blank lines are skipped. ``line_status`` is, in order of precedence, ``malformed`` (not six
    properly quoted fields), ``no_key`` (no valid turbine ID), ``bad_value`` (an invalid field was
    set to null) or ``ok``.
    """
    headers = (
        lines.groupBy("file_name")
        .agg(F.min("line_id").alias("line_id"))
        .select("line_id")
    )
    records = lines.filter(trim("line_text") != "").join(
        headers, "line_id", "left_anti"
    )

    # Spark's CSV parser silently repairs unescaped quotes; matching the whole line detects them.
    is_well_formed = col("line_text").rlike(_CSV_LINE_PATTERN)
    fields = [
        regexp_extract("line_text", _CSV_LINE_PATTERN, group_index).alias(name)
        for group_index, name in enumerate(REGISTER_FIELDS, start=1)
    ]
    extracted_df = records.select(
        "line_id",
        "file_name",
        "line_text",
        is_well_formed.alias("well_formed"),
        *fields
    )
    unquoted_df = extracted_df.withColumns(
        {name: _unquote(col(name)) for name in REGISTER_FIELDS}
    )

    parsed_fields = {
        name: _parse_field(col(name), dtype) for name, dtype in REGISTER_FIELDS.items()
    }
    has_bad_value = greatest(
        *[(trim(name) != "") & parsed_fields[name].isNull() for name in TURBINES]
    )
    status = (
        when(~col("well_formed"), "malformed")
        .when(parsed_fields["wtg_id"].isNull(), "no_key")
        .when(has_bad_value, "bad_value")
        .otherwise("ok")
    )
    return unquoted_df.withColumns({**parsed_fields, "line_status": status}).drop(
        "well_formed"
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _parse_field(field: Column, dtype: str) -> Column:
    """Cast a CSV field to ``dtype``, returning null for empty or invalid values instead of failing the job."""
    if dtype == "string":
        return when(field != "", field)
    trimmed = trim(field)
    if dtype in _TYPE_PATTERNS:
        return when(trimmed.rlike(_TYPE_PATTERNS[dtype]), trimmed.try_cast(dtype))
    return trimmed.try_cast(dtype)
