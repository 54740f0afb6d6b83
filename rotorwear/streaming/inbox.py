"""Streaming source for a directory of Parquet files whose column names may differ between files.

A stream has a fixed schema, and Spark silently fills in columns missing from a file. The read schema therefore
declares every alias of each column, with a sentinel default that never occurs in the data. Each row then shows which
alias its file uses. If a required column has none, the batch fails before anything is committed.
"""

from collections.abc import Collection
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField, StructType

from rotorwear.schemas import EXPORT_HEADER_ALIASES, Columns, to_ddl

# SQL literal for each data type that marks a column as missing from the file.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854775801L",
    "int": "-2147483641",
    "double": "-9.87654321E-300D",
    "string": "'<no such column>'",
    "date": "DATE '9999-12-29'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-29 01:02:03.456789'",
}


def read_inbox(
    spark: SparkSession,
    inbox: str,
    columns: Columns,
    optional_columns: Collection[str] = ("rainfall",),
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files in ``inbox`` using ``columns`` as the schema, resolving export header aliases.

    Only columns used downstream are required. Missing ``optional_columns`` are filled with nulls.
    After a failure, repair the file in place and restart the stream.
    """
    declared_schema = StructType.fromDDL(to_ddl(columns))
    alias_fields = [
        StructField(
            alias,
            field.dataType,
            metadata={"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[columns[field.name]]},
        )
        for field in declared_schema
        for alias in _get_column_aliases(field.name)
    ]
    # By default Spark ignores files modified more than a week before the newest one it has seen.
    reader = spark.readStream.schema(StructType(alias_fields)).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(inbox).select(
        *[
            _resolve_column(name, dtype, name in optional_columns)
            for name, dtype in columns.items()
        ]
    )


def _get_column_aliases(name: str) -> list[str]:
    """Return ``name`` with and without each underscore, plus its export headers. Spark already ignores case."""
    first, *rest = name.split("_")
    variants = [
        first + "".join(parts)
        for parts in product(*[(f"_{word}", word) for word in rest])
    ]
    return variants + [
        header
        for header, canonical_name in EXPORT_HEADER_ALIASES.items()
        if canonical_name == name
    ]


def _resolve_column(name: str, dtype: str, is_optional: bool) -> Column:
    when_clauses = " ".join(
        f"WHEN NOT `{alias}` <=> {_MISSING_COLUMN_SENTINELS[dtype]} THEN `{alias}`"
        for alias in _get_column_aliases(name)
    )
    error_expr = (
        f"raise_error(concat(_metadata.file_path, ' lacks the required column {name}'))"
    )
    return expr(
        f"CASE {when_clauses} ELSE {'NULL' if is_optional else error_expr} END"
    ).alias(name)
