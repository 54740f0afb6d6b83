"""Lossless CSV readers and writers for per-site and fleet-wide snapshots."""

import csv
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, count_if, lit

from rotorwear.schemas import ASSET_IDS, Columns, to_ddl, resolve_column_name
from rotorwear.session import create_local_relation
from rotorwear.sources import files
from rotorwear.sources.registers import try_cast_columns
from rotorwear.sources.site_folders import site_key

# Multiline CSV files are not splittable across tasks, so cap the file size.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Nulls are written as empty fields and empty strings as "". Spark's reader only distinguishes
# the two if nullValue is set to some other value.
_NULL_SENTINEL = "\x00null\x00"


def _create_csv_writer(df: DataFrame) -> DataFrameWriter:
    return files.overwriting(df).options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    )


def write_snapshot_csv(df: DataFrame, path: str) -> None:
    """Overwrite one CSV output, such as a fleet or single-site snapshot."""
    _create_csv_writer(df).csv(path)


def write_site_csv(df: DataFrame, root: str, keep_other_sites: bool = False) -> None:
    """Write CSV partitioned by site in a single job, splitting large sites across tasks."""
    rebalanced_df = df.withColumn("site_key", site_key("site")).hint(
        "rebalance", "site_key"
    )
    overwrite_mode = "dynamic" if keep_other_sites else "static"
    _create_csv_writer(rebalanced_df).option(
        "partitionOverwriteMode", overwrite_mode
    ).partitionBy("site_key").csv(root)


def scan_snapshot_csv(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read one CSV output using ``columns`` as the schema."""
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    return union_csv_outputs(spark, [path], columns)


def scan_any_snapshot_csv(
    spark: SparkSession, path: str, columns: Columns
) -> DataFrame:
    """Read a CSV snapshot from any source, selecting the declared ``columns`` present in its header.

    A turbine or farm id column is read as numeric if all its values are integers, and as a string otherwise.
    """
    header = next(
        csv.reader([files.read_first_line(spark, list_csv_files(spark, path)[0])])
    )
    present_columns = [
        name
        for name in (resolve_column_name(field, columns) for field in header)
        if name in columns
    ]
    raw_df = union_csv_outputs(spark, [path], dict.fromkeys(present_columns, "string"))
    id_columns = [name for name in ASSET_IDS if name in present_columns]
    non_integer_counts = [
        count_if(~col(name).rlike(r"\A\s*(-?[0-9]+(\.0+)?)?\s*\z"))
        for name in id_columns
    ]
    type_overrides = {
        name: "string"
        for name, n in zip(id_columns, raw_df.select(*non_integer_counts).first() or ())
        if n
    }
    return try_cast_columns(raw_df, {**columns, **type_overrides})


def list_csv_files(spark: SparkSession, path: str) -> list[str]:
    """List the CSV files at ``path``, a directory or a ``.csv`` file. Return an empty list for any other path."""
    return files.glob_paths(spark, f"{path}/*.csv") or (
        [path] if path.endswith(".csv") else []
    )


def scan_site_csv(spark: SparkSession, root: str, columns: Columns) -> DataFrame:
    """Read all site partitions under ``root`` into one DataFrame."""
    return union_csv_outputs(
        spark, files.glob_paths(spark, f"{root}/site_key=*"), columns
    )


def union_csv_outputs(
    spark: SparkSession, paths: Iterable[str], columns: Columns
) -> DataFrame:
    """Union CSV outputs (directories or ``.csv`` files) by column name.

    Spark matches CSV fields by position, so outputs are grouped by header and each group is scanned
    once. Declared columns missing from an output are filled with nulls.
    """
    paths_by_header = {}
    for path in paths:
        if part_files := list_csv_files(spark, path):
            paths_by_header.setdefault(
                files.read_first_line(spark, part_files[0]), []
            ).append(path)
    dfs = [
        _scan(spark, group_paths, header, columns)
        for header, group_paths in paths_by_header.items()
    ]
    return (
        reduce(DataFrame.unionByName, dfs)
        if dfs
        else create_local_relation(spark, [], to_ddl(columns))
    )


def _scan(
    spark: SparkSession, paths: list[str], header: str, columns: Columns
) -> DataFrame:
    column_mapping = {
        field: resolve_column_name(field, columns)
        for field in next(csv.reader([header]))
    }
    file_schema = {
        field: columns.get(name, "string") for field, name in column_mapping.items()
    }
    df = (
        spark.read.schema(to_ddl(file_schema))
        .options(
            **_CSV_OPTIONS,
            nullValue=_NULL_SENTINEL,
            multiLine=True,
            enforceSchema=False,
            mode="FAILFAST",
        )
        .csv(paths)
        .toDF(*column_mapping.values())
    )
    missing_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in columns.items()
        if name not in column_mapping.values()
    }
    return df.withColumns(missing_columns).select(*columns)
