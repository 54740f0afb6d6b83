"""Schema-level helpers that work on any DataFrame."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, xxhash64
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType

from rotorwear.functions.values import SENSOR_ERROR, nan_to_null, or_zero, sensor_value


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of the columns that have one of the given types."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def select_by_type(df: DataFrame, data_type: type[DataType] = NumericType) -> DataFrame:
    """Select the columns of the given data type or its subtypes."""
    return df.select(*columns_of_type(df, data_type))


def filter_sites(df: DataFrame, sites: Iterable[str]) -> DataFrame:
    """Filter to the given sites by exact string match."""
    return df.filter(col("site").isin(list(sites)))


def ensure_column(
    df: DataFrame, name: str = "rainfall", default: float | None = 0.0
) -> DataFrame:
    """Add the column with a default value if it is missing, as for a source without that sensor."""
    return (
        df if name in df.columns else df.withColumn(name, lit(default).cast("double"))
    )


def source_row_id(df: DataFrame) -> Column:
    """Return a deterministic ID that distinguishes duplicate rows, by Parquet file and row index or by input split."""
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return monotonically_increasing_id()
    if "row_index" not in df.select(metadata).schema[0].dataType.names:
        return monotonically_increasing_id()
    return xxhash64(metadata["file_name"], metadata["row_index"])


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types; values that cannot be cast become null."""
    return df.withColumns(
        {name: col(name).try_cast(data_type) for name, data_type in types.items()}
    )


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.withColumns(
        {name: nan_to_null(name) for name in columns_of_type(df, DoubleType, FloatType)}
    )


def fill_zero(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace null and NaN with 0 in the given columns."""
    return df.withColumns({name: or_zero(name) for name in columns})


def replace_sentinel(
    df: DataFrame, columns: Iterable[str], sentinel: float = SENSOR_ERROR
) -> DataFrame:
    """Replace the sensor error sentinel and NaN with null in the given columns."""
    return df.withColumns({name: sensor_value(name, sentinel) for name in columns})


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], variable_column: str = "column_name"
) -> DataFrame:
    """Unpivot numeric columns into rows of column name and ``value`` as a double; NaN becomes null."""
    doubles = df.select(
        [nan_to_null(col(column).cast("double")).alias(column) for column in columns]
    )
    return doubles.unpivot([], list(columns), variable_column, "value")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join in which null keys match each other, as they do in ``groupBy``."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def require_unique(df: DataFrame, key: str, table: str) -> None:
    """Raise ``ValueError`` if a key is null or duplicated, to prevent join fan-out."""
    violations = (
        df.groupBy(key).count().filter((col("count") > 1) | col(key).isNull()).take(5)
    )
    if violations:
        raise ValueError(
            f"{key} is not a unique key of {table}, for example {[row[key] for row in violations]}"
        )
