"""Imputation, scaling and encoding.

Fit functions compute statistics from the training set, and transform functions apply them to any
DataFrame. Separating the two prevents held-out data from leaking into the statistics.
"""

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    stddev_pop,
    when,
)

from rotorwear.functions.statistics import has_multiple_values
from rotorwear.functions.values import all_not_null, nan_to_null
from rotorwear.operators.quantiles import column_quantiles
from rotorwear.operators.ranking import add_row_number
from rotorwear.session import broadcast_if_small, materialize


class FeatureScale(NamedTuple):
    """A feature's mean and population standard deviation; the mean is None if it had no values."""

    mean: float | None
    deviation: float

    def z_score(self, value: Column) -> Column:
        """Return the signed number of standard deviations between ``value`` and the mean."""
        return (value - lit(self.mean)) / self.deviation


def _as_double(column: str) -> Column:
    return nan_to_null(col(column).cast("double"))


def fill_missing(column: str, fill_value: float | None) -> Column:
    """Cast a numeric column to double, replacing null and NaN with ``fill_value``."""
    return coalesce(_as_double(column), lit(fill_value))


def compute_medians(
    train: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Return the exact median of each column, or None if it has no values."""
    quantiles = column_quantiles(train, columns, [0.5])
    return {name: quantiles[name][0] if name in quantiles else None for name in columns}


def compute_means(train: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the mean of each column, or None if it has no values."""
    return (
        train.agg(*[avg(_as_double(name)).alias(name) for name in columns])
        .first()
        .asDict()
    )


def impute_missing(
    df: DataFrame, fill_values: Mapping[str, float | None], counter: str | None = None
) -> DataFrame:
    """Replace null and NaN with each column's fill value; ``counter`` names a per-row imputation count column."""
    updates = {name: fill_missing(name, value) for name, value in fill_values.items()}
    if counter is not None:
        null_flags = [
            _as_double(name).isNull().cast("int")
            for name, value in fill_values.items()
            if value is not None
        ]
        updates[counter] = sum(null_flags, lit(0))
    return df.withColumns(updates)


def add_missing_indicators(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a ``<column>_missing`` flag for each numeric column."""
    return df.withColumns(
        {f"{name}_missing": _as_double(name).isNull() for name in columns}
    )


def fit_scales(train: DataFrame, columns: Sequence[str]) -> dict[str, FeatureScale]:
    """Fit scaling parameters per column. A constant column gets a standard deviation of 1, so it scales to 0."""

    def compute_scale(value: Column) -> Column:
        mean_and_std = array(avg(value), stddev_pop(value))
        return when(has_multiple_values(value), mean_and_std).otherwise(
            array(F.min(value), lit(1.0))
        )

    stats = train.agg(
        *[compute_scale(_as_double(name)).alias(name) for name in columns]
    ).first()
    return {name: FeatureScale(*stats[name]) for name in columns}


def fit_categories(df: DataFrame, scales: Mapping[str, FeatureScale]) -> DataFrame:
    """Add each column's z-score as ``<column>_z``."""
    return df.withColumns(
        {f"{name}_z": scale.z_score(_as_double(name)) for name, scale in scales.items()}
    )


def learn_categories(train: DataFrame, column: str) -> list:
    """Return the column's distinct non-null values in ascending order, one per one-hot array element."""
    return sorted(
        row[column]
        for row in train.select(column)
        .filter(all_not_null(column))
        .distinct()
        .collect()
    )


def one_hot(column: str, categories: Sequence[int] | Sequence[str]) -> Column:
    """One-hot encode a column as an array. Null and unseen values encode as all zeros.

    The size of the expression tree does not depend on the number of categories.
    """
    if not categories:
        return array().cast("array<int>")
    element_type = "string" if isinstance(categories[0], str) else "bigint"
    category_array = from_json(
        lit(json.dumps(list(categories))), f"array<{element_type}>"
    )
    position = array_position(category_array, col(column)).cast("int")

    def zeros(n: Column | int) -> Column:
        return array_repeat(lit(0), n)

    encoded = concat(
        zeros(position - 1), array(lit(1)), zeros(len(categories) - position)
    )
    return when(position > 0, encoded).otherwise(zeros(len(categories)))


def ordinal_encode(
    df: DataFrame, output_names: Mapping[str, str], code_nulls: bool = False
) -> DataFrame:
    """Add a zero-based ordinal code, in sorted value order, for each input column in ``output_names``.

    The columns must share a type; numbers sort numerically and strings by code point. Nulls stay null
    or, with ``code_nulls``, get the first unused code. Ranking is distributed to support any
    cardinality, and lookup tables are broadcast only if they are small.
    """
    unpivoted = df.unpivot([], list(output_names), "_column", "_value").filter(
        all_not_null("_value")
    )
    lookup = materialize(
        add_row_number(unpivoted.distinct(), ["_column"], ["_value"], "_position")
    )
    for column, name in output_names.items():
        entries = lookup.filter(col("_column") == column)
        codes = entries.select(
            col("_value").alias(column), (col("_position") - 1).alias(name)
        )
        df = df.join(broadcast_if_small(codes), column, "left")
    if code_nulls:
        cardinalities = dict(lookup.groupBy("_column").count().collect())
        df = df.fillna(
            {
                name: cardinalities.get(column, 0)
                for column, name in output_names.items()
            }
        )
    return df


def add_category_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_code``: 0 to k-1 for a column's k sorted distinct values, and k for null."""
    output_names = {column: f"{column}_code" for column in columns}
    encoded = ordinal_encode(df, output_names, code_nulls=True)
    return encoded.withColumns(
        {name: col(name).cast("int") for name in output_names.values()}
    )
