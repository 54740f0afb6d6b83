"""Prepare training data from a snapshot: cleaning, imputation and splitting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor

from rotorwear.functions.statistics import (
    DEFAULT_SEED,
    log1p_total,
    deterministic_uniform,
)
from rotorwear.functions.values import all_not_null
from rotorwear.operators.defects import LABEL_KEYS
from rotorwear.operators.frames import replace_nan_with_null
from rotorwear.operators.preprocessing import impute_missing, compute_medians
from rotorwear.operators.quantiles import column_quantiles
from rotorwear.schemas import require_columns

WEAR_TOTALS = ("turbulence_turbine", "rain_wind")
LOG_FEATURES = ("turbulence_turbine_log", "rain_wind_log")
MODEL_COLUMNS = (*WEAR_TOTALS, "severity", "wtg_model_id", "turbine_age")

# A log rain impact this high indicates a stuck rain gauge rather than real weather.
RAIN_WIND_LOG_LIMIT = 20


def add_log_features(df: DataFrame, columns: Sequence[str] = WEAR_TOTALS) -> DataFrame:
    """Add ``<column>_log`` for each wear total in ``columns``."""
    return df.withColumns({f"{name}_log": log1p_total(name) for name in columns})


def fill_median(df: DataFrame, column: str = "turbine_age") -> DataFrame:
    """Impute a column's missing values with its exact median over the whole DataFrame."""
    return impute_missing(df, compute_medians(df, [column]))


def is_complete(columns: Sequence[str]) -> Column:
    """Check that all ``columns`` are non-null, ignoring ``turbine_age`` because it can be imputed."""
    return all_not_null(*[name for name in columns if name != "turbine_age"])


def is_below_outlier_limit(limit: float = RAIN_WIND_LOG_LIMIT) -> Column:
    """Check that a row's log rain impact is below the outlier limit."""
    return col("rain_wind_log") < limit


def clean_snapshot(
    snapshot: DataFrame,
    required: Sequence[str] | None = None,
    limit: float = RAIN_WIND_LOG_LIMIT,
) -> DataFrame:
    """Add the log features, then drop incomplete rows and outliers. Missing ages are left null.

    By default every column is ``required``; pass a subset to keep, for example, rows without a commissioning date.
    """
    require_columns(snapshot, MODEL_COLUMNS, "the snapshot")
    features = add_log_features(replace_nan_with_null(snapshot))
    return features.filter(
        is_complete(required or features.columns) & is_below_outlier_limit(limit)
    )


def drop_rain_gauge_outliers(df: DataFrame) -> DataFrame:
    """Drop cleaned rows whose log ratio of rain impact to turbulence exceeds Tukey's upper fence.

    Both totals grow with every reading, so a disproportionate rain impact indicates error values from the rain gauge.
    """
    log_ratio = col("rain_wind_log") - col("turbulence_turbine_log")
    q1, q3 = column_quantiles(
        df.select(log_ratio.alias("excess")), ["excess"], [0.25, 0.75]
    ).get("excess", (0, 0))
    return df.filter(log_ratio <= q3 + 1.5 * (q3 - q1))


def build_training_table(snapshot: DataFrame) -> DataFrame:
    """Impute missing ages with the median over all rows, then apply :func:`clean_snapshot`."""
    imputed = fill_median(require_columns(snapshot, MODEL_COLUMNS, "the snapshot"))
    return clean_snapshot(imputed).filter(all_not_null("turbine_age"))


def row_keys(snapshot: DataFrame) -> list[str]:
    """Return the key columns for sampling: ``archive_id`` if present, else the inspection keys, never severity."""
    columns = snapshot.columns
    return (
        ["archive_id"]
        if "archive_id" in columns
        else [key for key in LABEL_KEYS if key in columns]
    )


def train_test_split(
    df: DataFrame,
    keys: Sequence[str],
    test_fraction: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``is_test``, assigned deterministically by ``keys``. Using ``wtg_id`` keeps each turbine in one split."""
    return df.withColumn(
        "is_test",
        deterministic_uniform(*keys, purpose="holdout", seed=seed) < test_fraction,
    )


def assign_folds(
    df: DataFrame, keys: Sequence[str], n_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``fold`` (0 to ``n_folds - 1``), assigned deterministically by ``keys`` and independent of the test split."""
    return df.withColumn(
        "fold",
        floor(deterministic_uniform(*keys, purpose="fold", seed=seed) * n_folds).cast(
            "int"
        ),
    )
