"""Diagnostics for the linear regression baseline, fitted on the inspections before ``train_before``.

They show what rain impact alone explains. See ``studies.model_report`` for the tree model's equivalents.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rotorwear.models import diagnostics
from rotorwear.models.baseline import score_linear_baseline
from rotorwear.operators.training_rows import clean_snapshot
from rotorwear.plans.features import TRAIN_BEFORE
from rotorwear.sources.fleet import FleetData


def _score_baseline(
    spark: SparkSession, data_dir: str, train_before: date
) -> DataFrame:
    cleaned = clean_snapshot(FleetData(spark, data_dir).wear_archive)
    dataset = cleaned.withColumn("is_test", col("inspect_date") >= lit(train_before))
    return score_linear_baseline(dataset.filter(~col("is_test")), dataset)


def prediction_residuals(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Return the baseline's prediction, residual and absolute error for each cleaned row."""
    scored = _score_baseline(spark, data_dir, train_before)
    return diagnostics.add_residuals(
        scored.select("archive_id", "site", "wtg_id", "severity", "prediction")
    )


def regression_metrics(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Report the baseline's SSE, MSE, RMSE and R-squared on the training set, the test set and all rows."""
    return diagnostics.regression_metrics(
        _score_baseline(spark, data_dir, train_before)
    )


def actual_vs_predicted(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Compare each turbine's actual severity with the baseline's prediction."""
    return diagnostics.actual_vs_predicted(
        _score_baseline(spark, data_dir, train_before)
    )


def residual_distribution(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Compute a histogram and summary statistics of the baseline's residuals."""
    return diagnostics.residual_distribution(
        _score_baseline(spark, data_dir, train_before)
    )


def residual_by_feature(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Measure the baseline's bias across bins of log rain impact."""
    return diagnostics.residual_by_feature(
        _score_baseline(spark, data_dir, train_before)
    )


def residual_by_severity(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Measure the baseline's bias and residual slope in the low, middle and high bands of actual severity."""
    return diagnostics.residual_by_severity(
        _score_baseline(spark, data_dir, train_before)
    )


def residual_by_site(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Measure the baseline's bias and residual spread at each site."""
    return diagnostics.residual_by_site(_score_baseline(spark, data_dir, train_before))
