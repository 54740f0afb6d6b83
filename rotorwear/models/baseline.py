"""Linear regression of severity on log rain impact, used as the baseline for the tree models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regr_intercept

from rotorwear.functions.statistics import slope


def score_linear_baseline(
    train_df: DataFrame, df: DataFrame, feature: str = "rain_wind_log"
) -> DataFrame:
    """Fit a least-squares regression on ``train_df`` and add its ``prediction`` to ``df``.

    Returns an empty DataFrame if the slope is undefined for ``train_df``.
    """
    coefficient, intercept = train_df.agg(
        slope("severity", feature), regr_intercept("severity", feature)
    ).first()
    scored_df = df.withColumn(
        "prediction", col(feature) * lit(coefficient) + lit(intercept)
    )
    return scored_df.filter(lit(coefficient is not None))
