"""Jobs that tune, evaluate and explain the blade severity model.

The data folder may also be a ``fleet_snapshot`` output folder, whose snapshot is used when ``wear_archive`` is absent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, lit, struct, when

from rotorwear.functions.statistics import DEFAULT_SEED
from rotorwear.models import diagnostics, extended, importance, selection
from rotorwear.models.boosting import TrainingSet, fit_severity_model
from rotorwear.models.power_baseline import PowerBaseline, operating_conditions
from rotorwear.operators.defect_summaries import severity_history
from rotorwear.operators.snapshots import visit_snapshot
from rotorwear.operators.training_rows import (
    clean_snapshot,
    row_keys,
    train_test_split,
    drop_rain_gauge_outliers,
)
from rotorwear.session import materialize
from rotorwear.sources.fleet import FleetData
from rotorwear.sources.stores import Store, output_store


def _load_clean_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_snapshot(FleetData(spark, data_dir).wear_archive)


def _split_archive(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    df = _load_clean_archive(spark, data_dir)
    return train_test_split(df, row_keys(df), seed=seed)


def model_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | Store | None = None,
    n_folds: int = 10,
) -> DataFrame:
    """Cross-validate the severity model, and publish its accuracy and its bias by site, severity and wear."""
    store = output_store(spark, output_dir, "model_report")
    df = _load_clean_archive(spark, data_dir)
    scored = selection.cross_validate(df, row_keys(df), n_folds)
    if "site" not in scored.columns:
        scored = scored.withColumn("site", lit(None).cast("string"))
    store.write(diagnostics.actual_vs_predicted(scored), "actual_vs_predicted")
    store.write(diagnostics.residual_distribution(scored), "residual_histogram")
    store.write(diagnostics.residual_by_feature(scored), "residual_by_rain_wind_log")
    store.write(diagnostics.residual_by_severity(scored), "residual_by_severity")
    return store.write(diagnostics.site_accuracy(scored), "site_accuracy")


def cross_validate(spark: SparkSession, data_dir: str, n_folds: int = 3) -> DataFrame:
    """Return each clean row's out-of-fold prediction, with its fold's MSE and the mean MSE across folds."""
    df = _load_clean_archive(spark, data_dir)
    scored = selection.cross_validate(df, row_keys(df), n_folds)
    fold_errors = selection.fold_errors(scored)
    fold_metrics = fold_errors.withColumn(
        "cv_mse", fold_errors.select(avg("fold_mse")).scalar()
    )
    return scored.join(broadcast(fold_metrics), "fold").select(
        *row_keys(df), "fold", "severity", "prediction", "fold_mse", "cv_mse"
    )


def generalization_report(
    spark: SparkSession, data_dir: str, n_folds: int = 3
) -> DataFrame:
    """Measure the severity model's accuracy on unseen rows, on unseen turbines and at unseen sites.

    A row-level split leaks other inspections of the same turbine into training; uninspected turbines have none.
    """
    df = _load_clean_archive(spark, data_dir)
    group_cols = {
        "row": "row_key",
        "turbine": "wtg_id",
        "site": "site" if "site" in df.columns else "wpp_id",
    }
    return selection.cross_validate_by_group(
        df.withColumn("row_key", struct(*row_keys(df))), group_cols, n_folds
    )


def random_search(
    spark: SparkSession, data_dir: str, n_candidates: int = 2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Tune depth, learning rate and tree count by random search, refit the best, and report its test error."""
    df = _split_archive(spark, data_dir, seed)
    candidates = selection.sample_candidates(selection.FULL_GRID, n_candidates, seed)
    search = selection.random_search(
        df.filter(~col("is_test")), row_keys(df), candidates, seed=seed
    )
    (test_mse,) = (
        search.model.predict(df.filter("is_test"))
        .agg(diagnostics.mean_squared_error())
        .first()
    )
    summary = search.summary(spark)
    return summary.select(
        "candidate_no",
        lit(df.count()).cast("long").alias("n_rows"),
        *summary.columns[1:],
        when(col("is_best"), lit(test_mse).cast("double")).alias("test_mse"),
    )


def feature_importances(
    spark: SparkSession, data_dir: str, output_dir: str | Store | None = None
) -> DataFrame:
    """Rank the fitted severity model's four features by importance, and publish the ranking."""
    ranking = importance.feature_importances(
        spark, fit_severity_model(_load_clean_archive(spark, data_dir))
    )
    return output_store(spark, output_dir, "feature_importances").write(
        ranking, "feature_importances"
    )


def permutation_importance(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Measure the increase in the severity model's test error when each feature is permuted."""
    df = _split_archive(spark, data_dir, seed)
    model = fit_severity_model(df.filter(~col("is_test")))
    return importance.permutation_importance(
        model, df.filter("is_test"), row_keys(df), seed
    )


def severity_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial dependence of predicted severity on each of rain impact, age and turbulence.

    Rows with a faulty rain gauge are excluded. The trees identify them by high rain impact with low turbulence.
    Increasing rain impact alone produces the same pattern, so keeping them would bias the curve's upper end downward.
    """
    training_set = TrainingSet.build(
        drop_rain_gauge_outliers(_load_clean_archive(spark, data_dir))
    )
    return importance.partial_dependence(training_set.fit(), training_set)


def severity_model_extended(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Measure how much weather, storm, fault and under-performance features improve the model on held-out turbines."""
    data = FleetData(spark, data_dir)
    baseline = PowerBaseline.fit(
        operating_conditions(data.telemetry, data.turbines, data.farms)
    )
    daily = materialize(
        extended.daily_operation(data.telemetry, data.turbines, data.farms, baseline)
    )
    visits = visit_snapshot(
        severity_history(data.inspections), daily, data.turbines, data.turbine_models
    )
    clean_df = materialize(
        clean_snapshot(visits, required=["severity", "rain_wind_log"])
    )
    source_tables = data.telemetry, data.met_readings, data.storm_reports, data.turbines
    features_df = extended.add_exposure_features(clean_df, daily, *source_tables)
    return extended.compare_feature_sets(
        materialize(train_test_split(features_df, ["wtg_id"], seed=seed))
    )
