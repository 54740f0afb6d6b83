"""Evaluate whether weather, storm, fault and performance features improve severity prediction beyond wear and age."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from rotorwear.functions.clock import SLOTS_PER_HOUR, to_day
from rotorwear.models.boosting import TrainingSet, TreeSettings
from rotorwear.models.diagnostics import mean_squared_error, r_squared, residual
from rotorwear.models.power_baseline import PowerBaseline, add_conditions
from rotorwear.models.preparation import SEVERITY_INPUTS
from rotorwear.operators.frames import union_by_name
from rotorwear.operators.operating_history import fault_counts
from rotorwear.operators.point_in_time import point_in_time_totals
from rotorwear.operators.power import is_producing, performance_ratio
from rotorwear.operators.readings import filter_attributable_readings
from rotorwear.operators.storms import ABRASIVE_HAZARDS, daily_storm_exposure
from rotorwear.operators.wear import to_tip_speed, aggregate_wear
from rotorwear.operators.weather import weather_exposure
from rotorwear.session import map_concurrently

FEATURE_FAMILIES = {
    "weather": ("icing_share", "mean_turbulence", "mean_shear", "mean_precip"),
    "storms": tuple(f"{hazard}_impact" for hazard in ABRASIVE_HAZARDS),
    "faults": ("n_faults", "down_minutes"),
    "performance": ("performance_ratio",),
}


def daily_operation(
    telemetry: DataFrame, turbines: DataFrame, farms: DataFrame, baseline: PowerBaseline
) -> DataFrame:
    """Aggregate wear, energy output and first fault time per turbine and day in a single pass.

    Actual energy and the energy expected by ``baseline`` both exclude the first operating year.
    """
    readings = baseline.predict(
        add_conditions(filter_attributable_readings(telemetry), turbines, farms)
    )

    def sum_energy(power_col: str) -> Column:
        return (
            F.sum(when(is_producing() & (col("life_year") > 1), col(power_col)))
            / SLOTS_PER_HOUR
        )

    extra_aggs = [
        sum_energy("power_kw").alias("actual_kwh"),
        sum_energy("expected_kw").alias("expected_kwh"),
        F.min(when(col("fault_code") > 0, col("reading_ts"))).alias("first_fault_ts"),
    ]
    return aggregate_wear(
        readings, ["wtg_id", to_day("reading_ts").alias("reading_day")], extra_aggs
    )


def add_exposure_features(
    snapshot: DataFrame,
    daily: DataFrame,
    telemetry: DataFrame,
    met: DataFrame,
    storms: DataFrame,
    turbines: DataFrame,
) -> DataFrame:
    """Add the :data:`FEATURE_FAMILIES` columns to a visit snapshot, using only data from before each inspection.

    ``snapshot`` and ``daily`` (the output of :func:`daily_operation`) should already be materialized.
    """
    join_keys = ["wtg_id", "inspect_date"]
    visits = snapshot.select(*join_keys)
    weather = weather_exposure(visits, turbines, met).withColumn(
        "icing_share", try_divide("n_icing", "n_readings")
    )

    storm_days = daily_storm_exposure(telemetry, storms, days=daily).withColumns(
        {
            hazard: when(col("hazard") == hazard, col("rotation"))
            for hazard in ABRASIVE_HAZARDS
        }
    )
    daily_metrics = union_by_name([storm_days, daily])
    fault_times = daily.select(
        "wtg_id", col("first_fault_ts").alias("reading_ts")
    ).dropna()
    totals = point_in_time_totals(
        snapshot,
        daily_metrics,
        ["wtg_id"],
        [*ABRASIVE_HAZARDS, "actual_kwh", "expected_kwh"],
    )
    impacts = {
        f"{hazard}_impact": to_tip_speed(coalesce(hazard, lit(0.0)))
        for hazard in ABRASIVE_HAZARDS
    }
    return (
        totals.withColumns({**impacts, "performance_ratio": performance_ratio()})
        .select(*snapshot.columns, *impacts, "performance_ratio")
        .join(weather.select(*join_keys, *FEATURE_FAMILIES["weather"]), join_keys)
        .join(
            fault_counts(visits, telemetry, fault_times).select(
                *join_keys, *FEATURE_FAMILIES["faults"]
            ),
            join_keys,
        )
    )


def compare_feature_sets(
    df: DataFrame,
    families: Mapping[str, Sequence[str]] = FEATURE_FAMILIES,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Fit and evaluate the severity model with the 'base' features, with each family added, and with 'all' families.

    ``df`` should be materialized and cleaned, with an ``is_test`` column. ``mse_gain`` is the reduction in test
    MSE relative to 'base'. Its standard error is computed from the paired per-row differences; a gain below
    about two standard errors may be due to chance.
    """
    feature_sets = {
        "base": (),
        **families,
        "all": [name for family in families.values() for name in family],
    }
    inputs = [
        replace(SEVERITY_INPUTS, numeric=(*SEVERITY_INPUTS.numeric, *added))
        for added in feature_sets.values()
    ]
    train_df = df.filter(~col("is_test"))
    test_df = df.filter(col("is_test"))
    models = map_concurrently(
        df.sparkSession,
        lambda spec: TrainingSet.build(train_df, spec).fit(settings),
        inputs,
    )

    base_error_df = (
        models[0]
        .predict(test_df)
        .withColumn("base_error", residual() ** 2)
        .drop("prediction")
    )
    scored_df = union_by_name(
        model.predict(base_error_df).withColumns(
            {"feature_set": lit(name), "n_features": lit(len(spec.features))}
        )
        for name, spec, model in zip(feature_sets, inputs, models)
    )
    gain = col("base_error") - residual() ** 2
    return scored_df.groupBy("feature_set", "n_features").agg(
        count("*").alias("n_test"),
        mean_squared_error().alias("test_mse"),
        r_squared().alias("test_r_squared"),
        avg(gain).alias("mse_gain"),
        (stddev_samp(gain) / sqrt(count("*"))).alias("gain_standard_error"),
    )
