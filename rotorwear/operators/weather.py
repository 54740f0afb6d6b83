"""Enrich turbine readings with weather data from the farms' met masts."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, struct, try_divide

from rotorwear.functions import physics
from rotorwear.functions.clock import to_day, slot_start
from rotorwear.functions.values import all_not_null, nan_to_null, or_zero
from rotorwear.functions.weather import icing_flag, wind_shear
from rotorwear.operators.frames import ensure_column, replace_nan_with_null
from rotorwear.operators.point_in_time import period_totals
from rotorwear.operators.readings import filter_attributable_readings
from rotorwear.operators.registers import attach_rotor, attach_turbine
from rotorwear.operators.temporal import as_of_join, merge_intervals
from rotorwear.operators.wear import to_tip_speed, rain_rotation

WEATHER_TOLERANCE = timedelta(minutes=30)
EPISODE_GAP_MINUTES = 30


def _icing() -> Column:
    return icing_flag("air_tc_3m_avg", "ws_icefree_avg", "ws_80m_avg")


def met_features(met: DataFrame) -> DataFrame:
    """Add ``icing``, ``turbulence_met`` and ``wind_shear`` to mast readings."""
    return met.withColumns(
        {
            "icing": _icing(),
            "turbulence_met": physics.turbulence(
                nan_to_null("ws_80m_std"), nan_to_null("ws_80m_avg")
            ),
            "wind_shear": wind_shear(
                "ws_80m_avg", "ws_40m_avg", upper_m=80, lower_m=40
            ),
        }
    )


def attach_weather(
    readings: DataFrame,
    met: DataFrame,
    measures: Sequence[str],
    tolerance: timedelta = WEATHER_TOLERANCE,
    how: str = "left",
) -> DataFrame:
    """As-of join each reading to its farm's latest mast reading, adding ``met_id``, ``met_ts`` and ``measures``.

    All values come from a single mast reading; timestamp ties are broken by the highest ``met_id``.
    """
    latest = max_by(struct("met_id", *measures), "met_id").alias("latest")
    observations = met.groupBy("wpp_id", col("reading_ts").alias("met_ts")).agg(latest)
    observations = replace_nan_with_null(
        observations.select("*", "latest.*").select(
            "wpp_id", "met_id", "met_ts", *measures
        )
    )
    return as_of_join(
        readings, observations, "wpp_id", "reading_ts", "met_ts", tolerance, how
    )


def rainfall_backfill_totals(
    telemetry: DataFrame,
    met: DataFrame,
    turbines: DataFrame,
    models: DataFrame,
    tolerance: timedelta = WEATHER_TOLERANCE,
) -> DataFrame:
    """Sum each turbine's rain impact, both as recorded and with missing rainfall backfilled from mast precipitation.

    Only readings with missing rainfall are joined to the mast data.
    """
    readings = filter_attributable_readings(ensure_column(telemetry, default=None))
    is_rainfall_missing = nan_to_null("rainfall").isNull()
    recorded_totals = readings.groupBy("wtg_id").agg(
        count("*").alias("n_readings"),
        count_if(is_rainfall_missing).alias("n_missing"),
        F.sum(rain_rotation()).alias("recorded"),
    )
    met_with_precip = met.filter(all_not_null(nan_to_null("precip")))
    backfilled_totals = (
        attach_weather(
            readings.filter(is_rainfall_missing),
            met_with_precip,
            ["precip"],
            tolerance,
            how="inner",
        )
        .groupBy("wtg_id")
        .agg(
            count("*").alias("n_filled"),
            F.sum(col("precip") * or_zero("rotor_spd")).alias("borrowed"),
        )
    )
    totals = recorded_totals.join(backfilled_totals, "wtg_id", "left").fillna(
        0, ["n_filled", "borrowed"]
    )
    return attach_rotor(totals, turbines, models).select(
        "wtg_id",
        "n_readings",
        "n_missing",
        "n_filled",
        to_tip_speed("recorded").alias("rain_wind"),
        to_tip_speed(col("recorded") + col("borrowed")).alias("rain_wind_filled"),
    )


def weather_exposure(
    visits: DataFrame, turbines: DataFrame, met: DataFrame
) -> DataFrame:
    """Add farm weather aggregates since commissioning to each visit (``wtg_id``, ``inspect_date``)."""
    mean_cols = {
        "mean_turbulence": "turbulence_met",
        "mean_shear": "wind_shear",
        "mean_precip": "precip",
    }
    features = met_features(met).withColumns(
        {"reading_day": to_day("reading_ts"), "precip": nan_to_null("precip")}
    )
    readings = features.select(
        "met_id", "wpp_id", "reading_day", "icing", *mean_cols.values()
    ).distinct()
    aggregates = {"n_readings": count("*"), "n_icing": F.sum("icing")}
    for source in mean_cols.values():
        aggregates |= {f"{source}_sum": F.sum(source), f"{source}_count": count(source)}
    daily = readings.groupBy("wpp_id", "reading_day").agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )

    periods = attach_turbine(visits, turbines, "wpp_id", "cod_date")
    totals = period_totals(
        periods,
        daily,
        ["wpp_id"],
        list(aggregates),
        start="cod_date",
        end="inspect_date",
    )
    return totals.select(
        *visits.columns,
        col("n_readings").cast("long"),
        col("n_icing").cast("long"),
        *[
            try_divide(f"{source}_sum", f"{source}_count").alias(name)
            for name, source in mean_cols.items()
        ],
    )


def filter_icing_readings(met: DataFrame) -> DataFrame:
    """Keep the mast readings that show icing and have a tower id and timestamp. Supports streaming DataFrames."""
    icing_readings = met.filter(
        all_not_null("tower_id", "reading_ts") & (_icing() == 1)
    )
    return icing_readings.select("met_id", "tower_id", "reading_ts", "air_tc_3m_avg")


def icing_episodes(
    icing_readings: DataFrame, existing_episodes: DataFrame | None = None
) -> DataFrame:
    """Sessionize deduplicated icing readings into episodes per mast, extending or merging ``existing_episodes``.

    Consecutive readings at most 30 minutes apart share an episode. This holds for all readings in a
    30-minute bucket, so each bucket is pre-aggregated to one row before the per-mast sort.
    """
    bucketed = icing_readings.withColumn(
        "block", slot_start("reading_ts", EPISODE_GAP_MINUTES)
    )
    intervals = (
        bucketed.groupBy("tower_id", "block")
        .agg(
            F.min("reading_ts").alias("start_ts"),
            F.max("reading_ts").alias("end_ts"),
            count("*").alias("n_readings"),
            F.min("air_tc_3m_avg").alias("min_temp"),
        )
        .drop("block")
    )
    if existing_episodes is not None:
        intervals = intervals.unionByName(existing_episodes)
    aggregates = [
        F.sum("n_readings").alias("n_readings"),
        F.min("min_temp").alias("min_temp"),
    ]
    return merge_intervals(
        intervals, ["tower_id"], timedelta(minutes=EPISODE_GAP_MINUTES), aggregates
    )
