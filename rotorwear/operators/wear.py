"""Aggregations of the two wear measures, turbulence and rain impact.

Rain impact is proportional to rotor diameter, which is constant per turbine. Readings are therefore
summed without it, as ``rain_rotation``, and the registers are joined after aggregation. This avoids
joining the raw readings and keeps stored sums valid when a register is corrected.

Missing inputs count as 0, and turbulence is undefined at zero wind. A sum is null only if all its terms are null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt, when

from rotorwear.functions import ColumnOrName, physics
from rotorwear.functions.clock import to_day
from rotorwear.functions.statistics import DEFAULT_SEED, deterministic_uniform
from rotorwear.functions.values import or_zero
from rotorwear.operators.frames import ensure_column, source_row_id
from rotorwear.operators.readings import (
    filter_attributable_readings,
    drop_undated_readings,
)
from rotorwear.operators.registers import attach_rotor
from rotorwear.schemas import require_columns

WEAR_INPUTS = ("reading_ts", "wind_speed", "wind_speed_std", "rotor_spd")
WEAR_SUMS = ("n_readings", "turbulence_turbine", "rain_rotation")


def rain_rotation() -> Column:
    """Return rotor speed weighted by rainfall: a reading's rain impact before scaling by rotor diameter."""
    return physics.rain_wind(or_zero("rainfall"), or_zero("rotor_spd"))


def to_tip_speed(rotor_speed: ColumnOrName) -> Column:
    """Convert a rotor speed, or a sum of them, to tip speed using ``rotor_diameter_m``. A missing diameter gives 0."""
    return physics.tip_speed(rotor_speed, or_zero("rotor_diameter_m"))


def aggregate_wear(
    telemetry: DataFrame,
    keys: Sequence[ColumnOrName],
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Count the readings and sum their turbulence and ``rain_rotation`` per key. Supports streaming DataFrames."""
    key_names = [key for key in keys if isinstance(key, str)]
    readings = require_columns(
        ensure_column(telemetry), [*key_names, *WEAR_INPUTS], "telemetry"
    )
    return readings.groupBy(*keys).agg(
        count("*").alias("n_readings"),
        F.sum(
            physics.turbulence(or_zero("wind_speed_std"), or_zero("wind_speed"))
        ).alias("turbulence_turbine"),
        F.sum(rain_rotation()).alias("rain_rotation"),
        *aggregates,
    )


def daily_wear(telemetry: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply :func:`aggregate_wear` per key and ``reading_day``. Null timestamps are grouped under a null day."""
    return aggregate_wear(telemetry, [*keys, to_day("reading_ts").alias("reading_day")])


def add_rain_wind(
    totals: DataFrame, turbines: DataFrame, models: DataFrame
) -> DataFrame:
    """Derive ``rain_wind`` from ``rain_rotation`` for wear totals that have a ``wtg_id``."""
    return attach_rotor(totals, turbines, models).withColumn(
        "rain_wind", to_tip_speed("rain_rotation")
    )


def fatigue_totals(
    telemetry: DataFrame, turbines: DataFrame, models: DataFrame
) -> DataFrame:
    """Sum turbulence, rain impact and drive ratio over all timestamped readings per farm and turbine."""
    drive_ratio = F.sum(
        physics.gen_rotor_ratio(or_zero("gen_spd"), or_zero("rotor_spd"))
    ).alias("gen_rotor_ratio")
    totals = aggregate_wear(
        drop_undated_readings(telemetry), ["wpp_id", "wtg_id"], [drive_ratio]
    )
    return add_rain_wind(totals, turbines, models).select(
        "wpp_id",
        "wtg_id",
        "n_readings",
        "turbulence_turbine",
        "rain_wind",
        "gen_rotor_ratio",
    )


def cumulative_fatigue(
    telemetry: DataFrame, turbines: DataFrame, models: DataFrame
) -> DataFrame:
    """Compute each turbine's daily wear and its running total up to and including that day."""
    daily = add_rain_wind(
        daily_wear(filter_attributable_readings(telemetry), ["wtg_id"]),
        turbines,
        models,
    )
    cumulative_window = (
        Window.partitionBy("wtg_id")
        .orderBy("reading_day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily.select(
        "wtg_id",
        "reading_day",
        "n_readings",
        col("turbulence_turbine").alias("day_turbulence"),
        col("rain_wind").alias("day_rain_wind"),
        F.sum("turbulence_turbine").over(cumulative_window).alias("total_turbulence"),
        F.sum("rain_wind").over(cumulative_window).alias("total_rain_wind"),
    )


def estimate_rain_wind(
    telemetry: DataFrame,
    turbines: DataFrame,
    models: DataFrame,
    fraction: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate each site's rain impact from a sample, with the Horvitz-Thompson standard error.

    The standard error assumes independent draws, so duplicate readings are sampled independently.
    """
    is_sampled = (
        deterministic_uniform("reading_id", "place", purpose="estimate", seed=seed)
        < fraction
    )
    with_row_id = telemetry.withColumn("place", source_row_id(telemetry))
    readings = drop_undated_readings(ensure_column(with_row_id)).withColumn(
        "drawn", when(is_sampled, rain_rotation())
    )
    per_turbine = readings.groupBy("site", "wtg_id").agg(
        count("*").alias("n_readings"),
        count("drawn").alias("n_sampled"),
        or_zero(F.sum("drawn")).alias("total"),
        sqrt(or_zero(F.sum(col("drawn") * col("drawn")))).alias("root_of_squares"),
    )
    sum_of_squares = F.sum(to_tip_speed("root_of_squares") ** 2)
    return (
        attach_rotor(per_turbine, turbines, models)
        .groupBy("site")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            F.sum("n_sampled").alias("n_sampled"),
            (F.sum(to_tip_speed("total")) / fraction).alias("rain_wind_estimate"),
            (sqrt(sum_of_squares * (1 - fraction)) / fraction).alias("standard_error"),
        )
    )
