"""Point-in-time stress exposure and fault history for each turbine inspection.

Readings are deduplicated to the latest version per turbine and timestamp, so a resent or corrected
reading is not double-counted.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from rotorwear.functions import physics
from rotorwear.functions.clock import SLOT_MINUTES, to_day
from rotorwear.functions.values import sensor_value
from rotorwear.operators.frames import ensure_column
from rotorwear.operators.point_in_time import point_in_time_totals
from rotorwear.operators.readings import get_latest_readings
from rotorwear.session import broadcast_if_small, materialize

# Thresholds for wind speed (m/s) and turbulence intensity.
CUT_IN_WIND = 3
HIGH_WIND = 12
CUT_OUT_WIND = 25
HIGH_TURBULENCE = 0.2

STRESS_MEASURES = (
    "observed_minutes",
    "high_wind_minutes",
    "turbulent_minutes",
    "high_wind_rain",
)


def stress_exposure(visits: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Add the stress minutes and high-wind rainfall accumulated before each visit (``wtg_id``, ``inspect_date``)."""
    readings = get_latest_readings(
        ensure_column(telemetry), ["wind_speed", "wind_speed_std", "rainfall"]
    )
    wind = sensor_value("wind_speed")
    is_turbulent = (wind >= CUT_IN_WIND) & (
        physics.turbulence(sensor_value("wind_speed_std"), wind) > HIGH_TURBULENCE
    )
    daily = readings.groupBy("wtg_id", to_day("reading_ts").alias("reading_day")).agg(
        (count("*") * SLOT_MINUTES).alias("observed_minutes"),
        (count_if(wind >= HIGH_WIND) * SLOT_MINUTES).alias("high_wind_minutes"),
        (count_if(is_turbulent) * SLOT_MINUTES).alias("turbulent_minutes"),
        F.sum(when(wind >= HIGH_WIND, sensor_value("rainfall"))).alias(
            "high_wind_rain"
        ),
    )
    return point_in_time_totals(visits, daily, ["wtg_id"], STRESS_MEASURES).fillna(
        0, list(STRESS_MEASURES)
    )


def daily_faults(
    telemetry: DataFrame, fault_times: DataFrame | None = None
) -> DataFrame:
    """Count fault starts and minutes of downtime per turbine, fault code and day.

    A reading with a fault code starts a fault unless the previous reading, at most ten minutes
    earlier, has the same code. Only the days on which a turbine reports a fault are processed.
    Readings from a day's last ten minutes are copied into the next day's window partition, so that a
    fault can span midnight. Pass ``fault_times``, with the ``wtg_id`` and ``reading_ts`` of at least
    each day's first fault, to avoid an extra telemetry scan.
    """
    ts = col("reading_ts")
    code = col("fault_code")
    interval = lit(timedelta(minutes=SLOT_MINUTES))
    day_keys = ["wtg_id", "reading_day"]

    def explode_days(df: DataFrame, shifted_ts: Column) -> DataFrame:
        return df.withColumn(
            "reading_day",
            explode(array_distinct(array(to_day(ts), to_day(shifted_ts)))),
        )

    fault_times = telemetry.filter(code > 0) if fault_times is None else fault_times
    fault_days = explode_days(fault_times, ts - interval).select(*day_keys).distinct()
    with_day = telemetry.withColumn("reading_day", to_day(ts))
    fault_day_readings = with_day.join(
        broadcast_if_small(materialize(fault_days)), day_keys, "left_semi"
    )
    readings = explode_days(
        get_latest_readings(fault_day_readings, ["fault_code"]), ts + interval
    )

    day_window = Window.partitionBy(*day_keys).orderBy(ts)
    is_continuation = (lag(code).over(day_window) == code) & (
        lag(ts).over(day_window) + interval >= ts
    )
    faults = readings.withColumn("continues", is_continuation).filter(
        (code > 0) & (to_day(ts) == col("reading_day"))
    )
    return faults.groupBy("wtg_id", "reading_day", "fault_code").agg(
        (count("*") - count_if("continues")).alias("n_faults"),
        (count("*") * SLOT_MINUTES).alias("down_minutes"),
    )


def fault_counts(
    visits: DataFrame, telemetry: DataFrame, fault_times: DataFrame | None = None
) -> DataFrame:
    """Add the fault count, downtime and most frequent fault code prior to each visit."""
    keys = ["wtg_id", "inspect_date"]
    measures = ["n_faults", "down_minutes"]
    faults = materialize(daily_faults(telemetry, fault_times))
    by_code = point_in_time_totals(
        visits.select(*keys), faults, ["wtg_id"], measures, split_by="fault_code"
    )
    totals = by_code.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in measures],
        max_by("fault_code", struct("n_faults", -col("fault_code"))).alias(
            "top_fault_code"
        ),
    )
    return visits.join(totals, keys, "left").fillna(0, measures)
