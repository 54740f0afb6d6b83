"""Exposure of rotating blades to reported hail and dust storms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, struct

from rotorwear.functions.clock import to_day, start_of_day
from rotorwear.functions.values import all_not_null, or_zero, normalize_text
from rotorwear.operators.readings import filter_attributable_readings
from rotorwear.operators.registers import attach_rotor
from rotorwear.operators.temporal import split_intervals_by_day, merge_intervals
from rotorwear.operators.wear import to_tip_speed

ABRASIVE_HAZARDS = ("hail", "dust")


def daily_storm_exposure(
    telemetry: DataFrame,
    storms: DataFrame,
    hazards: Sequence[str] = ABRASIVE_HAZARDS,
    days: DataFrame | None = None,
) -> DataFrame:
    """Per turbine, hazard and day, count the readings taken during a storm at their farm and sum rotor speed.

    Overlapping reports are merged first, so the join matches a reading at most once per hazard. Pass
    the telemetry's ``reading_day`` values as ``days`` to avoid an extra scan.
    """
    reports = storms.select(
        "wpp_id", normalize_text("hazard").alias("hazard"), "start_ts", "end_ts"
    ).filter(
        col("hazard").isin(*hazards) & all_not_null("wpp_id", "start_ts", "end_ts")
    )
    # A bad report may span centuries, so clip it to the telemetry's date range before splitting by day.
    days = (
        telemetry.select(to_day("reading_ts").alias("reading_day"))
        if days is None
        else days
    )
    range_start = start_of_day(F.min("reading_day"))
    range_end = start_of_day(F.max("reading_day") + 1)
    telemetry_range = days.select(
        struct(range_start.alias("first"), range_end.alias("last"))
    )
    clipped = reports.withColumn("covered", telemetry_range.scalar()).filter(
        all_not_null("covered.first")
    )
    clipped = clipped.withColumns(
        {
            "start_ts": greatest("start_ts", "covered.first"),
            "end_ts": least("end_ts", "covered.last"),
        }
    )
    keys = ["wpp_id", "hazard", "reading_day"]
    deduplicated = (
        split_intervals_by_day(clipped)
        .groupBy(*keys, "start_ts")
        .agg(F.max("end_ts").alias("end_ts"))
    )
    storm_intervals = merge_intervals(deduplicated, keys)

    reading_ts = col("reading_ts")
    readings = filter_attributable_readings(telemetry).withColumn(
        "reading_day", to_day(reading_ts)
    )
    storm_readings = readings.join(storm_intervals, ["wpp_id", "reading_day"]).filter(
        (reading_ts >= col("start_ts")) & (reading_ts < col("end_ts"))
    )
    return storm_readings.groupBy("wtg_id", "hazard", "reading_day").agg(
        count("*").alias("n_readings"),
        F.sum(or_zero("rotor_spd")).alias("rotation"),
        F.max(reading_ts).alias("last_ts"),
    )


def storm_exposure(
    telemetry: DataFrame, storms: DataFrame, turbines: DataFrame, models: DataFrame
) -> DataFrame:
    """Aggregate exposure per turbine and hazard: reading and day counts, summed tip speed and latest timestamp."""
    totals = (
        daily_storm_exposure(telemetry, storms)
        .groupBy("wtg_id", "hazard")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            count("*").alias("n_days"),
            F.sum("rotation").alias("rotation"),
            F.max("last_ts").alias("last_ts"),
        )
    )
    return attach_rotor(totals, turbines, models).select(
        "wtg_id",
        "hazard",
        "n_readings",
        "n_days",
        to_tip_speed("rotation").alias("tip_speed_sum"),
        "last_ts",
    )
