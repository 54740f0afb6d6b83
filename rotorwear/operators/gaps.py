"""Measure gaps and sensor errors in the ten-minute telemetry, which bias a turbine's wear estimates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_if,
    dayofmonth,
    greatest,
    last_day,
    least,
    month,
    try_divide,
    when,
)

from rotorwear.functions.clock import (
    SLOTS_PER_DAY,
    first_slot_of_day,
    month_start,
    slot_number,
    slot_start,
)
from rotorwear.functions.values import SENSOR_ERROR, nan_to_null, or_zero, sensor_value
from rotorwear.operators.frames import ensure_column
from rotorwear.operators.readings import filter_attributable_readings
from rotorwear.operators.registers import attach_rotor
from rotorwear.operators.temporal import add_missing_months
from rotorwear.operators.wear import to_tip_speed, rain_rotation


def _monthly_slot_summary(telemetry: DataFrame) -> DataFrame:
    """Aggregate each turbine's observed slots by month, including intervening months with no readings."""
    readings = filter_attributable_readings(ensure_column(telemetry)).withColumn(
        "slot", slot_start("reading_ts")
    )
    slots = readings.groupBy("wtg_id", "slot").agg(
        count("*").alias("n_rows"), avg(rain_rotation()).alias("rain_rotation")
    )
    monthly = slots.groupBy("wtg_id", month_start("slot").alias("month_start")).agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_slots"),
        F.sum("rain_rotation").alias("rain_rotation"),
        slot_number(F.min("slot")).alias("first_slot"),
        slot_number(F.max("slot")).alias("last_slot"),
    )
    return add_missing_months(monthly, "wtg_id").fillna(0, ["n_rows", "n_slots"])


def telemetry_completeness(telemetry: DataFrame) -> DataFrame:
    """Compute the share of ten-minute slots that have a reading, per turbine and calendar month."""
    expected_slots = dayofmonth(last_day("month_start")).cast("long") * SLOTS_PER_DAY
    return _monthly_slot_summary(telemetry).select(
        "wtg_id",
        "month_start",
        "n_rows",
        "n_slots",
        expected_slots.alias("expected_slots"),
        (col("n_slots") / expected_slots).alias("completeness"),
    )


def sensor_health(telemetry: DataFrame) -> DataFrame:
    """Count the readings that bias each turbine's wear totals, and quantify the inflation from error values.

    A missing rotor speed or rainfall counts as 0 and lowers rain impact. An anemometer that reports no
    wind while the rotor turns lowers turbulence. An error value or spike (999 or more) is counted
    as real wear; ``error_wear_share`` is the fraction of the turbine's rain impact from such readings.
    """
    rotor_speed = nan_to_null("rotor_spd")
    rainfall = nan_to_null("rainfall")
    is_error = greatest(rotor_speed, rainfall) >= SENSOR_ERROR
    error_wear = F.sum(when(is_error, rain_rotation()).otherwise(0.0))
    return (
        filter_attributable_readings(ensure_column(telemetry, default=None))
        .groupBy("wtg_id")
        .agg(
            count("*").alias("n_readings"),
            count_if(rotor_speed.isNull()).alias("n_without_rotor"),
            count_if(rainfall.isNull()).alias("n_without_rain"),
            count_if(
                (or_zero("wind_speed") == 0) & (sensor_value("rotor_spd") > 0)
            ).alias("n_dead_anemometer"),
            count_if(is_error).alias("n_error_values"),
            try_divide(error_wear, F.sum(rain_rotation())).alias("error_wear_share"),
        )
    )


def gap_corrected_totals(
    telemetry: DataFrame, turbines: DataFrame, models: DataFrame
) -> DataFrame:
    """Correct each turbine's observed rain impact by imputing its missing slots.

    Gaps between the first and last observed slots are imputed with the turbine's mean for that month of the
    year, falling back to its overall mean. Missing slots are counted per month, never generated as rows.
    """
    turbine_window = Window.partitionBy("wtg_id")
    month_window = Window.partitionBy("wtg_id", month("month_start"))
    start_slot = greatest(
        first_slot_of_day("month_start"), F.min("first_slot").over(turbine_window)
    )
    end_slot = least(
        first_slot_of_day(add_months("month_start", 1)),
        F.max("last_slot").over(turbine_window) + 1,
    )
    means = [
        try_divide(F.sum("rain_rotation").over(w), F.sum("n_slots").over(w))
        for w in (month_window, turbine_window)
    ]
    monthly = _monthly_slot_summary(telemetry).withColumns(
        {
            "n_missing": end_slot - start_slot - col("n_slots"),
            "typical_slot": coalesce(*means),
        }
    )
    totals = monthly.groupBy("wtg_id").agg(
        F.sum("n_slots").alias("n_observed"),
        F.sum("n_missing").alias("n_missing"),
        F.sum("rain_rotation").alias("observed"),
        F.sum(col("n_missing") * col("typical_slot")).alias("imputed"),
    )
    return attach_rotor(totals, turbines, models).select(
        "wtg_id",
        "n_observed",
        "n_missing",
        to_tip_speed("observed").alias("observed_rain_wind"),
        to_tip_speed("imputed").alias("imputed_rain_wind"),
        (to_tip_speed("observed") + to_tip_speed("imputed")).alias(
            "corrected_rain_wind"
        ),
    )
