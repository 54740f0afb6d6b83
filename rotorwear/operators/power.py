"""Power curves and the production losses caused by blade wear."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)

from rotorwear.functions import physics
from rotorwear.functions.clock import SLOTS_PER_HOUR, to_day, life_year
from rotorwear.functions.statistics import has_multiple_values
from rotorwear.functions.values import all_not_null, nan_to_null, sensor_value
from rotorwear.operators.frames import union_by_name
from rotorwear.operators.operating_history import CUT_IN_WIND, CUT_OUT_WIND, HIGH_WIND
from rotorwear.operators.quantiles import exact_quantiles
from rotorwear.operators.readings import add_density_adjustment, drop_undated_readings
from rotorwear.operators.registers import attach_elevation, attach_rotor, attach_turbine
from rotorwear.session import broadcast_if_small, fits_broadcast, materialize

# Power (kW) or energy (kWh) differences below this threshold are treated as rounding error.
NEGLIGIBLE_THRESHOLD = 0.001


def is_producing() -> Column:
    """Return whether a reading is fault-free, in the operating wind range, and has a timestamp and power value."""
    in_operation = (col("fault_code") == 0) & col("wind_speed").between(
        CUT_IN_WIND, CUT_OUT_WIND
    )
    return in_operation & all_not_null("reading_ts", nan_to_null("power_kw"))


def filter_producing(telemetry: DataFrame) -> DataFrame:
    """Filter to readings that satisfy :func:`is_producing`."""
    return telemetry.filter(is_producing())


def wind_bin() -> Column:
    """Return the index of a reading's 0.5 m/s wind speed bin."""
    return floor(2 * col("wind_speed")).cast("int").alias("wind_bin")


def rated_tip_speed(
    telemetry: DataFrame, turbines: DataFrame, models: DataFrame
) -> DataFrame:
    """Estimate each model's rated tip speed as the exact median tip speed in high wind."""
    high_wind_readings = drop_undated_readings(telemetry).filter(
        col("wind_speed").between(HIGH_WIND, CUT_OUT_WIND)
        & (sensor_value("rotor_spd") > 0)
    )
    counts = attach_rotor(
        high_wind_readings.groupBy("wtg_id", "rotor_spd").count(), turbines, models
    )
    speeds = materialize(
        counts.filter(nan_to_null("rotor_diameter_m") > 0).select(
            "wtg_model_id",
            "wtg_id",
            "count",
            physics.tip_speed("rotor_spd", "rotor_diameter_m").alias("tip_speed"),
        )
    )
    totals = speeds.groupBy("wtg_model_id").agg(
        F.sum("count").alias("n_readings"),
        count_distinct("wtg_id").alias("n_turbines"),
        F.max("tip_speed").alias("max_tip_speed"),
    )
    medians = exact_quantiles(
        speeds, ["wtg_model_id"], "tip_speed", [0.5], frequency="count"
    )
    return totals.join(medians, "wtg_model_id").select(
        "wtg_model_id",
        "n_readings",
        "n_turbines",
        col("quantiles")[0].alias("rated_tip_speed"),
        "max_tip_speed",
    )


def _with_model(readings: DataFrame, turbines: DataFrame) -> DataFrame:
    return attach_turbine(readings, turbines, "wtg_model_id").filter(
        all_not_null("wtg_model_id")
    )


def _power_moments(centre: Column) -> tuple[Column, Column, Column]:
    """Return frequency-weighted aggregates of power: count, mean and sum of squared deviations.

    Shifting values by a ``centre`` near the mean avoids catastrophic cancellation.
    """
    count = col("count")
    offset = col("power_kw") - centre
    n = F.sum(count)
    offset_sum = F.sum(count * offset)
    sum_squares = greatest(
        F.sum(count * offset * offset) - offset_sum * offset_sum / n, lit(0.0)
    )
    return (
        n,
        F.sum(count * col("power_kw")) / n,
        when(has_multiple_values("power_kw"), sum_squares).otherwise(0.0),
    )


def power_curve(
    telemetry: DataFrame, turbines: DataFrame, farms: DataFrame
) -> DataFrame:
    """Compute the mean, exact median and standard deviation of power per model and 0.1 m/s wind speed bin.

    Wind speed is density-adjusted. One scan pre-aggregates readings to counts per power value, which all
    later steps reuse.
    """
    keys = ["wtg_model_id", "wind_bin_tenths"]
    readings = _with_model(
        filter_producing(telemetry).filter(all_not_null(sensor_value("tem_out"))),
        turbines,
    )
    adjusted = add_density_adjustment(attach_elevation(readings, farms))
    binned = adjusted.withColumn(
        "wind_bin_tenths", physics.wind_speed_tenths("wind_speed_adj").cast("int")
    )
    counts = materialize(binned.groupBy(*keys, "power_kw").count()).filter(
        all_not_null("wind_bin_tenths")
    )

    medians = exact_quantiles(counts, keys, "power_kw", [0.5], frequency="count")
    medians = materialize(medians.select(*keys, col("quantiles")[0].alias("median_kw")))
    n, mean, sum_squares = _power_moments(col("median_kw"))
    curve = (
        counts.join(broadcast_if_small(medians), keys)
        .groupBy(*keys, "median_kw")
        .agg(
            n.alias("n_readings"),
            mean.alias("mean_kw"),
            sqrt(try_divide(sum_squares, n - 1)).alias("std_kw"),
        )
    )
    return curve.select(*keys, "n_readings", "mean_kw", "median_kw", "std_kw")


def trimmed_power_curve(
    telemetry: DataFrame,
    turbines: DataFrame,
    n_sigma: float = 3.0,
    max_iterations: int = 10,
) -> DataFrame:
    """Sigma-clip power outliers per model and wind bin until convergence or ``max_iterations``.

    The retained readings of a bin always form one power interval, so only its bounds are carried between
    iterations. Each iteration reads the power value counts of the bins that have not yet converged.
    """
    keys = ["wtg_model_id", "wind_bin"]
    readings = _with_model(filter_producing(telemetry), turbines)
    counts = materialize(
        readings.groupBy("wtg_model_id", wind_bin(), "power_kw").count()
    )
    bounds = [F.min("power_kw").alias("low"), F.max("power_kw").alias("high")]
    centre = percentile_approx("power_kw", 0.5, 100).alias("centre")
    active_bins = materialize(
        counts.groupBy(*keys).agg(F.sum("count").alias("n_readings"), centre, *bounds)
    )
    can_broadcast = fits_broadcast(active_bins)

    n, mean, sum_squares = _power_moments(col("centre"))
    aggregates = [
        n.alias("n_kept"),
        mean.alias("mean_kw"),
        sqrt(sum_squares / n).alias("std_kw"),
        *bounds,
    ]
    in_range = col("power_kw").between(col("low"), col("high"))
    margin = n_sigma * col("std_kw") + NEGLIGIBLE_THRESHOLD
    clipped = {
        "low": greatest("low", col("mean_kw") - margin),
        "high": least("high", col("mean_kw") + margin),
    }
    has_outliers = (clipped["low"] > col("low")) | (clipped["high"] < col("high"))
    completed_bins = []
    for iteration in range(max_iterations + 1):
        inliers = counts.join(
            broadcast(active_bins) if can_broadcast else active_bins, keys
        ).filter(in_range)
        bin_stats = materialize(
            inliers.groupBy(*keys, "n_readings", "centre").agg(*aggregates)
        )
        should_continue = has_outliers if iteration < max_iterations else lit(False)
        completed_bins.append(
            bin_stats.filter(~should_continue).withColumn("n_rounds", lit(iteration))
        )
        active_bins = (
            bin_stats.filter(should_continue)
            .withColumns(clipped)
            .select(*active_bins.columns)
        )
        if active_bins.isEmpty():
            break
    return union_by_name(completed_bins).select(
        *keys, "n_readings", "n_kept", "n_rounds", "mean_kw", "std_kw"
    )


def daily_performance(
    telemetry: DataFrame, turbines: DataFrame, split_by: Sequence[str] = ()
) -> DataFrame:
    """Compute actual and expected energy per turbine, day in service and wind bin.

    ``expected_kwh`` is the energy the same readings would yield at the turbine's mean power in that
    bin during its first year, when its blades were new. It is null if the bin has no first-year
    readings. ``split_by`` lists additional grouping columns.
    """
    daily = (
        filter_producing(telemetry)
        .groupBy(
            "wtg_id", *split_by, to_day("reading_ts").alias("reading_day"), wind_bin()
        )
        .agg(
            F.count("*").alias("n_readings"),
            (F.sum("power_kw") / SLOTS_PER_HOUR).alias("actual_kwh"),
        )
    )
    in_service = attach_turbine(daily, turbines, "wtg_model_id", "cod_date").filter(
        col("reading_day") >= col("cod_date")
    )

    def sum_first_year(measure: str) -> Column:
        return F.sum(when(col("life_year") == 1, col(measure))).over(
            Window.partitionBy("wtg_id", "wind_bin")
        )

    expected = (
        col("n_readings") * sum_first_year("actual_kwh") / sum_first_year("n_readings")
    )
    return in_service.withColumn("life_year", life_year("reading_day")).withColumn(
        "expected_kwh", expected
    )


def performance_after_first_year(
    telemetry: DataFrame, turbines: DataFrame, split_by: Sequence[str] = ()
) -> DataFrame:
    """Return the :func:`daily_performance` rows after the first year that have a first-year baseline."""
    daily = daily_performance(telemetry, turbines, split_by)
    return daily.filter((col("life_year") > 1) & all_not_null("expected_kwh"))


def performance_ratio() -> Column:
    """Return ``actual_kwh / expected_kwh``, or null if the expected energy is negligible."""
    return when(
        col("expected_kwh") > NEGLIGIBLE_THRESHOLD,
        col("actual_kwh") / col("expected_kwh"),
    )


def power_loss_first_year(telemetry: DataFrame, turbines: DataFrame) -> DataFrame:
    """Compare each turbine's output in every later operating year with its own first-year power curve."""
    totals = [
        F.sum(name).alias(name) for name in ("n_readings", "actual_kwh", "expected_kwh")
    ]
    yearly = (
        performance_after_first_year(telemetry, turbines)
        .groupBy("wtg_id", "life_year")
        .agg(*totals)
    )
    return yearly.withColumn("performance_ratio", performance_ratio())
