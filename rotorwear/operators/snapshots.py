"""Point-in-time snapshots: a turbine's cumulative wear at each inspection, joined to the observed severity."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    lag,
    lit,
)

from rotorwear.functions import ColumnOrName
from rotorwear.functions.clock import to_day, start_of_day, turbine_age
from rotorwear.operators.defect_summaries import severity_history
from rotorwear.operators.defects import erosion_defects, inspection_severity
from rotorwear.operators.point_in_time import period_totals, point_in_time_totals
from rotorwear.operators.readings import filter_attributable_readings, filter_history
from rotorwear.operators.registers import (
    TURBINE_ATTRIBUTES,
    attach_turbine,
    attach_model_specs,
)
from rotorwear.operators.wear import (
    WEAR_SUMS,
    add_rain_wind,
    to_tip_speed,
    daily_wear,
    aggregate_wear,
)
from rotorwear.schemas import SNAPSHOT, require_columns
from rotorwear.session import fits_broadcast, materialize

SERIES_KEYS = ("site", "wtg_id", "wpp_id")


def add_turbine_features(
    totals: DataFrame, turbines: DataFrame, models: DataFrame, as_of: ColumnOrName
) -> DataFrame:
    """Enrich wear totals with manufacturer, model, commissioning date, age at ``as_of`` and ``rain_wind``."""
    enriched = attach_model_specs(
        attach_turbine(totals, turbines, *TURBINE_ATTRIBUTES), models
    )
    return enriched.withColumns(
        {"rain_wind": to_tip_speed("rain_rotation"), "turbine_age": turbine_age(as_of)}
    )


def join_labels_to_wear(
    labels: DataFrame, daily: DataFrame, turbines: DataFrame, models: DataFrame
) -> DataFrame:
    """Join each label to the wear recorded for its site and turbine before the inspection date.

    ``daily`` is :func:`daily_wear` by :data:`SERIES_KEYS`, materialized. A turbine with readings under
    several farms gets one row per farm, with that farm as ``wpp_id``; the inspection's own farm is kept
    as ``inspected_wpp_id``. Labels without history are dropped. Totals never reset.
    """
    cutoffs = labels.withColumnRenamed("wpp_id", "inspected_wpp_id")
    totals = point_in_time_totals(
        cutoffs, daily, ["site", "wtg_id"], WEAR_SUMS, split_by="wpp_id"
    )
    return add_turbine_features(totals, turbines, models, "inspect_date")


def fleet_snapshot(
    defects: DataFrame, telemetry: DataFrame, turbines: DataFrame, models: DataFrame
) -> DataFrame:
    """Build the snapshot for every site in the input with a single telemetry scan."""
    daily = materialize(daily_wear(telemetry, SERIES_KEYS))
    return join_labels_to_wear(
        inspection_severity(defects), daily, turbines, models
    ).select(*SNAPSHOT)


def intraday_snapshot(
    defects: DataFrame, telemetry: DataFrame, turbines: DataFrame, models: DataFrame
) -> DataFrame:
    """Build a :func:`fleet_snapshot` for defects with an ``inspect_ts``, including earlier readings from the same day.

    Each day is split into segments at its inspection timestamps, and readings are aggregated per segment in one scan.
    Cutoffs are attached with a broadcast or shuffle hash join, so no task has to buffer and sort its readings.
    """
    keys = ["site", "wtg_id"]
    labels = inspection_severity(defects.withColumn("inspect_date", col("inspect_ts")))
    labels = materialize(
        labels.withColumnRenamed("inspect_date", "inspect_ts").drop("wpp_id")
    )
    cutoffs = labels.groupBy(*keys, to_day("inspect_ts").alias("day")).agg(
        collect_set("inspect_ts").alias("cuts")
    )
    readings = require_columns(telemetry, [*SERIES_KEYS, "reading_ts"], "telemetry")
    readings = readings.withColumn("day", to_day("reading_ts")).join(
        broadcast(cutoffs) if fits_broadcast(labels) else cutoffs.hint("shuffle_hash"),
        [*keys, "day"],
        "left",
    )
    last_cutoff = array_max(
        F.filter("cuts", lambda cutoff: cutoff <= col("reading_ts"))
    )
    segment_start = coalesce(last_cutoff, start_of_day("day")).alias("reading_day")
    segments = materialize(aggregate_wear(readings, [*SERIES_KEYS, segment_start]))
    totals = point_in_time_totals(
        labels, segments, keys, WEAR_SUMS, cutoff="inspect_ts", split_by="wpp_id"
    )
    totals_with_date = totals.withColumn("inspect_date", to_day("inspect_ts"))
    columns = list(SNAPSHOT)
    columns.insert(columns.index("inspect_date"), "inspect_ts")
    return add_turbine_features(
        totals_with_date, turbines, models, "inspect_date"
    ).select(*columns)


def lifetime_snapshot(
    defects: DataFrame, telemetry: DataFrame, turbines: DataFrame, models: DataFrame
) -> DataFrame:
    """Build a snapshot restricted to leading-edge erosion labels and wear since commissioning."""
    keys = ["site", "wtg_id"]
    labels = (
        erosion_defects(defects, turbines, models)
        .groupBy(*keys, "inspect_date")
        .agg(avg("severity").alias("severity"))
    )
    daily = attach_turbine(daily_wear(telemetry, keys), turbines, "cod_date")
    in_service = daily.filter(
        col("cod_date").isNull() | (col("reading_day") >= col("cod_date"))
    )
    totals = point_in_time_totals(labels, in_service, keys, WEAR_SUMS).filter(
        col("n_readings") > 0
    )
    return add_turbine_features(totals, turbines, models, "inspect_date").select(
        *keys,
        "inspect_date",
        "severity",
        "n_readings",
        "turbulence_turbine",
        "rain_wind",
        "turbine_age"
    )


def visit_snapshot(
    visits: DataFrame, daily: DataFrame, turbines: DataFrame, models: DataFrame
) -> DataFrame:
    """Compute cumulative wear across sites and farms for each visit (``wtg_id``, ``inspect_date``).

    ``daily`` is :func:`daily_wear` by ``wtg_id``. Visits without prior readings are dropped.
    """
    totals = point_in_time_totals(visits, daily, ["wtg_id"], WEAR_SUMS).filter(
        col("n_readings") > 0
    )
    return add_turbine_features(totals, turbines, models, "inspect_date")


def wear_between_inspections(
    defects: DataFrame, telemetry: DataFrame, turbines: DataFrame, models: DataFrame
) -> DataFrame:
    """Compute the wear and the change in severity between each turbine's consecutive inspections.

    Unlike lifetime totals, these deltas exclude the turbine's earlier history. A clear drop in
    severity suggests a repair that the snapshot does not account for.
    """
    window = Window.partitionBy("wtg_id").orderBy("inspect_date")
    deltas = severity_history(defects).select(
        "wtg_id",
        lag("inspect_date").over(window).alias("previous_date"),
        "inspect_date",
        "severity",
        (col("severity") - lag("severity").over(window)).alias("severity_change"),
    )
    periods = deltas.filter(col("previous_date").isNotNull())
    daily = daily_wear(telemetry, ["wtg_id"])
    totals = period_totals(
        periods, daily, ["wtg_id"], WEAR_SUMS, start="previous_date", end="inspect_date"
    )
    return add_rain_wind(totals, turbines, models).select(
        *deltas.columns,
        col("n_readings").cast("long"),
        "turbulence_turbine",
        "rain_wind"
    )


def wear_as_of(
    telemetry: DataFrame, turbines: DataFrame, models: DataFrame, as_of: date
) -> DataFrame:
    """Compute snapshot features at the ``as_of`` date for every turbine with earlier readings."""
    totals = aggregate_wear(
        filter_history(filter_attributable_readings(telemetry), as_of), ["wtg_id"]
    )
    return add_turbine_features(totals, turbines, models, lit(as_of))
