"""Row-level cleaning and enrichment of turbine readings."""

import math
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    struct,
)

from rotorwear.functions import physics
from rotorwear.functions.statistics import DEFAULT_SEED, deterministic_uniform
from rotorwear.functions.values import all_not_null, or_zero, sensor_value
from rotorwear.functions.weather import direction_components
from rotorwear.operators.frames import ensure_column, fill_zero
from rotorwear.operators.ranking import add_row_number_by_time
from rotorwear.operators.registers import attach_elevation, attach_rotor
from rotorwear.schemas import require_columns
from rotorwear.session import TASK_ROW_LIMIT, broadcast_if_small, materialize

READING_KEYS = ("reading_id", "site", "reading_ts", "wpp_id", "wtg_id")
CHANNELS = (
    "tem_out",
    "wind_speed",
    "wind_speed_std",
    "rotor_spd",
    "gen_spd",
    "rainfall",
)
_ENRICHED_MEASURES = (
    "tem_out",
    "elevation_m",
    "wind_speed",
    "wind_speed_std",
    "rotor_spd",
    "gen_spd",
    "rotor_diameter_m",
    "rainfall",
)


def drop_undated_readings(telemetry: DataFrame) -> DataFrame:
    """Drop readings with a null timestamp."""
    return telemetry.filter(all_not_null("reading_ts"))


def filter_attributable_readings(telemetry: DataFrame) -> DataFrame:
    """Filter to readings with a non-null turbine ID and timestamp."""
    return telemetry.filter(all_not_null("wtg_id", "reading_ts"))


def filter_history(
    telemetry: DataFrame, cutoff: date | datetime | None, wtg_id: int | None = None
) -> DataFrame:
    """Filter to readings strictly before ``cutoff`` and from turbine ``wtg_id``. Both filters are optional."""
    if cutoff is not None:
        telemetry = telemetry.filter(
            col("reading_ts") < lit(cutoff.isoformat()).cast("timestamp_ntz")
        )
    return telemetry if wtg_id is None else telemetry.filter(col("wtg_id") == wtg_id)


def in_sample(fraction: float = 0.1, seed: int = DEFAULT_SEED) -> Column:
    """Return a deterministic random sampling predicate. Duplicates of a reading are sampled together."""
    return deterministic_uniform("reading_id", purpose="sample", seed=seed) < fraction


def get_latest_readings(
    telemetry: DataFrame,
    columns: Sequence[str],
    aggregates: Sequence[Column] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate to the last received reading per turbine and timestamp, breaking ties by highest ID.

    ``columns`` all come from the selected row, while ``aggregates`` cover every row in the group. ``within`` lists
    additional grouping columns. Duplicates are combined map-side, before the shuffle.
    """
    latest = max_by(struct(*columns), struct("received_ts", "reading_id")).alias(
        "_winner"
    )
    grouped = (
        filter_attributable_readings(telemetry)
        .groupBy(*within, "wtg_id", "reading_ts")
        .agg(latest, *aggregates)
    )
    return grouped.select(
        *["_winner.*" if name == "_winner" else name for name in grouped.columns]
    )


def compact_readings(
    telemetry: DataFrame, task_limit: int = TASK_ROW_LIMIT
) -> DataFrame:
    """Apply :func:`get_latest_readings`, keeping all columns and adding ``n_versions`` and ``n_rows`` per key.

    Readings are shuffled once, into range partitions by site, turbine and time of about ``task_limit / 2`` rows.
    The result can be written partitioned by site without another shuffle, in few files that compress well. A stuck
    clock or repeated resends can create hot keys that skew a partition. These keys are detected from a small sample
    and deduplicated separately, across tasks.
    """
    keys = ["wtg_id", "reading_ts"]
    readings = filter_attributable_readings(telemetry)
    columns = [
        name for name in readings.columns if name not in (*keys, "n_versions", "n_rows")
    ]
    count_aggs = [
        count_distinct("reading_id").alias("n_versions"),
        count("*").alias("n_rows"),
    ]
    n_partitions = max(
        readings.sparkSession.sparkContext.defaultParallelism,
        math.ceil(2 * readings.count() / task_limit),
    )

    def repartition_and_deduplicate(df: DataFrame) -> DataFrame:
        partitioned = _with_canonical_site(df).repartitionByRange(
            n_partitions, "_home_site", *keys
        )
        return get_latest_readings(
            partitioned, columns, count_aggs, within=["_home_site"]
        ).drop("_home_site")

    sampled = readings.select(*keys).sample(min(1.0, 100 / task_limit), DEFAULT_SEED)
    hot_keys = materialize(
        sampled.groupBy(*keys).count().filter(col("count") >= 30).select(*keys)
    )
    if hot_keys.isEmpty():
        return repartition_and_deduplicate(readings)
    hot_keys = broadcast_if_small(hot_keys)
    return repartition_and_deduplicate(
        readings.join(hot_keys, keys, "left_anti")
    ).unionByName(
        get_latest_readings(
            readings.join(hot_keys, keys, "left_semi"), columns, count_aggs
        )
    )


def _with_canonical_site(readings: DataFrame) -> DataFrame:
    """Add ``_home_site``, a single canonical site per turbine, even if a correction reports a different site."""
    site = coalesce("site", lit("")) if "site" in readings.columns else lit("")
    turbine_sites = readings.select("wtg_id", site.alias("site")).distinct()
    canonical = turbine_sites.groupBy("wtg_id").agg(
        F.min("site").alias("_home_site"), count("*").alias("n_sites")
    )
    ambiguous = broadcast_if_small(
        materialize(canonical.filter(col("n_sites") > 1).drop("n_sites"))
    )
    return readings.join(ambiguous, "wtg_id", "left").withColumn(
        "_home_site", coalesce("_home_site", site)
    )


def enrich_readings(
    telemetry: DataFrame, turbines: DataFrame, models: DataFrame, farms: DataFrame
) -> DataFrame:
    """Join rotor diameter and elevation to timestamped readings, and fill missing measures with 0.

    ID columns are never filled.
    """
    readings = require_columns(
        ensure_column(telemetry),
        ["reading_ts", "wpp_id", "wtg_id", *CHANNELS],
        "telemetry",
    )
    enriched = attach_elevation(
        attach_rotor(drop_undated_readings(readings), turbines, models), farms
    )
    keys = [name for name in READING_KEYS if name in readings.columns]
    return fill_zero(enriched.select(*keys, *_ENRICHED_MEASURES), _ENRICHED_MEASURES)


def add_density_adjustment(readings: DataFrame) -> DataFrame:
    """Add ``tem_out_k``, ``air_density`` and ``wind_speed_adj``. Requires an ``elevation_m`` column.

    Temperature, elevation and density are cast to 32-bit floats to match the fleet's existing feature tables.
    """
    pressure = physics.air_pressure(or_zero("elevation_m").cast("float"))
    return (
        readings.withColumn("tem_out_k", physics.kelvin("tem_out").cast("float"))
        .withColumn(
            "air_density", physics.air_density(pressure, "tem_out_k").cast("float")
        )
        .withColumn(
            "wind_speed_adj", physics.adjusted_wind_speed("wind_speed", "air_density")
        )
    )


def telemetry_features(
    telemetry: DataFrame, turbines: DataFrame, models: DataFrame, farms: DataFrame
) -> DataFrame:
    """Derive physical wear features for every timestamped reading, using the fleet's conventions."""
    readings = add_density_adjustment(
        enrich_readings(telemetry, turbines, models, farms)
    )
    tip_speed = physics.tip_speed("rotor_spd", "rotor_diameter_m")
    return readings.withColumns(
        {
            "wind_speed_bin": physics.wind_speed_bin("wind_speed_adj"),
            "turbulence_turbine": physics.turbulence("wind_speed_std", "wind_speed"),
            "gen_rotor_ratio": physics.gen_rotor_ratio("gen_spd", "rotor_spd"),
            "tip_speed": tip_speed,
            "rain_wind": physics.rain_wind("rainfall", tip_speed),
        }
    )


def telemetry_features_si(
    telemetry: DataFrame, turbines: DataFrame, models: DataFrame, farms: DataFrame
) -> DataFrame:
    """Derive wear features using standard SI formulas: air density falls with elevation, and tip speed is in m/s."""
    return (
        enrich_readings(telemetry, turbines, models, farms)
        .withColumn("air_pressure", physics.air_pressure_si("elevation_m"))
        .withColumn(
            "air_density",
            physics.air_density("air_pressure", physics.kelvin("tem_out")),
        )
        .withColumn(
            "wind_speed_adj",
            physics.adjusted_wind_speed_si("wind_speed", "air_density"),
        )
        .withColumn("tip_speed", physics.tip_speed_si("rotor_spd", "rotor_diameter_m"))
        .withColumn("rain_wind", physics.rain_wind("rainfall", "tip_speed"))
    )


def condition_features(telemetry: DataFrame) -> DataFrame:
    """Derive pitch errors, gear-oil temperature difference and wind direction components per timestamped reading."""

    def abs_diff(measured: str, reference: str) -> Column:
        return F.abs(sensor_value(measured) - sensor_value(reference))

    sine, cosine = direction_components(sensor_value("wind_dir"))
    return drop_undated_readings(telemetry).select(
        "reading_id",
        "wtg_id",
        "reading_ts",
        *[
            abs_diff(f"blade{blade}_position", "blade_angle_ref").alias(
                f"blade_error{blade}"
            )
            for blade in (1, 2, 3)
        ],
        abs_diff("tem_gea_oil", "tem_out").alias("gear_oil_temp_diff"),
        sine.alias("wind_dir_sin"),
        cosine.alias("wind_dir_cos"),
    )


def tip_speed_series(
    telemetry: DataFrame, turbines: DataFrame, models: DataFrame
) -> DataFrame:
    """Return each turbine's tip speeds, numbered chronologically by ``seq_no``. Duplicates are retained."""
    readings = filter_attributable_readings(telemetry).select(
        "wtg_id", "reading_ts", "reading_id", "wind_speed", "rotor_spd"
    )
    numbered = add_row_number_by_time(
        readings, "wtg_id", ["reading_ts", "reading_id"], "seq_no"
    )
    return attach_rotor(numbered, turbines, models).select(
        "wtg_id",
        "seq_no",
        "reading_id",
        "reading_ts",
        or_zero("wind_speed").alias("wind_speed"),
        physics.tip_speed(or_zero("rotor_spd"), or_zero("rotor_diameter_m")).alias(
            "tip_speed"
        ),
    )
