"""Lookup joins against the turbine, model and farm registers, and upserts into the turbine register.

A register has one row per id, so a lookup preserves the row count; unmatched ids get nulls.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lit,
    max_by,
    pmod,
    sequence,
    when,
)

from rotorwear.schemas import TURBINES, require_columns
from rotorwear.session import is_auto_broadcast

TURBINE_ATTRIBUTES = ("oem_id", "wtg_model_id", "cod_date")

# Salt buckets per farm for the skewed join. A farm has thousands of readings, so replicating its row is cheap.
FARM_SALT_BUCKETS = 256


def attach_turbine(df: DataFrame, turbines: DataFrame, *attributes: str) -> DataFrame:
    """Left-join the given turbine attributes on ``wtg_id``."""
    require_columns(turbines, ["wtg_id", *attributes], "turbines")
    return df.join(turbines.select("wtg_id", *attributes), "wtg_id", "left")


def attach_farm(df: DataFrame, farms: DataFrame, *attributes: str) -> DataFrame:
    """Left-join the given farm attributes on ``wpp_id``."""
    require_columns(farms, ["wpp_id", *attributes], "farms")
    return df.join(farms.select("wpp_id", *attributes), "wpp_id", "left")


def attach_elevation(
    readings: DataFrame, farms: DataFrame, salt_buckets: int = FARM_SALT_BUCKETS
) -> DataFrame:
    """Add the ``elevation_m`` of each reading's farm.

    Readings can be heavily skewed by farm. If the register is too large to broadcast, the join is salted: each
    farm row is replicated ``salt_buckets`` times, and readings are hashed to a bucket by turbine and timestamp.
    """
    elevations = require_columns(farms, ["wpp_id", "elevation_m"], "farms").select(
        "wpp_id", "elevation_m"
    )
    if is_auto_broadcast(elevations):
        return attach_farm(readings, elevations, "elevation_m")
    salted = readings.withColumn(
        "farm_salt", pmod(F.hash("wtg_id", "reading_ts"), lit(salt_buckets))
    )
    replicated = elevations.withColumn(
        "farm_salt", explode(sequence(lit(0), lit(salt_buckets - 1)))
    )
    return salted.join(replicated, ["wpp_id", "farm_salt"], "left").drop("farm_salt")


def attach_model_specs(df: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``rotor_diameter_m`` to any DataFrame that has a ``wtg_model_id``."""
    require_columns(models, ["wtg_model_id", "rotor_diameter_m"], "turbine_models")
    return df.join(
        models.select("wtg_model_id", "rotor_diameter_m"), "wtg_model_id", "left"
    )


def attach_rotor(df: DataFrame, turbines: DataFrame, models: DataFrame) -> DataFrame:
    """Add the ``wtg_model_id`` and ``rotor_diameter_m`` of each row's turbine.

    The registers are joined to ``df`` one at a time. Spark has size statistics for each file but not
    for their join, so joining them to each other first would shuffle ``df``.
    """
    return attach_model_specs(attach_turbine(df, turbines, "wtg_model_id"), models)


def upsert_register_lines(turbines: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert parsed correction lines into the register, and add each turbine's ``merge_action``.

    Each field takes its latest non-null value by ``line_id``; a null never overwrites an existing value.
    """
    fields = [name for name in TURBINES if name != "wtg_id"]
    latest = [
        max_by(name, when(col(name).isNotNull(), col("line_id"))).alias(f"new_{name}")
        for name in fields
    ]
    corrections = updates.groupBy("wtg_id").agg(*latest)
    joined = turbines.withColumn("listed", lit(True)).join(
        corrections, "wtg_id", "full"
    )

    merged = {name: coalesce(f"new_{name}", name) for name in fields}
    is_changed = greatest(
        *[~value.eqNullSafe(col(name)) for name, value in merged.items()]
    )
    action = (
        when(col("listed").isNull(), "inserted")
        .when(is_changed, "updated")
        .otherwise("kept")
    )
    return joined.select(
        "wtg_id",
        *[value.alias(name) for name, value in merged.items()],
        action.alias("merge_action"),
    )
