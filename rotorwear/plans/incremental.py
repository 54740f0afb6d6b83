"""Incrementally refresh a stored fleet snapshot without reprocessing historical readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from rotorwear.operators.defects import LABEL_KEYS, filter_defects
from rotorwear.operators.frames import join_null_safe, union_by_name
from rotorwear.operators.readings import filter_attributable_readings
from rotorwear.operators.snapshots import SERIES_KEYS, join_labels_to_wear
from rotorwear.operators.wear import daily_wear
from rotorwear.schemas import SNAPSHOT, Columns
from rotorwear.session import broadcast_if_small, materialize, run_actions_concurrently
from rotorwear.sources.fleet import FleetData
from rotorwear.sources.keyed_table import KeyedTable, partition_by_hash

_TURBINE_KEYS = ["site", "wtg_id"]
_ROW_KEYS = [*_TURBINE_KEYS, "inspect_date", "inspected_wpp_id", "wpp_id"]
_STORED_SNAPSHOT_SCHEMA = {
    **SNAPSHOT,
    "inspected_wpp_id": "bigint",
    "n_readings": "bigint",
    "increment": "bigint",
    "action": "string",
}
_SUM_KEYS_SCHEMA = {
    "wtg_id": "bigint",
    "site": "string",
    "wpp_id": "bigint",
    "increment": "bigint",
}
_SCORE_SUMS_SCHEMA = _SUM_KEYS_SCHEMA | {
    "inspect_date": "date",
    "score_sum": "bigint",
    "n_defects": "bigint",
}
_DAILY_WEAR_SCHEMA = _SUM_KEYS_SCHEMA | {
    "reading_day": "date",
    "n_readings": "bigint",
    "turbulence_turbine": "double",
    "rain_rotation": "double",
}


class IncrementalSnapshot:
    """A snapshot stored in ``folder``, along with the partial aggregates used to refresh it.

    Each increment stores daily wear per turbine and score sums per inspection. A refresh recomputes
    only the affected turbines from these aggregates, so a late-arriving reading updates all later
    inspections of its turbine and a late-arriving defect corrects its label. All three tables are
    compacted into ``buckets`` hash partitions by turbine, and a refresh reads only the affected ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int = 256,
        compact_every: int = 8,
    ):
        def open_table(name: str, schema: Columns, keys: list[str]) -> KeyedTable:
            partitioning = partition_by_hash("wtg_id", buckets=buckets)
            return KeyedTable(
                spark, f"{folder}/{name}", schema, keys, partitioning, compact_every
            )

        self.table = open_table("snapshot", _STORED_SNAPSHOT_SCHEMA, _ROW_KEYS)
        self.days = open_table(
            "daily_wear", _DAILY_WEAR_SCHEMA, [*_SUM_KEYS_SCHEMA, "reading_day"]
        )
        self.scores = open_table(
            "score_sums", _SCORE_SUMS_SCHEMA, [*_SUM_KEYS_SCHEMA, "inspect_date"]
        )

    def apply(
        self,
        increment: int,
        defects: DataFrame,
        telemetry: DataFrame,
        turbines: DataFrame,
        models: DataFrame,
    ) -> None:
        """Apply new defects and readings. Increments are numbered sequentially from 0; reapplying one is a no-op."""
        if self.table.has_version(increment):
            return
        if increment != self.table.next_version():
            raise ValueError(
                f"Increment {self.table.next_version()} has to be applied before {increment}"
            )

        score_sums = (
            filter_defects(defects)
            .groupBy(*LABEL_KEYS)
            .agg(F.sum("severity").alias("score_sum"), count("*").alias("n_defects"))
        )
        new_daily_wear, new_scores = run_actions_concurrently(
            defects.sparkSession,
            lambda: _append_increment(
                self.days,
                increment,
                daily_wear(filter_attributable_readings(telemetry), SERIES_KEYS),
            ),
            lambda: _append_increment(self.scores, increment, score_sums),
        )
        candidate_turbines = union_by_name(
            df.select(*_TURBINE_KEYS) for df in (new_daily_wear, new_scores)
        ).distinct()
        all_scores = materialize(self.scores.read(matching=candidate_turbines))

        affected_turbines = broadcast_if_small(
            materialize(_turbines_to_refresh(new_daily_wear, new_scores, all_scores))
        )
        labels = (
            all_scores.join(affected_turbines, _TURBINE_KEYS, "left_semi")
            .groupBy(*LABEL_KEYS)
            .agg((F.sum("score_sum") / F.sum("n_defects")).alias("severity"))
        )
        recomputed_df = join_labels_to_wear(
            labels,
            materialize(self.days.read(matching=affected_turbines)),
            turbines,
            models,
        )

        tracked_values = struct("n_readings", "severity")
        existing_df = self.table.read(matching=affected_turbines).select(
            *_ROW_KEYS, tracked_values.alias("before")
        )
        action = when(col("before").isNull(), "inserted").when(
            col("before") != tracked_values, "updated"
        )
        joined_df = join_null_safe(recomputed_df, existing_df, _ROW_KEYS, "left")
        changes = joined_df.withColumns({"action": action, "increment": lit(increment)})
        self.table.upsert(increment, changes.filter(col("action").isNotNull()))

    def read(self) -> DataFrame:
        """Return the current snapshot with each row's action in the latest increment: 'inserted', 'updated' or 'kept'."""
        is_latest_increment = col("increment") == self.table.last_version()
        action = when(is_latest_increment, col("action")).otherwise("kept")
        return self.table.read().select(*SNAPSHOT, action.alias("refresh_action"))


def _append_increment(
    table: KeyedTable, increment: int, aggregates: DataFrame
) -> DataFrame:
    """Write an increment's aggregates, unless an interrupted refresh already did, and return the stored rows."""
    table.upsert(increment, aggregates.withColumn("increment", lit(increment)))
    return table.last_change()


def _turbines_to_refresh(
    new_daily_wear: DataFrame, new_scores: DataFrame, all_scores: DataFrame
) -> DataFrame:
    """Return the turbines with new defects or with new readings that predate an inspection.

    Most readings are newer than their turbine's latest inspection and do not require a refresh.
    """
    earliest_readings = new_daily_wear.groupBy(*_TURBINE_KEYS).agg(
        F.min("reading_day").alias("earliest_new_day")
    )
    latest_inspections = all_scores.groupBy(*_TURBINE_KEYS).agg(
        F.max("inspect_date").alias("latest_inspection")
    )
    late_arrivals = earliest_readings.join(latest_inspections, _TURBINE_KEYS).filter(
        col("earliest_new_day") < col("latest_inspection")
    )
    return union_by_name(
        turbines.select(*_TURBINE_KEYS) for turbines in (late_arrivals, new_scores)
    ).distinct()


def refresh_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str, increment: int
) -> DataFrame:
    """Apply an increment to a stored snapshot. All inspections and readings in ``data_dir`` must be new."""
    data = FleetData(spark, data_dir)
    snapshot = IncrementalSnapshot(spark, output_dir)
    snapshot.apply(
        increment, data.inspections, data.telemetry, data.turbines, data.turbine_models
    )
    return snapshot.read()
