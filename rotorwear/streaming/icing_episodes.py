"""Streaming job that tracks icing episodes per weather mast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_dt_interval, unix_date

from rotorwear.functions.clock import to_day
from rotorwear.operators.weather import (
    EPISODE_GAP_MINUTES,
    icing_episodes,
    filter_icing_readings,
)
from rotorwear.schemas import MET_READINGS
from rotorwear.session import materialize
from rotorwear.sources.keyed_table import KeyedTable, partition_by_day
from rotorwear.streaming.job import StreamingJob

_STORED_READING_COLUMNS = {
    "reading_ts": "timestamp_ntz",
    "met_id": "bigint",
    "tower_id": "bigint",
    "air_tc_3m_avg": "double",
}


class IcingEpisodes(StreamingJob):
    """Maintains each mast's icing episodes, including those still open.

    A late reading can extend an episode or merge two, in which case the superseded episodes are deleted.
    Icing readings are stored in daily partitions to deduplicate redeliveries. Episodes are partitioned by
    end date, so a batch can prune those that ended before its readings.
    """

    input_columns = MET_READINGS
    output_columns = {
        "tower_id": "bigint",
        "start_ts": "timestamp_ntz",
        "end_ts": "timestamp_ntz",
        "n_readings": "bigint",
        "min_temp": "double",
    }
    keys = ("tower_id", "start_ts", "end_ts")
    partitioning = partition_by_day("end_ts")

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        keys = ["reading_ts", "met_id"]
        self.seen = KeyedTable(
            spark,
            f"{output_dir}/readings",
            _STORED_READING_COLUMNS,
            keys,
            partition_by_day("reading_ts"),
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return filter_icing_readings(stream_df)

    def store(self, batch_df: DataFrame, version: int) -> None:
        batch_df = materialize(batch_df.distinct())
        existing_readings_df = self.seen.read(matching=batch_df.select(*self.seen.keys))
        self.seen.upsert(
            version, batch_df.join(existing_readings_df, "met_id", "left_anti")
        )

        new_readings_df = self.seen.last_change()
        lookback_start = F.min("reading_ts") - make_dt_interval(
            mins=lit(EPISODE_GAP_MINUTES)
        )
        (first_day,) = new_readings_df.agg(unix_date(to_day(lookback_start))).first()
        if first_day is None:
            self.table.upsert(version, icing_episodes(new_readings_df))
            return
        existing_episodes_df = self.table.read(
            matching=new_readings_df.select("tower_id").distinct(),
            first_partition=first_day,
        )
        joined_df = icing_episodes(new_readings_df, existing_episodes_df).join(
            existing_episodes_df.select(
                *self.keys, col("n_readings").alias("n_before")
            ),
            list(self.keys),
            "full",
        )
        changed_df = joined_df.filter(~col("n_readings").eqNullSafe(col("n_before")))
        self.table.upsert(version, changed_df, remove=col("n_readings").isNull())
