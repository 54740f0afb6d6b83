"""Aggregate one-minute turbine samples into the ten-minute readings used by the wear jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count

from rotorwear.functions.clock import slot_start
from rotorwear.functions.statistics import population_std
from rotorwear.functions.values import all_not_null, zero_if_negligible
from rotorwear.operators.frames import replace_nan_with_null
from rotorwear.schemas import MINUTE_SAMPLES
from rotorwear.sources.keyed_table import KeyedTable, partition_by_day
from rotorwear.streaming.job import StreamingJob

MEASURES = ("tem_out", "wind_speed", "rotor_spd", "gen_spd")
_SAMPLE_KEYS = {
    "reading_ts": "timestamp_ntz",
    "wtg_id": "bigint",
    "sample_id": "bigint",
}


def assign_sample_windows(samples_df: DataFrame) -> DataFrame:
    """Drop samples with a null turbine id or timestamp, and add the ten-minute window start as ``reading_ts``."""
    valid_df = replace_nan_with_null(
        samples_df.filter(all_not_null("wtg_id", "sample_ts"))
    )
    return valid_df.withColumn("reading_ts", slot_start("sample_ts")).select(
        *_SAMPLE_KEYS, *MEASURES
    )


def average_samples(samples_df: DataFrame) -> DataFrame:
    """Compute averages and the wind speed standard deviation per turbine and ten-minute window.

    Expects the deduplicated output of :func:`assign_sample_windows`.
    """
    return samples_df.groupBy("wtg_id", "reading_ts").agg(
        count("*").alias("n_samples"),
        *[zero_if_negligible(avg(name), 1e-9).alias(name) for name in MEASURES],
        population_std("wind_speed").alias("wind_speed_std"),
    )


class TenMinuteAverages(StreamingJob):
    """Maintains ten-minute readings, updating them when late samples arrive.

    Samples are deduplicated and partitioned by day. A batch recomputes the affected windows from their partitions only.
    """

    input_columns = MINUTE_SAMPLES
    output_columns = {
        "wtg_id": "bigint",
        "reading_ts": "timestamp_ntz",
        "n_samples": "bigint",
        "tem_out": "double",
        "wind_speed": "double",
        "wind_speed_std": "double",
        "rotor_spd": "double",
        "gen_spd": "double",
    }
    keys = ("reading_ts", "wtg_id")
    partitioning = partition_by_day("reading_ts")

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        columns = {**_SAMPLE_KEYS, **dict.fromkeys(MEASURES, "double")}
        self.samples = KeyedTable(
            spark,
            f"{output_dir}/samples",
            columns,
            list(_SAMPLE_KEYS),
            self.partitioning,
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return assign_sample_windows(stream_df)

    def store(self, batch_df: DataFrame, version: int) -> None:
        self.samples.upsert(version, batch_df.distinct())
        affected_samples_df = self.samples.read(
            matching=self.samples.last_change().select(*self.keys).distinct()
        )
        self.table.upsert(version, average_samples(affected_samples_df))
