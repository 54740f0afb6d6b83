"""Streaming job that tracks defects requiring manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rotorwear.operators.contractors import add_common_score, get_latest_reports
from rotorwear.operators.defects import NEEDS_REVIEW
from rotorwear.schemas import CONTRACTOR_REPORTS
from rotorwear.streaming.job import StreamingJob


class ReviewQueue(StreamingJob):
    """Queues defects whose latest valid report scores above 3, and removes those later scored 3 or below."""

    input_columns = CONTRACTOR_REPORTS
    output_columns = {
        "defect_id": "bigint",
        "report_id": "bigint",
        "wtg_id": "bigint",
        "severity": "int",
        "delivered_ts": "timestamp_ntz",
        "n_reports": "bigint",
    }
    keys = ("defect_id",)

    def __init__(self, spark: SparkSession, output_dir: str, score_map: DataFrame):
        super().__init__(spark, output_dir)
        self.score_map = score_map

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return get_latest_reports(
            add_common_score(stream_df, self.score_map), ["wtg_id", "severity"]
        )

    def store(self, batch_df: DataFrame, version: int) -> None:
        below_threshold = col("severity") < NEEDS_REVIEW
        never_queued = below_threshold & (col("n_reports") == 1)
        self.table.upsert(
            version, batch_df.filter(~never_queued), remove=below_threshold
        )
