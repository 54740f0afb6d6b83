"""Streaming jobs that maintain per-turbine tables from ten-minute readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from rotorwear.functions.clock import to_day
from rotorwear.models.boosting import BoostedModel, fit_severity_model
from rotorwear.operators.frames import replace_nan_with_null
from rotorwear.operators.readings import filter_attributable_readings
from rotorwear.operators.snapshots import add_turbine_features
from rotorwear.operators.training_rows import add_log_features, build_training_table
from rotorwear.operators.wear import add_rain_wind, daily_wear, aggregate_wear
from rotorwear.schemas import TELEMETRY
from rotorwear.sources.keyed_table import partition_by_day
from rotorwear.streaming.job import StreamingJob


class DailyFatigue(StreamingJob):
    """Maintains daily wear per turbine. Readings are aggregated by event date, however late they arrive."""

    input_columns = TELEMETRY
    output_columns = {
        "site": "string",
        "wtg_id": "bigint",
        "reading_day": "date",
        "n_readings": "bigint",
        "turbulence_turbine": "double",
        "rain_wind": "double",
    }
    keys = ("reading_day", "site", "wtg_id")
    partitioning = partition_by_day("reading_day")

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        turbines: DataFrame,
        turbine_models: DataFrame,
    ):
        super().__init__(spark, output_dir)
        self.turbines = turbines
        self.turbine_models = turbine_models

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return daily_wear(filter_attributable_readings(stream_df), ["site", "wtg_id"])

    def store(self, batch_df: DataFrame, version: int) -> None:
        self.table.upsert(
            version, add_rain_wind(batch_df, self.turbines, self.turbine_models)
        )


class TurbineState(StreamingJob):
    """Maintains each turbine's latest reading and latest fault. A late reading never overwrites a newer one."""

    input_columns = TELEMETRY
    output_columns = {
        "wtg_id": "bigint",
        "reading_id": "bigint",
        "site": "string",
        "reading_ts": "timestamp_ntz",
        "wind_speed": "double",
        "rotor_spd": "double",
        "power_kw": "double",
        "fault_code": "int",
        "last_fault_ts": "timestamp_ntz",
        "last_fault_code": "int",
    }
    keys = ("wtg_id",)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        order_columns = ["reading_ts", "received_ts", "reading_id"]
        reading = struct(
            *order_columns, "site", "wind_speed", "rotor_spd", "power_kw", "fault_code"
        )
        fault = when(col("fault_code") > 0, struct(*order_columns, "fault_code"))
        by_turbine = filter_attributable_readings(stream_df).groupBy("wtg_id")
        latest_df = by_turbine.agg(
            F.max(reading).alias("reading"), F.max(fault).alias("fault")
        )
        state_df = latest_df.select(
            "wtg_id",
            "reading.*",
            col("fault.reading_ts").alias("last_fault_ts"),
            col("fault.fault_code").alias("last_fault_code"),
        )
        return replace_nan_with_null(state_df)


class SeverityScoring(StreamingJob):
    """Maintains each turbine's lifetime wear and predicted severity.

    The model is trained on ``wear_archive`` when the job first runs and is saved next to the table.
    Later runs load it, so turbines scored before and after a restart stay comparable.
    """

    input_columns = TELEMETRY
    output_columns = {
        "wtg_id": "bigint",
        "last_ts": "timestamp_ntz",
        "turbulence_turbine": "double",
        "rain_wind": "double",
        "turbine_age": "int",
        "prediction": "double",
    }
    keys = ("wtg_id",)

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        turbines: DataFrame,
        turbine_models: DataFrame,
        wear_archive: DataFrame,
    ):
        super().__init__(spark, output_dir)
        self.turbines = turbines
        self.turbine_models = turbine_models
        model_path = f"{output_dir}/model"
        if not BoostedModel.is_saved(spark, model_path):
            fit_severity_model(build_training_table(wear_archive)).save(model_path)
        self.model = BoostedModel.load(spark, model_path)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return aggregate_wear(
            filter_attributable_readings(stream_df),
            ["wtg_id"],
            [F.max("reading_ts").alias("last_ts")],
        )

    def store(self, batch_df: DataFrame, version: int) -> None:
        features_df = add_turbine_features(
            batch_df, self.turbines, self.turbine_models, to_day("last_ts")
        )
        self.table.upsert(version, self.model.predict(add_log_features(features_df)))
