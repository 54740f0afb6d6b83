"""Spark session setup and helpers for checkpointing, broadcast size checks and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
MAX_CONCURRENT_JOBS = 10

# Maximum number of rows per group to sort in a single task.
TASK_ROW_LIMIT = 1_000_000

# Applied by build_session unless already set in the cluster configuration.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    app_name: str = "rotorwear", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults; ``settings`` and the cluster configuration take precedence."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(map=settings or {})
    )
    spark = builder.getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM rather than on separate executors."""
    return spark.sparkContext.master.split("[")[0] == "local"


def ensure_shared_folder(spark: SparkSession) -> str:
    """Set up the checkpoint directory shared by all executors and return its path.

    The path comes from ``spark.checkpoint.dir``. The setting is required except in local mode,
    which falls back to a temporary directory.
    """
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None)
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or urlparse(configured_dir).path.rstrip("/") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rotorwear-"))
    return configured_dir or sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique path in shared storage for a job with no explicit output location."""
    return f"{ensure_shared_folder(spark).rstrip('/')}/rotorwear/{job_name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    ensure_shared_folder(df.sparkSession)
    return df.checkpoint()


def is_auto_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the auto-broadcast threshold, without running a job."""
    limit_bytes = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= limit_bytes
    )


def fits_broadcast(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Measure a flat, materialized DataFrame and return whether it is small enough to broadcast."""
    string_bytes = [
        coalesce(octet_length(name), lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_bytes = sum(string_bytes, lit(8 * (len(df.columns) + 1)))
    (total_bytes,) = df.agg(F.sum(row_bytes)).first()
    return (total_bytes or 0) <= limit_bytes


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint if ``df`` passes :func:`fits_broadcast`; otherwise leave it for a shuffle join.

    Spark estimates an aggregate to be as large as its input, and would otherwise shuffle a fact table
    to join it to a few rows.
    """
    return broadcast(df) if fits_broadcast(df, limit_bytes) else df


def create_local_relation(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a local relation from a few Python rows, so that the optimizer knows its size."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, in the caller's job group."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_actions_concurrently(
    spark: SparkSession, *actions: Callable[[], object]
) -> list:
    """Run independent Spark actions concurrently and return their results in argument order."""
    return map_concurrently(spark, lambda action: action(), actions)
