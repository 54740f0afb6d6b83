"""Read and write telemetry in its source layout: one Parquet dataset per site, named ``SITE_tenAvg.parquet``.

The datasets have no site column, and a site without rain gauges has no rainfall column either.
"""

import math
from collections.abc import Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    pmod,
    raise_error,
    replace,
    substring_index,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

from rotorwear.functions.clock import to_day
from rotorwear.functions.statistics import DEFAULT_SEED
from rotorwear.schemas import TELEMETRY, conform_to_schema, to_ddl, require_columns
from rotorwear.session import (
    broadcast_if_small,
    materialize,
    map_concurrently,
    create_local_relation,
)
from rotorwear.sources import files

DATASET_SUFFIX = "_tenAvg.parquet"
REQUIRED_COLUMNS = (
    "reading_ts",
    "wpp_id",
    "wtg_id",
    "tem_out",
    "wind_speed",
    "wind_speed_std",
    "rotor_spd",
    "gen_spd",
)

# Target number of rows sorted and written per task. Each row uses about 250 bytes of task memory.
ROWS_PER_TASK = 400_000
_MIN_TASKS = 8


def list_site_datasets(spark: SparkSession, root: str) -> dict[str, str]:
    """Map each site to the path of its dataset under ``root``."""
    if not files.exists(spark, root):
        raise FileNotFoundError(root)
    paths = files.glob_paths(spark, f"{root}/*{DATASET_SUFFIX}")
    return {
        unquote(files.base_name(path).removesuffix(DATASET_SUFFIX)): path
        for path in paths
    }


def scan_telemetry(
    spark: SparkSession,
    root: str,
    sites: Collection[str] | None = None,
    required: Sequence[str] = REQUIRED_COLUMNS,
    absent_rainfall: float | None = 0.0,
) -> DataFrame:
    """Union the per-site datasets, deriving ``site`` from the path and adding a ``has_rainfall`` flag.

    The ``required`` columns are validated per dataset, since a merged schema would fill a missing
    sensor column with nulls. Datasets with identical schemas share one scan. If ``sites`` is given,
    other sites' files are not read.
    """
    paths = [
        path
        for site, path in list_site_datasets(spark, root).items()
        if sites is None or site in sites
    ]
    schemas = map_concurrently(
        spark, lambda path: spark.read.parquet(path).schema, paths
    )
    paths_by_schema = {}
    for path, schema in zip(paths, schemas):
        paths_by_schema.setdefault(schema, []).append(path)
    if not paths_by_schema:
        return create_local_relation(
            spark, [], to_ddl({**TELEMETRY, "has_rainfall": "boolean"})
        )

    union_df = None
    for schema, dataset_paths in paths_by_schema.items():
        df = (
            spark.read.schema(schema)
            .parquet(*dataset_paths)
            .withColumn("site", _site_from_path())
        )
        df = require_columns(
            conform_to_schema(df, TELEMETRY, dataset_paths[0]),
            required,
            dataset_paths[0],
        )
        has_rainfall = "rainfall" in df.columns
        if not has_rainfall:
            df = df.withColumn("rainfall", lit(absent_rainfall).cast("double"))
        df = df.withColumn("has_rainfall", lit(has_rainfall))
        union_df = (
            df
            if union_df is None
            else union_df.unionByName(df, allowMissingColumns=True)
        )
    return union_df


def write_site_datasets(
    telemetry: DataFrame, root: str, rows_per_task: int = ROWS_PER_TASK
) -> None:
    """Write telemetry as one dataset per site under ``root``, which must not already exist.

    Uses two partitioned writes: one for sites that measure rainfall and one for the rest. Each write task sorts
    its rows by dataset, and compressed size is a poor estimate of the memory this needs. Rows are therefore
    repartitioned evenly by row count, so that each task gets at most about ``rows_per_task`` rows.
    """
    spark = telemetry.sparkSession
    if files.exists(spark, root):
        raise FileExistsError(root)
    site_offsets = materialize(_compute_site_offsets(telemetry))
    row_counts = dict(
        site_offsets.groupBy("_gauged").agg(F.sum("_n_readings")).collect()
    )
    site = coalesce(
        "site", raise_error(lit("A reading without a site belongs to no dataset"))
    )
    joined_df = _with_write_group(telemetry, rows_per_task).join(
        broadcast_if_small(site_offsets), "site", "left"
    )
    readings = joined_df.withColumn("dataset", _encode_dataset_name(site))
    has_gauge = col("_gauged").eqNullSafe(True)
    row_offset = col("_start") + pmod("_bundle", "_n_readings")
    for has_rainfall, df in (
        (True, readings.filter(has_gauge)),
        (False, readings.filter(~has_gauge).drop("rainfall")),
    ):
        n_rows = row_counts.get(has_rainfall, 1)
        n_tasks = max(_MIN_TASKS, math.ceil(n_rows / rows_per_task))
        repartitioned_df = df.withColumn(
            "_task", (row_offset * n_tasks / n_rows).cast("int")
        ).repartitionById(n_tasks, "_task")
        output_df = repartitioned_df.drop(*site_offsets.columns, "_bundle", "_task")
        output_df.write.mode("append").partitionBy("dataset").parquet(root)
    for folder in files.glob_paths(spark, f"{root}/dataset=*"):
        files.rename(
            spark,
            folder,
            f"{root}/{unquote(files.base_name(folder).removeprefix('dataset='))}",
        )


def _compute_site_offsets(telemetry: DataFrame) -> DataFrame:
    """Assign each site a contiguous range of ``_n_readings`` row offsets within its write, starting at ``_start``.

    Tasks get equal-sized offset ranges, so a large site spans many tasks and a small one produces one or two files.
    """
    sites = telemetry.groupBy("site").agg(
        count("*").alias("_n_readings"), (count("rainfall") > 0).alias("_gauged")
    )
    running_total = F.sum("_n_readings").over(
        Window.partitionBy("_gauged").orderBy("site")
    )
    return sites.withColumn("_start", running_total - col("_n_readings"))


def _with_write_group(readings: DataFrame, rows_per_task: int) -> DataFrame:
    """Add ``_bundle``, a hash key shared by readings that are written together.

    Readings are grouped by turbine and day, because co-locating them helps compression and aggregation. A stuck
    clock or null keys can skew one group enough to overload a task. Such groups are detected from a small sample
    and hashed by row content instead, so only duplicates stay together.
    """
    key_exprs = {
        "site": col("site"),
        "wtg_id": col("wtg_id"),
        "reading_ts": to_day("reading_ts"),
    }
    df = readings.withColumn(
        "_day",
        xxhash64(
            *[expr for name, expr in key_exprs.items() if name in readings.columns]
        ),
    )
    sample_df = df.select("_day").sample(min(1.0, 200 / rows_per_task), DEFAULT_SEED)
    hot_keys = materialize(
        sample_df.groupBy("_day")
        .agg((count("*") >= 10).alias("_crowded"))
        .filter("_crowded")
    )
    row_hash = xxhash64(*[name for name in TELEMETRY if name in readings.columns])
    group_key = when(col("_crowded"), row_hash).otherwise(col("_day"))
    return (
        df.join(broadcast_if_small(hot_keys), "_day", "left")
        .withColumn("_bundle", group_key)
        .drop(*hot_keys.columns)
    )


def _encode_dataset_name(site: Column) -> Column:
    """Build the dataset name, percent-encoding characters that would make it a glob, hidden file or invalid path."""
    name = url_encode(site)
    for char, encoded in {"+": "%20", "*": "%2A", "_": "%5F", ".": "%2E"}.items():
        name = replace(name, lit(char), lit(encoded))
    return concat(name, lit(DATASET_SUFFIX))


def _site_from_path() -> Column:
    """Extract the site from the file URI, in which the dataset name is percent-encoded twice."""

    def percent_decode(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    name = substring_index(
        substring_index("_metadata.file_path", DATASET_SUFFIX, 1), "/", -1
    )
    return when(name.contains("%"), percent_decode(percent_decode(name))).otherwise(
        name
    )
