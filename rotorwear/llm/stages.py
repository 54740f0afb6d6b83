"""Helpers for materializing intermediate tables in shared storage and handling skewed joins."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from rotorwear.session import new_run_folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Small row groups keep tables with large rows splittable across tasks and limit memory use on read.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


def store(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` as a new table in shared storage so that it survives executor loss."""
    return _write_and_reread(df, new_run_folder(df.sparkSession, name))


class Scratch:
    """Context manager that creates a directory for temporary tables and deletes it on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = new_run_folder(spark, "scratch")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        self._file_system = self._location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._tables = 0

    def __enter__(self) -> "Scratch":
        self._file_system.mkdirs(self._location)
        return self

    def __exit__(self, *_) -> None:
        self._file_system.delete(self._location, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` like :func:`store`. The result is valid only inside the ``with`` block."""
        self._tables += 1
        return _write_and_reread(df, f"{self._folder}/{self._tables}")


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys`` so that a join back to ``df`` can use skew join optimization.

    Spark cannot split a skewed join key while one side reuses the partitioning from its aggregation. Recomputing
    the key columns forces a new shuffle, which lets adaptive query execution (AQE) split the skewed partitions.
    """
    aggregated = df.groupBy(*keys).agg(count("*").alias("_rows"), *aggregates)
    return aggregated.withColumns(
        {key: when(col("_rows") > 0, col(key)) for key in keys}
    ).drop("_rows")


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid broadcasting a table that grows with the corpus.

    Spark chooses broadcast joins based on file size, which can be a twentieth of the in-memory size.
    """
    return df.hint("merge")


def _write_and_reread(df: DataFrame, path: str) -> DataFrame:
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a write finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
