"""Hadoop FileSystem helpers for operations that the DataFrame API does not expose."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def is_empty_folder(spark: SparkSession, path: str) -> bool:
    """Return whether a path is an empty directory, ignoring marker and hidden files."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return all(
        status.getPath().getName().startswith(("_", "."))
        for status in fs.listStatus(hadoop_path)
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not (fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)):
        raise OSError(f"Could not rename {source} to {target}")


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read the first line of an uncompressed UTF-8 file without starting a Spark job."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    java_io = spark._jvm.java.io
    reader = java_io.BufferedReader(
        java_io.InputStreamReader(fs.open(hadoop_path), "UTF-8")
    )
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


def overwriting(df: DataFrame) -> DataFrameWriter:
    """Return an overwrite-mode writer that creates the ``_SUCCESS`` marker checked by :func:`is_write_complete`."""
    return df.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def list_complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """List the directories that match a glob pattern and contain a ``_SUCCESS`` marker."""
    return [
        marker.removesuffix(f"/{SUCCESS_MARKER}")
        for marker in glob_paths(spark, f"{pattern}/{SUCCESS_MARKER}")
    ]


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rsplit("/", 1)[-1]
