"""Base class for streaming jobs that read an inbox, upsert into a table, and restart safely."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rotorwear.schemas import Columns
from rotorwear.sources.keyed_table import KeyedTable, Partitioning
from rotorwear.streaming.inbox import read_inbox

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STREAM_START_LOCK = Lock()


class StreamingJob(ABC):
    """Streams files from an inbox directory into a keyed table.

    The table and the checkpoint are both stored under ``output_dir``, which must be on shared
    storage. The batch id is used as the table version, so replaying a batch after a restart is
    idempotent. The job fails if a file is missing a column it uses; see :func:`read_inbox`.
    """

    input_columns: Columns
    output_columns: Columns
    keys: Sequence[str]
    partitioning: Partitioning | None = None

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir
        self.table = self.table_in(spark, output_dir)

    @classmethod
    def table_in(cls, spark: SparkSession, output_dir: str) -> KeyedTable:
        """Return the job's output table, which other jobs may read while the stream runs."""
        return KeyedTable(
            spark, f"{output_dir}/table", cls.output_columns, cls.keys, cls.partitioning
        )

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream into the updates passed to :meth:`store`."""

    def store(self, batch_df: DataFrame, version: int) -> None:
        """Write one micro-batch of :meth:`changes`. The upsert into ``self.table`` must be the last write."""
        self.table.upsert(version, batch_df)

    def start(
        self,
        inbox: str,
        files_per_batch: int | None = None,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the stream.

        ``every`` is the trigger interval, such as "1 minute". If omitted, the stream stops after processing
        the files currently in ``inbox``. ``state_partitions`` defaults to the session's number of shuffle
        partitions and cannot be changed after the first start.
        """
        writer = (
            self.changes(
                read_inbox(
                    self.spark,
                    inbox,
                    self.input_columns,
                    files_per_batch=files_per_batch,
                )
            )
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.output_dir}/checkpoint")
            .foreachBatch(self._store_once)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        # State grows with the fleet, so keep it off the heap with RocksDB unless the session overrides this.
        settings = {
            name: self.spark.conf.get(name, None) or value
            for name, value in _ROCKSDB_STATE_STORE_CONF.items()
        }
        if state_partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        with _STREAM_START_LOCK, _override_session_conf(self.spark, settings):
            return writer.start()

    def catch_up(
        self,
        inbox: str,
        files_per_batch: int | None = None,
        state_partitions: int | None = None,
    ) -> DataFrame:
        """Process the files that have arrived since the last run, and return the current table."""
        self.start(
            inbox, files_per_batch, state_partitions=state_partitions
        ).awaitTermination()
        return self.table.read()

    def _store_once(self, batch_df: DataFrame, version: int) -> None:
        if self.table.has_version(version):
            # The batch is already committed, but it must still run for Spark to rebuild its state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.store(batch_df, version)


@contextmanager
def _override_session_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A streaming query copies them when it starts."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
