"""Run streaming queries with their state and offsets checkpointed to shared storage."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from journeylens.session import temporary_settings
from journeylens.sources.files import FileSystemClient, temporary_folder
from journeylens.sources.frames import COMPRESSION
from journeylens.sources.keyed import KeyedTable

STATE_PARTITIONS_SETTING = "spark.journeylens.statePartitions"

_STATE_SETTINGS = {
    # Keep state on the executors' local disks instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the state row count would cost a lookup before every write and eviction.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per join partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # Merge sessions locally before the shuffle to reduce skew from high-volume accounts.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# On a mounted disk, Hadoop already writes checksums and the default checkpoint manager spawns processes to rename files.
_MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that resumes from its checkpoint in ``folder``. Call ``read`` to load its output."""

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    @classmethod
    def appending(cls, df: DataFrame, folder: str) -> "StreamJob":
        """Create a job that appends each row to a Parquet table exactly once."""
        spark = df.sparkSession
        table_path = f"{folder}/table"
        writer = df.writeStream.format("parquet").option("path", table_path)
        return cls(
            spark,
            folder,
            writer,
            lambda: spark.read.schema(df.schema.toDDL()).parquet(table_path),
        )

    @classmethod
    def for_each_batch(
        cls,
        df: DataFrame,
        folder: str,
        batch_fn: Callable[[DataFrame], object],
        read_fn: Callable[[], DataFrame],
    ) -> "StreamJob":
        """Create a job that passes each micro-batch of new or updated rows to ``batch_fn``, which must be idempotent.

        The batch is materialized first, so ``batch_fn`` can read it repeatedly without rerunning stateful operators.
        """

        def materialize_and_process(batch_df: DataFrame, _: int) -> None:
            with temporary_folder(df.sparkSession, "batch") as scratch_dir:
                batch_df.write.parquet(f"{scratch_dir}/rows", compression=COMPRESSION)
                batch_fn(
                    df.sparkSession.read.schema(batch_df.schema.toDDL()).parquet(
                        f"{scratch_dir}/rows"
                    )
                )

        return cls(
            df.sparkSession,
            folder,
            df.writeStream.outputMode("update").foreachBatch(materialize_and_process),
            read_fn,
        )

    @classmethod
    def upserting(cls, df: DataFrame, folder: str, target: KeyedTable) -> "StreamJob":
        """Create a job that upserts each micro-batch into ``target``."""

        def upsert_batch(batch_df: DataFrame) -> None:
            with temporary_folder(df.sparkSession, "upsert") as scratch_dir:
                target.upsert(batch_df, scratch_dir)

        return cls.for_each_batch(df, folder, upsert_batch, target.table.read)

    def start(self, flush: bool = True, **trigger) -> StreamingQuery:
        """Start the query with the given trigger, for example ``processingTime="1 minute"``.

        With ``flush``, a no-data micro-batch emits finalized results as soon as the watermark advances;
        otherwise they wait for new input. The first start fixes the number of state partitions, which
        adaptive execution cannot change: one per core, or ``spark.journeylens.statePartitions``.
        """
        checkpoint_dir = FileSystemClient(self.spark, self.folder).qualified(
            f"{self.folder}/checkpoint"
        )
        default_parallelism = str(self.spark.sparkContext.defaultParallelism)
        settings = {
            **_STATE_SETTINGS,
            **(_MOUNTED_DISK_SETTINGS if checkpoint_dir.startswith("file:") else {}),
            "spark.sql.shuffle.partitions": self.spark.conf.get(
                STATE_PARTITIONS_SETTING, default_parallelism
            ),
            "spark.sql.streaming.noDataMicroBatches.enabled": str(flush),
            # A changelog is faster to write than a snapshot, but must be replayed on every restart.
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": str(
                "availableNow" not in trigger
            ),
        }
        with temporary_settings(self.spark, settings):
            return self.writer.trigger(**trigger).start(
                checkpointLocation=checkpoint_dir
            )

    def catch_up(self, flush: bool = True) -> StreamingQuery:
        """Process all available data, then stop and return the terminated query."""
        query = self.start(flush, availableNow=True)
        query.awaitTermination()
        return query
