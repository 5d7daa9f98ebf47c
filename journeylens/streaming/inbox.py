"""File-based streaming sources for raw feeds, with support for replaying historical data."""

import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journeylens.functions.time import to_micros
from journeylens.jobs.steps import run_concurrently
from journeylens.sources.feeds import FEEDS, LOADED_AT, Feed
from journeylens.sources.files import FileSystemClient
from journeylens.sources.frames import COMPRESSION, union_all

HEARTBEAT_COLUMN = "heartbeat_at"
END_OF_TIME = datetime(9000, 1, 1, tzinfo=UTC)
REPLAY_SPAN = timedelta(days=28)

_MIN_REPLAY_BATCHES = 3


@dataclass(frozen=True)
class Inbox:
    """A streaming source with one Parquet folder per feed. Columns missing from a file are read as null.

    ``max_batch_bytes`` limits the bytes read per feed in each micro-batch, oldest files first. This is safe for
    stateful jobs only if the files arrived in ingestion order.
    """

    spark: SparkSession
    path: str
    max_batch_bytes: int | None = None

    def folder(self, feed: Feed) -> str:
        """Return the feed's source folder, creating it if needed."""
        folder = f"{self.path}/{feed.name}"
        FileSystemClient(self.spark, folder).make_folder(folder)
        return folder

    def feeds(self) -> list[Feed]:
        """Return the feeds that have a source folder."""
        return [
            feed
            for feed in FEEDS
            if FileSystemClient(self.spark, self.path).exists(
                f"{self.path}/{feed.name}"
            )
        ]

    def watch(self, feed: Feed) -> DataFrame:
        """Read the feed's raw rows as a stream. ``heartbeat_at`` is null except on heartbeat rows."""
        reader = self.spark.readStream.schema(
            f"{feed.raw_schema}, {HEARTBEAT_COLUMN} timestamp"
        )
        rate_limit = (
            {"maxBytesPerTrigger": self.max_batch_bytes} if self.max_batch_bytes else {}
        )
        return reader.options(recursiveFileLookup=True, **rate_limit).parquet(
            self.folder(feed)
        )

    def land(self, feed: Feed, df: DataFrame) -> None:
        """Append ``df`` to the feed's source folder as new files."""
        df.write.mode("append").parquet(self.folder(feed))

    def heartbeat(self, feed: Feed, timestamp: datetime = END_OF_TIME) -> None:
        """Write a heartbeat marking ingestion as complete up to ``timestamp``. The default marks the end of the feed.

        Watermarks only advance when rows arrive, so an idle feed would block results that are waiting for
        late data. The member ID is empty rather than null so that the row passes the filters inferred from joins.
        """
        df = self.spark.range(1, numPartitions=1).select(
            F.lit("").alias("member_id"), F.lit(timestamp).alias(HEARTBEAT_COLUMN)
        )
        self.land(feed, df)

    def replay(
        self, history: Mapping[Feed, DataFrame], max_span: timedelta = REPLAY_SPAN
    ) -> Iterator[None]:
        """Replay history in ingestion order, yielding after each batch of at most ``max_span`` of ingestion time.

        A job that catches up after every batch only holds state for one span plus its watermark delay,
        regardless of the length of the history.
        """
        loaded_at = F.unix_micros(LOADED_AT)
        load_times_df = union_all(df.select(LOADED_AT) for df in history.values())
        min_micros, max_micros = load_times_df.agg(
            F.min(loaded_at), F.max(loaded_at)
        ).first()
        if min_micros is None:
            # Empty files still trigger a micro-batch, which creates the job's tables.
            for feed, df in history.items():
                self.land(feed, df)
            yield
            return

        batch_micros = min(
            to_micros(max_span), (max_micros - min_micros) // _MIN_REPLAY_BATCHES + 1
        )
        fs = FileSystemClient(self.spark, self.path)
        replay_id = uuid.uuid4().hex[:8]
        with fs.temporary_folder(self.path, "replay") as staging_dir:

            def stage_feed(feed: Feed) -> None:
                df = history[feed].withColumn(
                    "wave", F.floor((loaded_at - min_micros) / batch_micros)
                )
                df.write.parquet(
                    f"{staging_dir}/{feed.name}",
                    partitionBy="wave",
                    compression=COMPRESSION,
                )

            run_concurrently(self.spark, stage_feed, history)
            batch_ids = {
                int(entry.name.partition("=")[2])
                for entry in fs.matching(f"{staging_dir}/*/wave=*")
            }
            for batch_id in sorted(batch_ids):
                for feed in history:
                    for entry in fs.matching(
                        f"{staging_dir}/{feed.name}/wave={batch_id}"
                    ):
                        fs.rename(
                            entry.path,
                            f"{self.folder(feed)}/replay-{replay_id}-{batch_id}",
                        )
                yield
