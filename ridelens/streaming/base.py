"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ridelens.runtime import cached, make_unique_path
from ridelens.sources.sinks import KeyedTable


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in one output directory.

    A job restarted on the same directory resumes from its checkpoint. Spark then replays the uncommitted
    micro-batch, so ``absorb`` must be idempotent.
    """

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.output_dir = output_dir or make_unique_path(spark, "stream")

    @abstractmethod
    def source(self, max_files: int | None) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``absorb``."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the job's tables."""

    def start(
        self, trigger_interval: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Start the streaming query, reading at most ``max_files`` files per micro-batch.

        With a ``trigger_interval``, such as ``"10 minutes"``, the query runs until it is stopped. Otherwise it
        terminates after processing the files that are currently available.
        """
        trigger = (
            {"availableNow": True}
            if trigger_interval is None
            else {"processingTime": trigger_interval}
        )
        writer = (
            self.source(max_files)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.absorb)
        )
        return (
            writer.option("checkpointLocation", f"{self.output_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, max_files: int | None = None) -> DataFrame:
        """Process all available input and return the result."""
        query = self.start(max_files=max_files)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()


class DeduplicatedAggregationJob(StreamJob):
    """Maintains running aggregates in ``totals``, deduplicating rows within and across micro-batches.

    ``seen`` stores the key and date of every row that has already been aggregated.
    """

    seen: KeyedTable
    totals: KeyedTable

    @abstractmethod
    def contributions(self, new_rows: DataFrame) -> DataFrame:
        """Aggregate new rows into the schema of ``totals``, with one row per key."""

    @abstractmethod
    def combined(self) -> Sequence[Column]:
        """Return the aggregate expressions that merge two rows of ``totals`` with the same key."""

    def relevant(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows of a micro-batch to aggregate and track for deduplication."""
        return batch_df

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # The totals are written first and record their batch id. A replay either finds that nothing was written,
        # or skips the totals and finishes upserting the seen keys.
        with cached(
            self.seen.unseen(self.relevant(batch_df), drawn_from=batch_df)
        ) as new_rows:
            if self.totals.last_batch_id() != batch_id:
                self._add(self.contributions(new_rows), batch_id)
            self.seen.upsert(new_rows.select(*self.seen.key, self.seen.part), batch_id)

    def _add(self, batch_totals: DataFrame, batch_id: int) -> None:
        if not self.totals.exists():
            self.totals.replace(batch_totals, batch_id)
            return
        with cached(batch_totals):
            partial_totals = self.totals.read_keys(batch_totals).unionByName(
                batch_totals
            )
            self.totals.upsert(
                partial_totals.groupBy(*self.totals.key).agg(*self.combined()), batch_id
            )
