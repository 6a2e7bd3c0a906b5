"""Base class and helpers for streaming jobs that apply each micro-batch to their tables exactly once."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from gatetally.sources.feeds import ORDERS, PAYMENTS
from gatetally.storage.scratch import scratch_scope
from gatetally.storage.store import Commit, Store


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under one directory and resumes from it on restart.

    Exports arrive out of order and hours or days late, and no row may be dropped, so no job sets a watermark.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.store = Store(spark, folder)

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`apply`."""

    @abstractmethod
    def apply(self, commit: Commit, batch_df: DataFrame) -> None:
        """Write the changes for one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last committed micro-batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. "1 minute"). If unset, process the backlog and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store.root}/_checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._apply_once)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the :meth:`result`."""
        self.start(*streams).awaitTermination()
        return self.result()

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        label = f"micro-batch-{batch_id}"
        if label in self.store.applied:
            # The job stopped between the commit and the checkpoint. Still run the batch to advance Spark's state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(batch_df.sparkSession), self.store.commit(label) as commit:
            self.apply(commit, batch_df)


def union_feeds(orders_df: DataFrame, payments_df: DataFrame) -> DataFrame:
    """Union both feeds into one stream so they share a checkpoint and are processed in the same micro-batches."""
    tagged_dfs = orders_df.withColumn("feed", lit(ORDERS)), payments_df.withColumn(
        "feed", lit(PAYMENTS)
    )
    return tagged_dfs[0].unionByName(tagged_dfs[1], allowMissingColumns=True)


def split_feeds(batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a combined micro-batch into orders and payments."""
    return batch_df.filter(col("feed") == ORDERS), batch_df.filter(
        col("feed") == PAYMENTS
    )
