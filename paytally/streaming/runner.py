"""Runs a stream through a micro-batch handler, with checkpointing."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paytally.storage.shared import cached
from paytally.storage.tables import BatchStream

Stream = DataFrame | BatchStream

# Takes a micro-batch DataFrame and a batch name that is stable across replays.
BatchHandler = Callable[[DataFrame, str], None]

# Keep state off-heap in RocksDB. With changelog checkpointing, a batch uploads only its changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _use_state_store_conf(spark: SparkSession) -> Iterator[None]:
    # Applies to queries started in this block. Existing session settings take precedence.
    unset_keys = [key for key in _STATE_STORE_CONF if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_CONF[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class StreamRunner:
    """Runs a streaming job with a given checkpoint location and trigger.

    An error in the handler stops the stream. On restart Spark replays that batch under the same
    name, and tables skip batches that are already committed, so every row is written exactly once.

    Attributes:
        checkpoint: a directory on shared storage for progress and state, unique to this job.
        interval: the trigger interval, such as '1 minute'. If omitted, the job processes all
            available data and returns.
    """

    checkpoint: str
    interval: str | None = None

    def run(self, stream: Stream, handler: BatchHandler) -> None:
        """Run a stream in append mode and wait for it to terminate."""
        if isinstance(stream, BatchStream):
            self._run(stream.receipts, handler, "append", stream.rows_of)
        else:
            self._run(stream, handler, "append")

    def run_updates(self, aggregate: DataFrame, handler: BatchHandler) -> None:
        """Run an aggregation in update mode until it terminates. Batches contain changed groups."""
        self._run(aggregate, handler, "update")

    def _run(
        self,
        stream: DataFrame,
        handler: BatchHandler,
        output_mode: str,
        read_batch: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        spark_context = stream.sparkSession.sparkContext

        def process_batch(source_df: DataFrame, batch_id: int) -> None:
            # The query ID and batch IDs are both stable for the lifetime of the checkpoint.
            query_id = spark_context.getLocalProperty("sql.streaming.queryId")
            with cached(read_batch(source_df), eager=False) as batch_df:
                # count() commits the state of every partition, even if the handler skips a write.
                if batch_df.count():
                    handler(batch_df, f"stream-{query_id}-{batch_id:09d}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(output_mode).option(
            "checkpointLocation", self.checkpoint
        )
        with _use_state_store_conf(stream.sparkSession):
            query = writer.trigger(**trigger).foreachBatch(process_batch).start()
        query.awaitTermination()
