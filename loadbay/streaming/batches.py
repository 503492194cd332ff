"""Run a handler on each micro-batch, with a batch name that is stable across replays."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loadbay.session import default_settings

# State grows with key cardinality, so store it off-heap and checkpoint only each batch's changes.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class Schedule:
    """The checkpoint location and trigger interval of a streaming job.

    Without an ``interval``, such as ``"1 minute"``, the job processes all available input and
    stops. Restarting it with the same ``checkpoint`` folder resumes from where it left off.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        handler: BatchHandler,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``handler(batch_df, batch_name)`` at least once per micro-batch.

        The batch name includes the query ID, so batches from a job with a fresh checkpoint do not
        collide with those written by an earlier job.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, f"stream-{query_id}-{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(process_batch).outputMode(
            output_mode
        )
        with default_settings(stream_df.sparkSession, _ROCKSDB_STATE_SETTINGS):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.checkpoint}/{name}"
            )


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
