"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

Queries = Sequence[StreamingQuery]


def _start_query(
    writer: DataStreamWriter, checkpoint_path: str, trigger_interval: str | None
) -> StreamingQuery:
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def create_trigger_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one micro-batch per trigger, for jobs that poll for their own input."""
    return spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()


def start_foreach_batch(
    rows: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `handler(batch, batch_id)` for each micro-batch. A failed batch is retried with the same data and ID."""
    return _start_query(
        rows.writeStream.outputMode(output_mode).foreachBatch(handler),
        checkpoint_path,
        trigger_interval,
    )


def start_parquet_sink(
    rows: DataFrame,
    output_path: str,
    checkpoint_path: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Append rows to a Parquet directory using Spark's file sink, with exactly-once semantics."""
    return _start_query(
        rows.writeStream.format("parquet").option("path", output_path),
        checkpoint_path,
        trigger_interval,
    )


def wait_for(queries: Queries) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a batch and unpersist it on exit.

    Lineage is preserved, so lost partitions can be recomputed.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
