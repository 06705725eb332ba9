"""Shared helpers for starting and awaiting streaming queries."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from folioflow.sources.workspace import materialization_scope


def start(
    writer: DataStreamWriter, checkpoint_dir: str, poll_interval: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints to `checkpoint_dir`."""
    trigger = (
        {"processingTime": poll_interval} if poll_interval else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while running := [query for query in queries if not query.awaitTermination(1)]:
            queries = running
    finally:
        for query in queries:
            query.stop()


def start_foreach_batch_with_id(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    poll_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls `write_batch` with each micro-batch and its batch ID.

    A batch is committed only after `write_batch` returns and is replayed after a crash, so
    `write_batch` must be idempotent.
    """
    writer = stream.writeStream.foreachBatch(materialization_scope()(write_batch))
    return start(writer, checkpoint_dir, poll_interval)


def start_foreach_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame], None],
    checkpoint_dir: str,
    poll_interval: str | None,
) -> StreamingQuery:
    """Like `start_foreach_batch_with_id`, but call `write_batch` without the batch ID."""
    return start_foreach_batch_with_id(
        stream, lambda batch, _: write_batch(batch), checkpoint_dir, poll_interval
    )
