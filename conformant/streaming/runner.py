"""Starting a feed stream with a per-batch handler."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_batches(
    stream: DataFrame, handler, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` for every micro-batch of ``stream``.

    ``available_now`` processes everything that has landed and stops (for
    scheduled runs); otherwise the query keeps running on ``processing_time``.
    Progress is recorded in ``checkpoint``, so a restarted query resumes
    after the last committed batch. ``handler.landed`` is set to the stream's
    columns, by which it can read its tables before anything has landed.
    """
    handler.landed = stream.schema
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
