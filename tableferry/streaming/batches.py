"""Run a stream as a series of idempotent micro-batches.

None of these streams uses a watermark, which would let Spark drop late rows. A migration has to
wait for late-arriving changes instead.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tableferry.storage.folders import Folder


def start_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame], object],
    checkpoint_dir: Folder,
    interval: str | None,
) -> StreamingQuery:
    """Start or resume a query from ``checkpoint_dir``; ``handler`` gets each batch at least once.

    The query triggers every ``interval``, such as ``"1 minute"``. Without an interval, it processes
    all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(
            lambda batch_df, _batch_id: handler(batch_df)
        )
        .option("checkpointLocation", checkpoint_dir.path)
        .trigger(**trigger)
        .start()
    )
