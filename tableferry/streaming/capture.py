"""Streaming change data capture (CDC) from row events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tableferry.operators.changes import capture, unusable_events
from tableferry.storage.folders import Folder
from tableferry.streaming.batches import start_foreach_batch
from tableferry.workflows.change_log import ChangeLog
from tableferry.workflows.replication import capture_events


def start_capture_stream(
    events_df: DataFrame,
    key: Sequence[str],
    change_log: ChangeLog,
    dead_letter_log: ChangeLog,
    checkpoint_dir: Folder,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream row events into the change log exactly once, even if they are redelivered."""
    change_log.table.create(capture(events_df, key).schema)
    dead_letter_log.table.create(unusable_events(events_df, key).schema)
    return start_foreach_batch(
        events_df,
        lambda batch_df: capture_events(batch_df, key, change_log, dead_letter_log),
        checkpoint_dir,
        interval,
    )
