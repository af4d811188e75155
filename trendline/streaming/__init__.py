"""Structured Streaming jobs over a search log that lands as files.

All jobs keep their progress in a checkpoint folder and write through
``foreachBatch`` into a ``BatchLog``: every micro-batch replaces only its own
``batch_id`` partition, so a batch replayed after a failure rewrites the same
rows instead of adding them twice.
"""

from trendline.streaming.batch_log import BatchLog
from trendline.streaming.jobs import (
    log_stream,
    start_dedupe_stream,
    start_interest_counts_stream,
    start_related_counts_stream,
)

__all__ = ["BatchLog", "log_stream", "start_dedupe_stream", "start_interest_counts_stream",
           "start_related_counts_stream"]
