"""Streaming bar table and daily summary.

Bars can be revised by later polls and documents can arrive days late, so a
watermark (which would drop late rows a full rebuild keeps) is not used, and
streaming ``dropDuplicates`` (which keeps the first copy, not the newest) does
not apply.  Instead every micro-batch adds its bars to the bar table
and recomputes the summary of the trade dates it touched, exactly like the
batch upsert.  Progress is kept in the query checkpoint; a replayed batch
leaves the same bars and summary.  Every ``compact_every`` batches, by default once a
day, trade dates with many small files are rewritten without superseded versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickline.plans.lakehouse import Lakehouse
from tickline.plans.models import compact_bars, merge_bars, upsert

BATCHES_A_DAY = 288  # one batch every five minutes


def _run(lake: Lakehouse, stream: DataFrame, merge, checkpoint_location: str, available_now: bool,
         processing_time: str | None, compact_every: int) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        merge(lake, batch)
        if (batch_id + 1) % compact_every == 0:
            compact_bars(lake)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_location)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def stream_bars(lake: Lakehouse, raw_stream: DataFrame, checkpoint_location: str,
                available_now: bool = False, processing_time: str | None = "5 minutes",
                compact_every: int = BATCHES_A_DAY) -> StreamingQuery:
    """Keep the bar table (newest version of every bar) current from a stream
    of stored intraday documents."""
    return _run(lake, raw_stream, merge_bars, checkpoint_location, available_now, processing_time, compact_every)


def stream_daily_summary(lake: Lakehouse, raw_stream: DataFrame, checkpoint_location: str,
                         available_now: bool = False, processing_time: str | None = "5 minutes",
                         compact_every: int = BATCHES_A_DAY) -> StreamingQuery:
    """Keep the bar table and the daily summary current from a stream of stored
    intraday documents; only touched trade dates are rewritten."""
    return _run(lake, raw_stream, upsert, checkpoint_location, available_now, processing_time, compact_every)
