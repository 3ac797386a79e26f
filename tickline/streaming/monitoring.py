"""Hourly monitoring figures kept current from the ingest log as it grows.

Every micro-batch adds the figures of its new rows as one part; readers merge the
parts, so no batch rewrites stored figures.  A log row counts once however far
apart its copies arrive: the keys of counted rows are kept, and a batch looks up
only those within its own range of request ids.  Parts and keys are stored under the
number of their batch, which makes a batch that runs again replace its own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickline.operators.hourly import FIGURES, hourly_figures, merge_figures
from tickline.plans.bronze import KEY, request_range
from tickline.plans.lakehouse import Lakehouse
from tickline.session import checkpoint_root

PARTS, COUNTED = "monitoring_parts", "monitoring_counted"
_KINDS = {"hour": T.TimestampType(), "symbol": T.StringType(), "data_type": T.StringType(), "last_success_at": T.TimestampType(),
          "last_loaded_at": T.TimestampType(), "latency_seconds": T.DoubleType()}
PARTS_SCHEMA = T.StructType([T.StructField(c, _KINDS.get(c, T.LongType())) for c in [*FIGURES, "batch_id"]])
COUNTED_SCHEMA = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("position", T.IntegerType()),
                               T.StructField("batch_id", T.LongType())])


def add_figures(lake: Lakehouse, rows: DataFrame, batch_id: int) -> None:
    """Count the log rows of one micro-batch that no earlier batch has counted."""
    this = F.lit(batch_id).cast("bigint")
    low, high = request_range(rows)
    counted = lake.read(COUNTED, COUNTED_SCHEMA).where((F.col("batch_id") < batch_id) & F.col("request_id").between(low, high))
    new = rows.dropDuplicates(KEY).join(counted, KEY, "left_anti").checkpoint()
    lake.overwrite_partitions(hourly_figures(new).withColumn("batch_id", this), PARTS, "batch_id")
    lake.overwrite_partitions(new.select(*KEY).withColumn("batch_id", this), COUNTED, "batch_id")


def stream_monitoring(lake: Lakehouse, log_stream: DataFrame, checkpoint_location: str, available_now: bool = False,
                      processing_time: str = "1 minute") -> StreamingQuery:
    """Keep the figures of ``log_stream`` current."""
    checkpoint_root(lake.spark)
    writer = log_stream.writeStream.foreachBatch(lambda batch, batch_id: add_figures(lake, batch, batch_id)).option(
        "checkpointLocation", checkpoint_location)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def read_figures(lake: Lakehouse) -> DataFrame:
    """One row for each hour, symbol and feed with at least one log row."""
    return merge_figures(lake.read(PARTS, PARTS_SCHEMA))
