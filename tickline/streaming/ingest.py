"""Continuous ingest from landed call attempts.

Attempts of one requested symbol may be split across micro-batches.  Spark's keyed
state holds, for every symbol that is still open, the best attempt so far and which
ones have arrived; once no further attempt can change the outcome the state is
dropped.  A batch therefore reads its own attempts and no stored ones.

An outcome is final when it is data and every earlier attempt has arrived, or when
all allowed attempts have arrived and failed.  Final outcomes reach bronze and
``ingest_log``, once per symbol; those still open are only recorded in
``stream_outcomes``.  A copy of an attempt that arrives after the end opens a state
again, whose outcome never outranks the final one.

Outcomes whose request has not been posted yet wait in ``stream_unposted``."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tickline import schemas
from tickline.operators.requests import validate_requests
from tickline.operators.responses import MAX_ATTEMPTS, reduce_attempts
from tickline.plans.bronze import KEY, append_bronze
from tickline.plans.ingest import OUTCOME_COLUMNS, append_log, outcome_rows
from tickline.plans.lakehouse import Lakehouse, empty_frame
from tickline.session import checkpoint_root

OUTCOMES = "stream_outcomes"
OUTCOME_SCHEMA = T.StructType(schemas.INGEST_LOG.fields + [T.StructField("final", T.BooleanType()), T.StructField("batch_id", T.LongType())])
UNPOSTED = "stream_unposted"
_BEST = [T.StructField("final_attempt", T.IntegerType()), T.StructField("outcome", T.StringType()),
         T.StructField("requested_us", T.LongType()), T.StructField("payload", T.StringType()), T.StructField("error", T.StringType())]
STATE = T.StructType([*_BEST, T.StructField("arrived", T.LongType())])  # one bit for each attempt
RESOLVED = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("position", T.IntegerType()), *_BEST,
                         T.StructField("final", T.BooleanType())])
UNPOSTED_SCHEMA = T.StructType([*RESOLVED.fields, T.StructField("batch_id", T.LongType())])
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def valid_symbols(requests: DataFrame) -> DataFrame:
    return validate_requests(requests).where(F.col("reject_reason").isNull()).select(
        "request_id", "position", "run_id", "symbol", "data_type", "interval"
    )


class OpenSymbols(StatefulProcessor):
    """Resolves the attempts of one requested symbol as they arrive."""

    def __init__(self, max_attempts: int = MAX_ATTEMPTS):
        self.max_attempts = max_attempts

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("symbol", STATE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        known = self.state.get() if self.state.exists() else None
        best, arrived = (tuple(known[:-1]), known[-1]) if known else (None, 0)
        for frame in rows:
            for row in frame[[f.name for f in _BEST]].itertuples(index=False, name=None):
                first, payload, error = (None if pd.isna(v) else v for v in row[2:])
                row = (int(row[0]), row[1], None if first is None else int(first), payload, error)
                arrived |= 1 << row[0]
                first = min((r[2] for r in (best, row) if r and r[2] is not None), default=None)
                best = row if best is None or self._rank(row) < self._rank(best) else best
                best = (*best[:2], first, *best[3:])
        attempt, data = best[0], best[1] == "data"
        needed = attempt if data else self.max_attempts
        final = arrived & (2 << needed) - 2 == (2 << needed) - 2
        if final:
            self.state.clear()
        else:
            self.state.update((*best, arrived))
        yield pd.DataFrame([(*key, *best, final)], columns=RESOLVED.names)

    @staticmethod
    def _rank(row: tuple) -> tuple:
        """Data before failures; the first data attempt, the last failed one."""
        return (0, row[0]) if row[1] == "data" else (1, -row[0])


def load_outcomes(lake: Lakehouse, valid: DataFrame, resolved: DataFrame, batch_id: int, load_time: datetime | str) -> None:
    """Store what one micro-batch resolved; the same batch again changes nothing."""
    this = F.lit(batch_id).cast("bigint")
    waiting = lake.read(UNPOSTED, UNPOSTED_SCHEMA).where(F.col("batch_id") == batch_id - 1).drop("batch_id")
    newest = Window.partitionBy(*KEY).orderBy(F.desc("final"), F.desc("_new"))
    known = resolved.withColumn("_new", F.lit(1)).unionByName(waiting.withColumn("_new", F.lit(0))).withColumn(
        "_n", F.row_number().over(newest)).where("_n = 1").drop("_n", "_new").checkpoint()
    lake.overwrite_partitions(known.join(valid, KEY, "left_anti").withColumn("batch_id", this), UNPOSTED, "batch_id")
    requested = valid.join(known.select(*KEY), KEY, "left_semi").checkpoint()
    final = known.where("final")
    delivered = requested.join(final.where("outcome = 'data'").select(*KEY, "payload"), KEY).checkpoint()
    calls = known.withColumn("requested_at", F.timestamp_micros("requested_us"))
    outcomes = outcome_rows(requested, calls, append_bronze(lake, delivered, load_time), load_time).join(
        known.select(*KEY, "final"), KEY).checkpoint()
    append_log(lake, outcomes.where("final").drop("final"), load_time)
    lake.overwrite_partitions(outcomes.withColumn("batch_id", this), OUTCOMES, "batch_id")


def stream_ingest(lake: Lakehouse, requests: Callable[[], DataFrame], response_stream: DataFrame, load_time: datetime | str,
                  checkpoint_location: str, available_now: bool = False,
                  processing_time: str | None = "5 minutes") -> StreamingQuery:
    """Start the continuous ingest of ``response_stream``.  ``requests`` reads the
    posted requests; it is called for every batch, so later requests count too."""
    spark = lake.spark
    checkpoint_root(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_outcomes(lake, valid_symbols(requests()).checkpoint(), batch.checkpoint(), batch_id, load_time)

    attempts = reduce_attempts(response_stream).withColumn("requested_us", F.unix_micros("requested_at"))
    resolved = attempts.groupBy(*KEY).transformWithStateInPandas(OpenSymbols(), RESOLVED, "Update", "None")
    writer = resolved.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKS_DB)  # keyed state of this kind needs it; a query keeps the setting it starts with
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def current_log(lake: Lakehouse, requests: DataFrame, load_time: datetime | str) -> DataFrame:
    """The final or else newest recorded outcome of every valid requested symbol;
    symbols with no landed attempt are reported unsuccessful."""
    recorded = lake.read(OUTCOMES, OUTCOME_SCHEMA)
    order = Window.partitionBy(*KEY).orderBy(F.desc("final"), F.desc("batch_id"))
    newest = recorded.withColumn("_n", F.row_number().over(order)).where("_n = 1").select(*OUTCOME_COLUMNS)
    valid = valid_symbols(requests)
    missing = outcome_rows(
        valid.join(newest.select(*KEY), KEY, "left_anti"),
        empty_frame(lake.spark,
                    "request_id bigint, position int, outcome string, requested_at timestamp, error string"),
        empty_frame(lake.spark, "request_id bigint, position int"),
        load_time,
    )
    return newest.join(valid.select(*KEY), KEY, "left_semi").unionByName(missing.select(*OUTCOME_COLUMNS))
