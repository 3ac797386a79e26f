"""Waiting times under the call quota that all feeds share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.operators.running import number_rows, over_earlier
from tickline.session import configure

CALL_KEY = ["run_id", "data_type", "interval", "symbol", "attempt"]
DEFAULT_CALLS = 5
DEFAULT_PERIOD_SECONDS = 60


def quota_waits(attempts: DataFrame, calls: int = DEFAULT_CALLS,
                period_seconds: int = DEFAULT_PERIOD_SECONDS) -> DataFrame:
    """When each archived call would be granted if ``calls`` calls were allowed at
    once and the allowance refilled evenly over ``period_seconds``.

    With ``gap`` seconds for one call to refill, call n of the history uses up the
    allowance until ``n * gap + max(requested_k - (k - 1) * gap)`` over the calls k up
    to n.  The next call is granted ``calls - 1`` gaps before that, or when it is
    requested.  So the queue needs no step-by-step replay: only running counts and
    maxima, which are taken minute by minute.  Stored copies of a call count once."""
    configure(attempts.sparkSession)
    gap = period_seconds * 1_000_000 // calls
    order = ["requested_at", *CALL_KEY]
    rows = attempts.select(*CALL_KEY, "requested_at").distinct().withColumn(
        "_minute", F.floor(F.unix_micros("requested_at") / 60_000_000))
    rows = number_rows(rows, [], "_minute", order, "_n")
    start = F.unix_micros("requested_at") - (F.col("_n") - 1) * gap
    rows = over_earlier(rows, [], "_minute", order, start, F.max, F.greatest, "_start")
    free = F.col("_start") + (F.col("_n") - 1) * gap - (calls - 1) * gap
    granted = F.greatest(F.unix_micros("requested_at"), free)
    return rows.select(
        *CALL_KEY, "requested_at", F.timestamp_micros(granted).alias("granted_at"),
        ((granted - F.unix_micros("requested_at")) / 1_000_000.0).alias("wait_seconds"))


# Reference SQL (DuckDB): the queue, call by call.
QUOTA_WAITS_SQL = """
WITH RECURSIVE c AS (
    SELECT DISTINCT run_id, data_type, "interval", symbol, attempt, requested_at FROM tick_responses
),
calls AS (
    SELECT *, row_number() OVER (ORDER BY requested_at, run_id, data_type, "interval", symbol, attempt) AS n,
           epoch_us(requested_at) AS t
    FROM c
),
-- allowance in millionths of 1/12 call: one call is 12000000, five calls are full
queue AS (
    SELECT n, t AS granted, 60000000 - 12000000 AS left_over FROM calls WHERE n = 1
    UNION ALL
    SELECT c.n, greatest(c.t, q.granted, q.granted + 12000000 - q.left_over),
           least(60000000, q.left_over + greatest(c.t, q.granted, q.granted + 12000000 - q.left_over) - q.granted)
               - 12000000
    FROM queue q JOIN calls c ON c.n = q.n + 1
)
SELECT run_id, data_type, "interval", symbol, attempt, requested_at,
       make_timestamp(granted) AS granted_at, (granted - t) / 1000000.0 AS wait_seconds
FROM calls JOIN queue USING (n)
"""
