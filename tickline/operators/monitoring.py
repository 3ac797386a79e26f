"""Ingestion monitoring over the ingest log: failure gates, the recovery
worklist, last-ingestion times, freshness, success rates, latency and the
recent-results panel.

A log row counts as *loaded* when its bronze write committed (see
:func:`tickline.functions.is_loaded`); *success* means the fetch ended in data,
even when the load then failed.  Stored copies of a log row share
(request_id, position) and are counted once.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions import is_loaded
from tickline.operators.running import number_rows, over_earlier
from tickline.session import configure

# Freshness bands, in seconds of age.
GREEN_BELOW_SECONDS = 300
YELLOW_BELOW_SECONDS = 900
DEFAULT_WINDOW_HOURS = 24
DEFAULT_LATENCY_WIDTH_SECONDS = 3600
DEFAULT_RECENT_ROWS = 100


def instant(value: datetime | str) -> Column:
    """A UTC instant literal; naive datetimes and text are read as UTC."""
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp")


def as_of_or_latest(log: DataFrame, as_of: datetime | str | None) -> Column:
    """``as_of`` when given, else the greatest ingested_at of the log.

    The default is resolved once, up front (a one-value aggregate), and used as
    a literal: time-window filters on ingested_at then reach the Parquet scan
    and prune row groups by their statistics, and the log is not re-scanned
    for every place the time appears."""
    configure(log.sparkSession)
    if as_of is not None:
        return instant(as_of)
    latest = log.select(F.unix_micros(F.max("ingested_at"))).first()[0]
    if latest is None:
        return F.lit(None).cast("timestamp")
    return F.timestamp_micros(F.lit(latest))


def failed_ingestions(log: DataFrame) -> DataFrame:
    """Failure gate per scheduled run and feed: items, failed and loaded counts,
    whether the gate fails, and the failed symbols in code-point order."""
    rows = log.where(F.col("run_id").isNotNull()).select(
        "request_id", "position", "run_id", "data_type", "symbol", "success", is_loaded().alias("is_loaded")
    ).distinct()
    grouped = rows.groupBy("run_id", "data_type").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(~F.col("success")).alias("failed"),
        F.count_if(F.col("is_loaded")).alias("loaded"),
        F.array_sort(F.collect_set(F.when(~F.col("success"), F.col("symbol")))).alias("failed_symbols"),
    )
    return grouped.select(
        "run_id", "data_type", "items", "failed", "loaded",
        (F.col("failed") > 0).alias("gate_failed"), "failed_symbols",
    )


def ingest_positions(log: DataFrame) -> DataFrame:
    """Per (symbol, data_type): the newest loaded and the newest unloaded row in
    (ingested_at, request_id, position) order, and the newest failure time.

    Every column is a maximum, so the result of a union of logs equals the
    maximum over the results of its parts: the positions can be kept
    incrementally.  Identical stored copies do not change a maximum, so no
    de-duplication shuffle is needed; the aggregate combines map-side."""
    order = F.struct("ingested_at", "request_id", "position")
    loaded = is_loaded()
    return log.groupBy("symbol", "data_type").agg(
        F.max(F.when(loaded, order)).alias("last_loaded"),
        F.max(F.when(~loaded, order)).alias("last_unloaded"),
        F.max(F.when(~loaded, F.col("ingested_at"))).alias("last_failure_at"),
    )


def merge_positions(*parts: DataFrame) -> DataFrame:
    """Combine position tables (see :func:`ingest_positions`)."""
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("symbol", "data_type").agg(
        F.max("last_loaded").alias("last_loaded"),
        F.max("last_unloaded").alias("last_unloaded"),
        F.max("last_failure_at").alias("last_failure_at"),
    )


def worklist_from_positions(positions: DataFrame) -> DataFrame:
    """Pairs whose newest unloaded row is later than every loaded row."""
    pending = F.col("last_unloaded").isNotNull() & (
        F.col("last_loaded").isNull() | (F.col("last_unloaded") > F.col("last_loaded"))
    )
    return positions.where(pending).select("symbol", "data_type", "last_failure_at")


def recovery_worklist(log: DataFrame) -> DataFrame:
    """(symbol, data_type) pairs whose latest row, in (ingested_at, request_id,
    position) order, is later than every loaded row and did not load."""
    return worklist_from_positions(ingest_positions(log))


def load_outages(log: DataFrame) -> DataFrame:
    """Every stretch of rows of a (symbol, data_type) that did not load, up to the next
    row that did.  Unloaded rows with the same next loaded row are one outage.  That
    row, and the number of an outage, are found hour by hour, so a busy symbol spreads
    over its hours."""
    pair = ["symbol", "data_type"]
    rows = log.select(*pair, F.struct("ingested_at", "request_id", "position").alias("at"),
                      is_loaded().alias("loaded")).distinct()
    hour = F.floor(F.unix_micros("at.ingested_at") / 3_600_000_000)
    followed = over_earlier(rows.withColumn("_back", -hour), pair, "_back", [F.col("at").desc()],
                            F.when(F.col("loaded"), F.col("at")), F.min, F.least, "next")
    outages = followed.where(~F.col("loaded")).groupBy(*pair, "next").agg(
        F.min("at").alias("at"), F.count(F.lit(1)).alias("attempts")).withColumn("_hour", hour)
    return number_rows(outages, pair, "_hour", ["at"], "outage").select(
        *pair, "outage", F.col("at.ingested_at").alias("started_at"), "attempts",
        F.col("next.ingested_at").alias("recovered_at"),
        seconds_between(F.col("next.ingested_at"), F.col("at.ingested_at")).alias("outage_seconds"))


def last_ingestion(log: DataFrame) -> DataFrame:
    """Time of the last successful fetch and of the last committed load."""
    return log.agg(
        F.max(F.when(F.col("success"), F.col("ingested_at"))).alias("last_success_at"),
        F.max(F.when(is_loaded(), F.col("ingested_at"))).alias("last_loaded_at"),
    )


def seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def data_freshness(log: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """Age of every symbol's newest committed load at ``as_of``, banded green
    (< 5 min), yellow (< 15 min) and red (older, or never loaded)."""
    at = as_of_or_latest(log, as_of)
    per_symbol = log.where(F.col("ingested_at") <= at).groupBy("symbol").agg(
        F.max(F.when(is_loaded(), F.col("ingested_at"))).alias("last_loaded_at")
    )
    return freshness_bands(per_symbol, at)


def freshness_bands(per_symbol: DataFrame, at: Column) -> DataFrame:
    """``per_symbol`` with the age of ``last_loaded_at`` in seconds and its band."""
    band = (
        F.when(F.col("age_seconds") < GREEN_BELOW_SECONDS, "green")
        .when(F.col("age_seconds") < YELLOW_BELOW_SECONDS, "yellow")
        .otherwise("red")
    )
    return per_symbol.withColumn("age_seconds", seconds_between(at, F.col("last_loaded_at"))).withColumn("band", band)


def _last_day(log: DataFrame, as_of, hours: int) -> DataFrame:
    at = as_of_or_latest(log, as_of)
    start = at - F.make_dt_interval(F.lit(0), F.lit(hours))
    return log.where((F.col("ingested_at") > start) & (F.col("ingested_at") <= at)).select(
        "request_id", "position", "data_type", "success"
    ).distinct()


def _rates(grouped) -> DataFrame:
    counted = grouped.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("success")).alias("succeeded"),
        F.count_if(~F.col("success")).alias("failed"),
    )
    return success_share(counted)


def success_share(counted: DataFrame) -> DataFrame:
    """``counted`` with ``success_rate``, null where nothing was requested."""
    return counted.withColumn(
        "success_rate",
        F.when(F.col("total") > 0, F.col("succeeded").cast("double") / F.col("total")),
    )


def success_rate_24h(log: DataFrame, as_of: datetime | str | None = None,
                     hours: int = DEFAULT_WINDOW_HOURS) -> DataFrame:
    """Share of requested symbols fetched successfully in (as_of - 24h, as_of]."""
    rows = _last_day(log, as_of, hours)
    return _rates(rows.groupBy()).select("total", "succeeded", "failed", "success_rate")


def success_rate_by_feed(log: DataFrame, as_of: datetime | str | None = None,
                         hours: int = DEFAULT_WINDOW_HOURS) -> DataFrame:
    """The 24-hour success rate per data type."""
    rows = _last_day(log, as_of, hours)
    return _rates(rows.groupBy("data_type")).select("data_type", "total", "succeeded", "failed", "success_rate")


def rolling_latency(log: DataFrame, width_seconds: int = DEFAULT_LATENCY_WIDTH_SECONDS) -> DataFrame:
    """Latency from provider call to bronze commit of every loaded symbol, with
    its mean over the trailing ``width_seconds`` per (symbol, data_type).

    A range window partitioned only by (symbol, data_type) would put a hot
    symbol into one task.  Instead time is cut into buckets one window wide;
    every row is evaluated in its own bucket and also copied into the next
    bucket as context, which holds every row its trailing window can reach.
    The window then runs per (symbol, data_type, bucket)."""
    width = width_seconds * 1_000_000
    rows = log.where(is_loaded() & F.col("requested_at").isNotNull()).select(
        "request_id", "position", "symbol", "data_type", "ingested_at", "requested_at"
    ).distinct()
    rows = rows.select(
        "request_id", "position", "symbol", "data_type", "ingested_at",
        seconds_between(F.col("ingested_at"), F.col("requested_at")).alias("latency_seconds"),
        F.unix_micros("ingested_at").alias("t"),
    )
    bucket = F.floor(F.col("t") / F.lit(width))
    placed = rows.select(
        "*",
        F.inline(F.array(
            F.struct(bucket.alias("bucket"), F.lit(True).alias("owner")),
            F.struct((bucket + 1).alias("bucket"), F.lit(False).alias("owner")),
        )),
    )
    trailing = Window.partitionBy("symbol", "data_type", "bucket").orderBy("t").rangeBetween(-width, 0)
    return placed.withColumn("rolling_mean_seconds", F.avg("latency_seconds").over(trailing)).where(
        F.col("owner")
    ).select("request_id", "position", "symbol", "data_type", "ingested_at", "latency_seconds",
             "rolling_mean_seconds")


def recent_ingestions(log: DataFrame, n: int = DEFAULT_RECENT_ROWS) -> DataFrame:
    """The newest ``n`` log rows, newest first, ranked from 1.

    Only the narrow sort key (ingested_at, request_id, position) is
    de-duplicated and ranked; a take-ordered keeps at most n keys per task
    before the final merge.  The full rows of those n keys are then fetched
    with a semi join, for which Spark picks the strategy by their size."""
    cols = ["request_id", "position", "run_id", "symbol", "data_type", "records_loaded",
            "ingested_at", "success", "loaded", "error"]
    key = ["ingested_at", "request_id", "position"]
    order = [F.col("ingested_at").desc(), F.col("request_id").desc(), F.col("position").desc()]
    newest_keys = log.select(*key).distinct().orderBy(*order).limit(n)
    rows = log.select(*cols).join(newest_keys, key, "left_semi").distinct()
    return rows.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *cols)


# Reference SQL (DuckDB) for the monitoring queries, with as_of the newest log time.
_LOADED_SQL = "coalesce(loaded, records_loaded > 0)"

FAILED_INGESTIONS_SQL = f"""
WITH l AS (
    SELECT DISTINCT request_id, position, run_id, data_type, symbol, success, {_LOADED_SQL} AS is_loaded
    FROM ingest_log WHERE run_id IS NOT NULL
)
SELECT run_id, data_type, count(*) AS items,
       count(*) FILTER (WHERE NOT success) AS failed,
       count(*) FILTER (WHERE is_loaded) AS loaded,
       count(*) FILTER (WHERE NOT success) > 0 AS gate_failed,
       coalesce(list_sort(list_distinct(list(symbol) FILTER (WHERE NOT success))), []) AS failed_symbols
FROM l GROUP BY run_id, data_type
"""

RECOVERY_WORKLIST_SQL = f"""
WITH l AS (
    SELECT DISTINCT request_id, position, symbol, data_type, ingested_at, {_LOADED_SQL} AS is_loaded
    FROM ingest_log
),
newest AS (
    SELECT * FROM l
    QUALIFY row_number() OVER (PARTITION BY symbol, data_type
                               ORDER BY ingested_at DESC, request_id DESC, position DESC) = 1
),
failures AS (
    SELECT symbol, data_type, max(ingested_at) AS last_failure_at FROM l WHERE NOT is_loaded GROUP BY ALL
)
SELECT n.symbol, n.data_type, f.last_failure_at
FROM newest n JOIN failures f ON n.symbol = f.symbol AND n.data_type = f.data_type
WHERE NOT n.is_loaded
"""

LOAD_OUTAGES_SQL = f"""
WITH l AS (
    SELECT DISTINCT request_id, position, symbol, data_type, ingested_at, {_LOADED_SQL} AS is_loaded FROM ingest_log
),
runs AS (
    SELECT *, count(*) FILTER (WHERE is_loaded) OVER (
        PARTITION BY symbol, data_type ORDER BY ingested_at, request_id, position) AS run
    FROM l
),
starts AS (SELECT symbol, data_type, run, ingested_at FROM runs WHERE is_loaded),
outages AS (
    SELECT symbol, data_type, run, min(ingested_at) AS started_at, count(*) AS attempts
    FROM runs WHERE NOT is_loaded GROUP BY ALL
)
SELECT o.symbol, o.data_type, row_number() OVER (PARTITION BY o.symbol, o.data_type ORDER BY o.run) AS outage,
       started_at, attempts, s.ingested_at AS recovered_at,
       (epoch_us(s.ingested_at) - epoch_us(started_at)) / 1000000.0 AS outage_seconds
FROM outages o LEFT JOIN starts s ON s.symbol = o.symbol AND s.data_type = o.data_type AND s.run = o.run + 1
"""

LAST_INGESTION_SQL = f"""
SELECT max(ingested_at) FILTER (WHERE success) AS last_success_at,
       max(ingested_at) FILTER (WHERE {_LOADED_SQL}) AS last_loaded_at
FROM ingest_log
"""

DATA_FRESHNESS_SQL = f"""
WITH a AS (SELECT max(ingested_at) AS as_of FROM ingest_log),
s AS (
    SELECT symbol, any_value(as_of) AS as_of,
           max(ingested_at) FILTER (WHERE {_LOADED_SQL}) AS last_loaded_at
    FROM ingest_log, a WHERE ingested_at <= as_of GROUP BY symbol
),
aged AS (SELECT *, (epoch_us(as_of) - epoch_us(last_loaded_at)) / 1000000.0 AS age_seconds FROM s)
SELECT symbol, last_loaded_at, age_seconds,
       CASE WHEN age_seconds < 300 THEN 'green' WHEN age_seconds < 900 THEN 'yellow' ELSE 'red' END AS band
FROM aged
"""

_WINDOW_ROWS_SQL = """
WITH a AS (SELECT max(ingested_at) AS as_of FROM ingest_log),
w AS (
    SELECT DISTINCT request_id, position, data_type, success
    FROM ingest_log, a WHERE ingested_at > as_of - INTERVAL 24 HOUR AND ingested_at <= as_of
)
"""

_RATES_SQL = """count(*) AS total, count(*) FILTER (WHERE success) AS succeeded,
       count(*) FILTER (WHERE NOT success) AS failed,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE success) / count(*) END AS success_rate"""

SUCCESS_RATE_24H_SQL = _WINDOW_ROWS_SQL + f"SELECT {_RATES_SQL} FROM w\n"
SUCCESS_RATE_BY_FEED_SQL = _WINDOW_ROWS_SQL + f"SELECT data_type, {_RATES_SQL} FROM w GROUP BY data_type\n"

ROLLING_LATENCY_SQL = f"""
WITH l AS (
    SELECT DISTINCT request_id, position, symbol, data_type, ingested_at, requested_at
    FROM ingest_log WHERE {_LOADED_SQL} AND requested_at IS NOT NULL
),
x AS (SELECT *, (epoch_us(ingested_at) - epoch_us(requested_at)) / 1000000.0 AS latency_seconds FROM l)
SELECT request_id, position, symbol, data_type, ingested_at, latency_seconds,
       avg(latency_seconds) OVER (PARTITION BY symbol, data_type ORDER BY ingested_at
                                  RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS rolling_mean_seconds
FROM x
"""

RECENT_INGESTIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ingested_at DESC, request_id DESC, position DESC) AS INTEGER) AS rank, *
FROM (SELECT DISTINCT request_id, position, run_id, symbol, data_type, records_loaded, ingested_at, success,
                      loaded, error FROM ingest_log)
ORDER BY rank LIMIT 100
"""
