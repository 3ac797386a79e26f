"""What the stored polls cover: minutes never polled, bars stored while they were
still forming, and coarse bars that differ from their minutes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.operators.latest import latest_bars
from tickline.operators.monitoring import as_of_or_latest
from tickline.operators.staging import DEFAULT_INTERVAL, INTRADAY_BARS_CTE, intraday_bars

EXCHANGE_ZONE = "America/New_York"
INTERVAL_MINUTES = {"1min": 1, "5min": 5, "15min": 15, "30min": 30, "60min": 60}
# Regular session: 390 minutes from 09:30, Monday to Friday.
SESSION_START_SECONDS = 9 * 3600 + 30 * 60
SESSION_MINUTES = 390
HOUR_SECONDS = 3600


def interval_end(ts: Column, interval: Column) -> Column:
    """The end of a bar; null for an unknown interval."""
    minutes = F.create_map(*[F.lit(v) for pair in INTERVAL_MINUTES.items() for v in pair])[interval]
    return ts + F.make_dt_interval(mins=minutes)


def stale_bars(raw: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """Bars whose newest version, among documents stored up to ``as_of``, was stored
    while the bar was still forming.  ``current_day``: the bar is of ``as_of``'s day."""
    at = as_of_or_latest(raw, as_of)
    stored = F.from_utc_timestamp("ingested_at", EXCHANGE_ZONE).cast("timestamp_ntz")
    today = F.to_date(F.from_utc_timestamp(at, EXCHANGE_ZONE))
    bars = latest_bars(raw.where(F.col("ingested_at") <= at), list(INTERVAL_MINUTES))
    forming = (stored >= F.col("ts")) & (stored < interval_end(F.col("ts"), F.col("interval")))
    return bars.where(forming).drop("raw_id").withColumn("current_day", F.to_date("ts") == today)


def _session_minutes_before(ts: Column, including: bool) -> Column:
    """Session minutes since Monday 1970-01-05 that start before ``ts`` (or at it)."""
    day = F.datediff(F.to_date(ts), F.lit("1970-01-05").cast("date"))
    weekday = F.pmod(day, F.lit(7))
    whole_days = F.floor(day / 7) * 5 + F.least(weekday, F.lit(5))
    minutes = (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts) - SESSION_START_SECONDS) / 60
    today = F.floor(minutes) + 1 if including else F.ceil(minutes)
    today = F.greatest(F.lit(0), F.least(F.lit(SESSION_MINUTES), today))
    return whole_days * SESSION_MINUTES + F.when(weekday < 5, today).otherwise(0)


def intraday_gaps(raw: DataFrame) -> DataFrame:
    """Ranges between two bars of a symbol that no stored document spans, with the
    number of session minutes missing in them.

    A document covers its symbol from its first to its last bar, so only that range is
    needed, and of the ranges that start at one minute only the longest.  This leaves
    at most one row for each minute of a symbol before the ranges are put in order."""
    ranges = intraday_bars(raw, [DEFAULT_INTERVAL]).where("ts is not null").groupBy("raw_id", "symbol").agg(
        F.min("ts").alias("first_after"), F.max("ts").alias("last"))
    longest = ranges.groupBy("symbol", "first_after").agg(F.max("last").alias("last"))
    earlier = Window.partitionBy("symbol").orderBy("first_after").rowsBetween(Window.unboundedPreceding, -1)
    before, after = F.col("last_before"), F.col("first_after")
    missing = _session_minutes_before(after, False) - _session_minutes_before(before, True)
    return (longest.withColumn("last_before", F.max("last").over(earlier)).where(before < after)
            .select("symbol", "last_before", "first_after", missing.cast("long").alias("missing_minutes"))
            .where("missing_minutes > 0"))


def reconcile_intervals(raw: DataFrame) -> DataFrame:
    """Every newest 5 to 60-minute bar beside the same bar built from its minutes.

    Both sides meet on symbol and clock hour (a bar touches at most two), so a busy
    symbol spreads over its hours.  Each side parses only its own documents."""
    coarse = [name for name, minutes in INTERVAL_MINUTES.items() if minutes > 1]
    end = interval_end(F.col("ts"), F.col("interval"))
    stored = latest_bars(raw, coarse).drop("raw_id", "ingested_at").withColumn("_end", end)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

    def hour(ts: Column) -> Column:
        return F.floor(F.timestamp_diff("SECOND", epoch, ts) / HOUR_SECONDS)

    placed = stored.withColumn("_hour", F.explode(F.array_distinct(F.array(
        hour(F.col("ts")), hour(F.col("_end") - F.make_dt_interval(secs=F.lit(1)))))))
    minutes = latest_bars(raw, [DEFAULT_INTERVAL]).select(
        F.col("symbol").alias("_symbol"), F.col("ts").alias("_ts"), hour(F.col("ts")).alias("_of_hour"),
        *[F.col(name).alias(f"_{name}") for name in ("open_price", "high_price", "low_price", "close_price", "volume")])
    inside = ((F.col("symbol") == F.col("_symbol")) & (F.col("_hour") == F.col("_of_hour"))
              & (F.col("_ts") >= F.col("ts")) & (F.col("_ts") < F.col("_end")))
    values = ["open_price", "high_price", "low_price", "close_price", "volume"]
    built = placed.join(minutes, inside, "left").groupBy("symbol", "interval", "ts", *values).agg(
        F.count("_ts").alias("minute_bars"),
        F.min_by("_open_price", "_ts").alias("built_open"),
        F.max("_high_price").alias("built_high"),
        F.min("_low_price").alias("built_low"),
        F.max_by("_close_price", "_ts").alias("built_close"),
        F.sum("_volume").alias("built_volume"))
    columns = ["built_open", "built_high", "built_low", "built_close", "built_volume"]
    equal = F.lit(True)
    for value, column in zip(values, columns):
        equal = equal & F.col(value).eqNullSafe(F.col(column))
    return built.select("symbol", "interval", "ts", "minute_bars", *columns,
                        F.when(F.col("minute_bars") > 0, equal).alias("agrees"))


# Reference SQL (DuckDB).
_MINUTES_SQL = """CASE "interval" WHEN '1min' THEN 1 WHEN '5min' THEN 5 WHEN '15min' THEN 15
                      WHEN '30min' THEN 30 WHEN '60min' THEN 60 END"""

STALE_BARS_SQL = "WITH " + INTRADAY_BARS_CTE + f""",
a AS (SELECT max(ingested_at) AT TIME ZONE 'America/New_York' AS as_of FROM raw_intraday),
b AS (SELECT *, ingested_at AT TIME ZONE 'America/New_York' AS stored, {_MINUTES_SQL} AS minutes FROM latest)
SELECT symbol, "interval", ts, open_price, high_price, low_price, close_price, volume, ingested_at,
       CAST(ts AS DATE) = CAST(as_of AS DATE) AS current_day
FROM b, a WHERE stored >= ts AND stored < ts + to_minutes(minutes)
"""

INTRADAY_GAPS_SQL = "WITH " + INTRADAY_BARS_CTE + """,
ranges AS (
    SELECT raw_id, symbol, min(ts) AS lo, max(ts) AS hi FROM bars
    WHERE "interval" = '1min' AND ts IS NOT NULL GROUP BY ALL
),
times AS (SELECT DISTINCT symbol, ts FROM bars WHERE "interval" = '1min' AND ts IS NOT NULL),
pairs AS (
    SELECT symbol, lag(ts) OVER (PARTITION BY symbol ORDER BY ts) AS last_before, ts AS first_after FROM times
),
open_pairs AS (
    SELECT * FROM pairs p WHERE last_before IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM ranges r WHERE r.symbol = p.symbol AND r.lo <= p.last_before AND r.hi >= p.first_after)
),
minutes AS (
    SELECT symbol, last_before, first_after,
           unnest(generate_series(date_trunc('minute', last_before), first_after, INTERVAL 1 MINUTE)) AS m
    FROM open_pairs
)
SELECT symbol, last_before, first_after, count(*) AS missing_minutes FROM minutes
WHERE m > last_before AND m < first_after AND isodow(m) <= 5
  AND CAST(m AS TIME) BETWEEN TIME '09:30:00' AND TIME '15:59:00'
GROUP BY ALL
"""

RECONCILE_INTERVALS_SQL = "WITH " + INTRADAY_BARS_CTE + f""",
coarse AS (
    SELECT *, ts + to_minutes({_MINUTES_SQL}) AS until FROM latest
    WHERE "interval" IN ('5min', '15min', '30min', '60min')
),
built AS (
    SELECT c.symbol, c."interval", c.ts, c.open_price, c.high_price, c.low_price, c.close_price, c.volume,
           count(m.ts) AS minute_bars, arg_min_null(m.open_price, m.ts) AS built_open,
           max(m.high_price) AS built_high, min(m.low_price) AS built_low,
           arg_max_null(m.close_price, m.ts) AS built_close, CAST(sum(m.volume) AS BIGINT) AS built_volume
    FROM coarse c LEFT JOIN (SELECT * FROM latest WHERE "interval" = '1min') m
      ON m.symbol = c.symbol AND m.ts >= c.ts AND m.ts < c.until
    GROUP BY ALL
)
SELECT symbol, "interval", ts, minute_bars, built_open, built_high, built_low, built_close, built_volume,
       CASE WHEN minute_bars > 0 THEN
            open_price IS NOT DISTINCT FROM built_open AND high_price IS NOT DISTINCT FROM built_high
            AND low_price IS NOT DISTINCT FROM built_low AND close_price IS NOT DISTINCT FROM built_close
            AND volume IS NOT DISTINCT FROM built_volume END AS agrees
FROM built
"""
