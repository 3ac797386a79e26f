"""Ready-to-run jobs over an exported data folder.

Every job takes ``(spark, folder)``: ``folder`` holds the exported tables as
``<table>.parquet`` (raw_intraday, raw_crypto_daily, raw_overview,
ingest_requests, fetch_responses, ingest_log, watchlist).  Jobs that write
tables work in a fresh deployment folder under the session's checkpoint root
and treat the exported bronze tables and log as already stored history; the
export itself is only read.  Parameters that a caller would normally pass (a
load time, an as-of time, a tick, a cutoff) default to values derived from
the data, so a job's result depends only on the folder it is given.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.operators import (
    correlation, coverage, history, latest, market, monitoring, quality, quota, requests, responses, staging, summary, watched,
)
from tickline.plans import bronze, compaction, ingest, models, polling, replay
from tickline.plans.lakehouse import Lakehouse
from tickline.session import configure, new_run_dir
from tickline.sources.tables import read_table, stream_table, table_path
from tickline.streaming import bars as stream_bar_jobs
from tickline.streaming import ingest as stream_ingest_jobs
from tickline.streaming import monitoring as stream_monitoring_jobs


def _t(spark: SparkSession, folder: str, name: str, spread: bool = True) -> DataFrame:
    return read_table(configure(spark), folder, name, spread)


def _scalar(df: DataFrame):
    """Collect one aggregate value (a single row, a bounded driver transfer)."""
    return df.first()[0]


def _aware(value: datetime) -> datetime:
    """A collected timestamp as an aware UTC datetime.  PySpark returns instants
    as naive datetimes in the Python process's local time zone."""
    return value.astimezone(timezone.utc)


def default_load_time(spark: SparkSession, folder: str) -> datetime:
    """The load time a replayed batch is stamped with: the last archived call."""
    fr = _t(spark, folder, "fetch_responses", spread=False)
    return _aware(_scalar(fr.select(F.max(F.greatest("requested_at", "responded_at")))))


# --- staging, latest versions, summaries -----------------------------------

def stg_intraday(spark, folder):
    """Typed one-minute bars of every stored intraday document (each id once), every poll's copy kept."""
    return staging.stage_intraday(_t(spark, folder, "raw_intraday"), ["1min"])


def stg_intraday_intervals(spark, folder):
    """Typed bars of every stored intraday document, each read from its own interval's series."""
    return staging.stage_intraday(_t(spark, folder, "raw_intraday"))


def latest_bars(spark, folder):
    """The newest stored version of every (symbol, interval, ts) bar."""
    return latest.latest_bars(_t(spark, folder, "raw_intraday"))


def daily_summary(spark, folder):
    """Daily OHLCV, exact close-weighted VWAP and bar count per symbol from the newest one-minute bars."""
    return summary.daily_summary(_t(spark, folder, "raw_intraday"))


def daily_summary_intervals(spark, folder):
    """The daily summary per symbol and bar interval; intervals never mix volumes."""
    return summary.daily_summary_intervals(_t(spark, folder, "raw_intraday"))


def session_open_close(spark, folder):
    """Each symbol's first and last bar time per day with the session open and close."""
    return summary.session_open_close(_t(spark, folder, "raw_intraday"))


def quarantine_bad_bars(spark, folder):
    """Bar values present in stored documents that cannot be typed, with their raw text, for repair."""
    return staging.quarantine_bad_bars(_t(spark, folder, "raw_intraday"))


def stg_crypto_daily(spark, folder):
    """Typed daily crypto bars in US dollars, one per stored document (each id once) and date."""
    return staging.stage_crypto_daily(_t(spark, folder, "raw_crypto_daily"))


def latest_crypto_bars(spark, folder):
    """The newest stored version of every daily crypto bar (every poll re-sends the history)."""
    return latest.latest_crypto_bars(_t(spark, folder, "raw_crypto_daily"))


def stg_overview(spark, folder):
    """Typed company fundamentals, one row per stored snapshot with a text Symbol."""
    return staging.stage_overview(_t(spark, folder, "raw_overview"))


def latest_overview(spark, folder):
    """The newest fundamentals snapshot per company, null fields included."""
    return latest.latest_overview(_t(spark, folder, "raw_overview"))


def stale_bars(spark, folder):
    """Bars whose newest stored version was taken while they were still forming."""
    return coverage.stale_bars(_t(spark, folder, "raw_intraday"))


def intraday_gaps(spark, folder):
    """Ranges of trading minutes that no poll ever covered, per symbol."""
    return coverage.intraday_gaps(_t(spark, folder, "raw_intraday"))


def reconcile_intervals(spark, folder):
    """Every 5 to 60-minute bar compared with the bar built from its minutes."""
    return coverage.reconcile_intervals(_t(spark, folder, "raw_intraday"))


def crypto_daily_summary(spark, folder):
    """Monthly and trailing 30-day summary per coin."""
    return market.crypto_daily_summary(_t(spark, folder, "raw_crypto_daily"))


def market_snapshot(spark, folder):
    """Fundamentals with the latest price, its change and its place in the 52-week range."""
    return market.market_snapshot(_t(spark, folder, "raw_overview"), _t(spark, folder, "raw_intraday"))


def bar_history(spark, folder):
    """Every version of every bar with the time in which it was the newest known."""
    return history.bar_history(_t(spark, folder, "raw_intraday"))


def sector_performance(spark, folder):
    """Risers, fallers and the weighted change of every sector and trading day."""
    return history.sector_performance(_t(spark, folder, "raw_intraday"), _t(spark, folder, "raw_overview"))


def correlate_symbols(spark, folder):
    """The correlation of the minute-by-minute changes of every two symbols."""
    return correlation.correlate_symbols(_t(spark, folder, "raw_intraday"))


def watchlist_coverage(spark, folder):
    """Watched symbols compared with stored documents, whatever the spelling."""
    return watched.watchlist_coverage(_t(spark, folder, "watchlist"), _t(spark, folder, "raw_intraday"),
                                      _t(spark, folder, "raw_crypto_daily"), _t(spark, folder, "raw_overview"))


# --- quality ---------------------------------------------------------------

def quality_not_null(spark, folder):
    """Not-null tests on the staged one-minute bars (symbol, bar time)."""
    return quality.quality_not_null(_t(spark, folder, "raw_intraday"))


def quality_contracts(spark, folder):
    """Table-contract violation counts for the bronze tables, staged bars and daily summary."""
    return quality.quality_contracts(
        _t(spark, folder, "raw_intraday"), _t(spark, folder, "raw_crypto_daily"), _t(spark, folder, "raw_overview")
    )


def bronze_distinct(spark, folder):
    """Each stored bronze document once, with how many copies were landed."""
    return quality.bronze_distinct(
        _t(spark, folder, "raw_intraday", spread=False), _t(spark, folder, "raw_crypto_daily", spread=False),
        _t(spark, folder, "raw_overview", spread=False),
    )


# --- quota and outages ---

def quota_waits(spark, folder):
    """How long every call of the scheduled and recovery runs waits under the shared quota."""
    return quota.quota_waits(_t(spark, folder, "tick_responses", spread=False))


def load_outages(spark, folder):
    """Stretches in which a symbol's feed did not load, with the time to recovery."""
    return monitoring.load_outages(_t(spark, folder, "ingest_log", spread=False))


def ingest_rejections(spark, folder):
    """Rejected requests as posted, with their reason."""
    return requests.ingest_rejections(_t(spark, folder, "ingest_requests", spread=False))


# --- requests and responses ------------------------------------------------

def validate_requests(spark, folder):
    """Posted requests validated and expanded to one row per requested symbol, or one rejected row."""
    return requests.validate_requests(_t(spark, folder, "ingest_requests"))


def route_requests(spark, folder):
    """Provider function, bronze table and call parameters per valid requested symbol."""
    return requests.route_requests(requests.validate_requests(_t(spark, folder, "ingest_requests")))


def classify_responses(spark, folder):
    """The outcome of every archived call attempt."""
    return responses.classify_responses(_t(spark, folder, "fetch_responses"))


def resolve_attempts(spark, folder):
    """One resolved outcome per requested symbol: first data attempt within four, else the last failure."""
    return responses.resolve_attempts(_t(spark, folder, "fetch_responses"))


def source_intraday(spark, folder):
    """Delivered intraday documents (replay transport)."""
    return responses.source_intraday(_t(spark, folder, "fetch_responses"))


def source_crypto(spark, folder):
    """Delivered daily crypto documents priced in US dollars (replay transport)."""
    return responses.source_crypto(_t(spark, folder, "fetch_responses"))


def source_overview(spark, folder):
    """Delivered company overview documents (replay transport)."""
    return responses.source_overview(_t(spark, folder, "fetch_responses"))


def redact_errors(spark, folder):
    """Stored error texts with API keys replaced by ***."""
    return responses.redact_errors(_t(spark, folder, "ingest_log"))


# --- monitoring ------------------------------------------------------------

def failed_ingestions(spark, folder):
    """Failure gate per scheduled run and feed, with the failed symbols."""
    return monitoring.failed_ingestions(_t(spark, folder, "ingest_log"))


def recovery_worklist(spark, folder):
    """Symbols and feeds whose latest attempt did not load and that have not loaded since."""
    return monitoring.recovery_worklist(_t(spark, folder, "ingest_log"))


def last_ingestion(spark, folder):
    """Time of the last successful fetch and of the last committed bronze load."""
    return monitoring.last_ingestion(_t(spark, folder, "ingest_log"))


def data_freshness(spark, folder):
    """Age of every symbol's newest load at the newest log time, banded green / yellow / red."""
    return monitoring.data_freshness(_t(spark, folder, "ingest_log"))


def success_rate_24h(spark, folder):
    """Share of requested symbols fetched successfully in the 24 hours up to the newest log time."""
    return monitoring.success_rate_24h(_t(spark, folder, "ingest_log"))


def success_rate_by_feed(spark, folder):
    """The 24-hour success rate per data type."""
    return monitoring.success_rate_by_feed(_t(spark, folder, "ingest_log"))


def rolling_latency(spark, folder):
    """Call-to-commit latency of every loaded symbol with its trailing one-hour mean."""
    return monitoring.rolling_latency(_t(spark, folder, "ingest_log"))


def recent_ingestions(spark, folder):
    """The 100 newest ingestion results, newest first."""
    return monitoring.recent_ingestions(_t(spark, folder, "ingest_log"))


# --- jobs that write tables ------------------------------------------------

def _lake(spark: SparkSession, folder: str, job: str) -> Lakehouse:
    return Lakehouse(configure(spark), new_run_dir(spark, job), seed=folder)


def create_layers(spark, folder):
    """Create both namespaces and all tables, then report how many rows each
    table holds, counting the exported bronze tables and log as stored."""
    lake = _lake(spark, folder, "create_layers")
    layers = lake.create_layers()
    counts = None
    for name in ("raw_intraday", "raw_crypto_daily", "raw_overview"):
        part = lake.stored_bronze(name).agg(F.count(F.lit(1)).alias("stored_rows"))
        part = part.withColumn("table_name", F.lit(name))
        counts = part if counts is None else counts.unionByName(part)
    log = lake.stored_log().agg(F.count(F.lit(1)).alias("stored_rows")).withColumn("table_name", F.lit("ingest_log"))
    counts = counts.unionByName(log)
    return layers.join(counts, "table_name", "left").select(
        "namespace", "table_name", "location", F.coalesce("stored_rows", F.lit(0)).alias("stored_rows")
    )


def bronze_append(spark, folder):
    """Append the delivered documents of the archived calls to bronze and return their rows."""
    lake = _lake(spark, folder, "bronze_append")
    load_time = default_load_time(spark, folder)
    resolved = responses.resolve_attempts(_t(spark, folder, "fetch_responses"))
    delivered = resolved.where(F.col("outcome") == "data").checkpoint()
    return bronze.append_bronze(lake, delivered, load_time)


def ingest_batch(spark, folder):
    """Ingest the posted requests against the archived calls and return one log row per symbol."""
    lake = _lake(spark, folder, "ingest_batch")
    result = ingest.ingest_batch(lake, _t(spark, folder, "ingest_requests"), _t(spark, folder, "fetch_responses"),
                                 default_load_time(spark, folder))
    return result.outcomes


def scheduled_tick(spark, folder):
    """One tick at the last five-minute boundary at or before the newest
    watchlist change; its requests are answered by the archived calls of that run."""
    watch = _t(spark, folder, "watchlist")
    newest = _aware(_scalar(watch.select(F.max("added_at"))))
    tick = newest.replace(second=0, microsecond=0) - timedelta(minutes=newest.minute % 5)
    lake = _lake(spark, folder, "scheduled_tick")
    calls = ingest.replay_run_calls(spark.read.parquet(table_path(folder, "tick_responses")))
    result = ingest.scheduled_tick(lake, watch, calls, tick)
    return result.requests


def recovery_rerun(spark, folder):
    """Requests that re-fetch the recovery worklist, after ingesting them; each
    symbol replays its most recent archived call."""
    lake = _lake(spark, folder, "recovery_rerun")
    calls = ingest.replay_latest_calls(_t(spark, folder, "fetch_responses"))
    requests_df, _ = ingest.recovery_rerun(lake, calls, default_load_time(spark, folder))
    return requests_df


def rebuild_from_archive(spark, folder):
    """Rebuild a lost warehouse from the archived calls and return its daily summary."""
    lake = Lakehouse(configure(spark), new_run_dir(spark, "rebuild_from_archive"))
    return replay.rebuild_from_archive(lake, _t(spark, folder, "ingest_requests"), _t(spark, folder, "fetch_responses"),
                                       default_load_time(spark, folder))


def replay_schedule(spark, folder):
    """Replay all archived scheduled runs with their recovery runs; one row per run, feed and symbol."""
    lake = Lakehouse(configure(spark), new_run_dir(spark, "replay_schedule"))
    archive = _t(spark, folder, "tick_responses")
    load_time = _aware(_scalar(archive.select(F.max(F.greatest("requested_at", "responded_at")))))
    return replay.replay_schedule(lake, _t(spark, folder, "watchlist"), archive, load_time)


def poll_feeds(spark, folder):
    """Poll the watchlist at every archived tick under one quota; one row per call."""
    lake = Lakehouse(configure(spark), new_run_dir(spark, "poll_feeds"))
    archive = _t(spark, folder, "tick_responses")
    load_time = _aware(_scalar(archive.select(F.max(F.greatest("requested_at", "responded_at")))))
    return polling.poll_archive(lake, _t(spark, folder, "watchlist"), archive, load_time)


def refresh_models(spark, folder):
    """Rebuild the daily summary table in full and return it."""
    lake = _lake(spark, folder, "refresh_models")
    return models.refresh_models(lake, _t(spark, folder, "raw_intraday")).summary


def _cutoff(raw: DataFrame) -> datetime:
    lo, hi = raw.select(F.min("ingested_at"), F.max("ingested_at")).first()
    return _aware(lo + (hi - lo) / 2)


def upsert_latest_bars(spark, folder):
    """Build the bar table from documents stored before the midpoint of the
    stored span, then merge the later ones into it."""
    raw = _t(spark, folder, "raw_intraday")
    cutoff = _cutoff(_t(spark, folder, "raw_intraday", spread=False))
    lake = _lake(spark, folder, "upsert_latest_bars")
    before, after = raw.where(F.col("ingested_at") < F.lit(cutoff)), raw.where(F.col("ingested_at") >= F.lit(cutoff))
    models.initial_build(lake, before)
    models.merge_bars(lake, after)
    return models.read_bars(lake)


def upsert_daily_summary(spark, folder):
    """Build bars and summary from documents stored before the midpoint of the
    stored span, then merge the later ones, rewriting only touched days."""
    raw = _t(spark, folder, "raw_intraday")
    cutoff = _cutoff(_t(spark, folder, "raw_intraday", spread=False))
    lake = _lake(spark, folder, "upsert_daily_summary")
    before, after = raw.where(F.col("ingested_at") < F.lit(cutoff)), raw.where(F.col("ingested_at") >= F.lit(cutoff))
    models.initial_build(lake, before)
    models.upsert(lake, after)
    return models.read_summary(lake)


def stream_bars(spark, folder):
    """Run the bar-table stream over the stored documents and return the bar table."""
    lake = _lake(spark, folder, "stream_bars")
    query = stream_bar_jobs.stream_bars(lake, stream_table(spark, folder, "raw_intraday"),
                                        f"{lake.root}/_stream_checkpoint", available_now=True)
    query.awaitTermination()
    return models.read_bars(lake)


def stream_daily_summary(spark, folder):
    """Run the summary stream over the stored documents and return the summary table."""
    lake = _lake(spark, folder, "stream_daily_summary")
    query = stream_bar_jobs.stream_daily_summary(lake, stream_table(spark, folder, "raw_intraday"),
                                                 f"{lake.root}/_stream_checkpoint", available_now=True)
    query.awaitTermination()
    return models.read_summary(lake)


def stream_ingest(spark, folder):
    """Run the continuous ingest over the archived calls and return the current log."""
    lake = _lake(spark, folder, "stream_ingest")
    load_time = default_load_time(spark, folder)
    requests_df = _t(spark, folder, "ingest_requests")
    query = stream_ingest_jobs.stream_ingest(lake, lambda: _t(spark, folder, "ingest_requests"), stream_table(spark, folder, "fetch_responses"),
                                             load_time, f"{lake.root}/_stream_checkpoint", available_now=True)
    query.awaitTermination()
    return stream_ingest_jobs.current_log(lake, requests_df, load_time)


def stream_monitoring(spark, folder):
    """Run the monitoring stream over the stored log and return the hourly figures."""
    lake = _lake(spark, folder, "stream_monitoring")
    stream_monitoring_jobs.stream_monitoring(lake, stream_table(spark, folder, "ingest_log"), f"{lake.root}/_stream_checkpoint",
                                             available_now=True).awaitTermination()
    return stream_monitoring_jobs.read_figures(lake)


def compact_bronze(spark, folder):
    """Write compacted copies of the raw price tables and report the use of every stored document."""
    lake = _lake(spark, folder, "compact_bronze")
    return compaction.compact_bronze(lake, _t(spark, folder, "raw_intraday"), _t(spark, folder, "raw_crypto_daily"))
