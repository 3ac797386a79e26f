"""Explicit schemas of the stored tables.  Nothing is ever inferred: JSON
inference would turn every bar timestamp into a column."""

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 4)

RAW_INTRADAY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("interval", T.StringType()),
    T.StructField("raw_data", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

RAW_CRYPTO_DAILY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("raw_data", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

RAW_OVERVIEW = RAW_CRYPTO_DAILY

INGEST_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("symbols", T.ArrayType(T.StringType())),
    T.StructField("data_type", T.StringType()),
    T.StructField("interval", T.StringType()),
])

FETCH_RESPONSES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("interval", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("responded_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("transport_error", T.StringType()),
])

# Calls of scheduled runs: named by run instead of request and position.
TICK_RESPONSES = T.StructType([
    T.StructField("run_id", T.StringType()),
    *[field for field in FETCH_RESPONSES.fields if field.name not in ("request_id", "position")],
])

INGEST_LOG = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("records_loaded", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("loaded", T.BooleanType()),
    T.StructField("error", T.StringType()),
])

WATCHLIST = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("interval", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("added_at", T.TimestampType()),
])

# Bronze rows written by this library carry their request identity, so that
# reloading a batch can be recognised, and are partitioned by ingest_date.
# ``document`` is raw_data as parsed at load (null where it is not JSON).
BRONZE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("interval", T.StringType()),
    T.StructField("raw_data", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("document", T.VariantType()),
    T.StructField("ingest_date", T.DateType()),
])

STORED_LOG = T.StructType(INGEST_LOG.fields + [T.StructField("ingest_date", T.DateType())])

BAR = T.StructType([
    T.StructField("raw_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("interval", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("open_price", PRICE),
    T.StructField("high_price", PRICE),
    T.StructField("low_price", PRICE),
    T.StructField("close_price", PRICE),
    T.StructField("volume", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
])

STORED_BAR = T.StructType(BAR.fields + [T.StructField("trade_date", T.DateType())])

DAILY_SUMMARY = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("open_price", PRICE),
    T.StructField("high_price", PRICE),
    T.StructField("low_price", PRICE),
    T.StructField("close_price", PRICE),
    T.StructField("total_volume", T.LongType()),
    T.StructField("vwap", PRICE),
    T.StructField("record_count", T.LongType()),
    T.StructField("trade_date", T.DateType()),
])

SOURCE_TABLES = {
    "raw_intraday": RAW_INTRADAY,
    "raw_crypto_daily": RAW_CRYPTO_DAILY,
    "raw_overview": RAW_OVERVIEW,
    "ingest_requests": INGEST_REQUESTS,
    "fetch_responses": FETCH_RESPONSES,
    "tick_responses": TICK_RESPONSES,
    "ingest_log": INGEST_LOG,
    "watchlist": WATCHLIST,
}
