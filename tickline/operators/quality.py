"""Data-quality reports: not-null tests on staged bars, table contracts and
the bronze copy census.  Each report is a small (table, check, violations)
table computed with one aggregate per input; nothing is collected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.operators.staging import INTRADAY_BARS_CTE, intraday_bars
from tickline.operators.summary import daily_summary

MAX_SYMBOL_LENGTH = 10


def _report(table: str, counts: DataFrame) -> DataFrame:
    """Unpivot a one-row frame of counts into (table_name, check_name, violations)."""
    checks = counts.columns
    pairs = ", ".join(f"'{c}', `{c}`" for c in checks)
    return counts.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(checks)}, {pairs}) AS (check_name, violations)"),
    ).select("table_name", "check_name", F.col("violations").cast("bigint"))


def quality_not_null(raw_intraday: DataFrame) -> DataFrame:
    """Staged one-minute bars without a symbol or without a bar time.  Only the
    two flags and the row identity are de-duplicated, not whole bars."""
    return staged_not_null(intraday_bars(raw_intraday, ["1min"]))


def staged_not_null(bars: DataFrame) -> DataFrame:
    """The same for bars that are typed already."""
    flags = bars.select(
        "raw_id", "pos", F.col("symbol").isNull().alias("no_symbol"), F.col("ts").isNull().alias("no_ts")
    ).distinct()
    counts = flags.agg(
        F.count_if("no_symbol").alias("symbol_not_null"), F.count_if("no_ts").alias("ts_not_null")
    )
    return _report("stg_intraday", counts)


def bronze_contracts(table: str, rows: DataFrame) -> DataFrame:
    """Not-null, symbol-length and id-uniqueness violations of one bronze table,
    in one scan: counts are taken per id (combined map-side) and then summed,
    so the large document column is read once."""
    per_id = rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("stored"),
        F.count_if(F.col("symbol").isNull()).alias("symbol_null"),
        F.count_if(F.col("raw_data").isNull()).alias("raw_data_null"),
        F.count_if(F.col("ingested_at").isNull()).alias("ingested_at_null"),
        F.count_if(F.char_length("symbol") > MAX_SYMBOL_LENGTH).alias("symbol_long"),
    )
    counts = per_id.agg(
        F.sum("symbol_null").alias("symbol_not_null"),
        F.sum("raw_data_null").alias("raw_data_not_null"),
        F.sum("ingested_at_null").alias("ingested_at_not_null"),
        F.sum("symbol_long").alias("symbol_max_length"),
        F.count_if(F.col("id").isNotNull() & (F.col("stored") > 1)).alias("id_unique"),
    ).na.fill(0)
    return _report(table, counts)


def summary_contracts(summary: DataFrame) -> DataFrame:
    """Not-null and key-uniqueness violations of a daily summary, in one pass:
    rows are counted per key, and the counts are summed."""
    per_key = summary.groupBy("symbol", "trade_date").agg(F.count(F.lit(1)).alias("stored"))
    no_symbol, no_date = F.col("symbol").isNull(), F.col("trade_date").isNull()
    counts = per_key.agg(
        F.sum(F.when(no_symbol, F.col("stored"))).alias("symbol_not_null"),
        F.sum(F.when(no_date, F.col("stored"))).alias("trade_date_not_null"),
        F.count_if(~no_symbol & ~no_date & (F.col("stored") > 1)).alias("symbol_trade_date_unique"),
    ).na.fill(0)
    return _report("daily_summary", counts)


def quality_contracts(raw_intraday: DataFrame, raw_crypto_daily: DataFrame, raw_overview: DataFrame,
                      summary: DataFrame | None = None) -> DataFrame:
    """The table-contract report: 5 checks per bronze table, 2 on staged bars
    and 3 on the daily summary.

    ``summary`` is the stored summary table to check; without it the summary is
    built from ``raw_intraday``."""
    report = bronze_contracts("raw_intraday", raw_intraday)
    report = report.unionByName(bronze_contracts("raw_crypto_daily", raw_crypto_daily))
    report = report.unionByName(bronze_contracts("raw_overview", raw_overview))
    built = daily_summary(raw_intraday) if summary is None else summary
    return report.unionByName(quality_not_null(raw_intraday)).unionByName(summary_contracts(built))


def bronze_distinct(raw_intraday: DataFrame, raw_crypto_daily: DataFrame, raw_overview: DataFrame) -> DataFrame:
    """Each stored bronze document once, with the number of stored copies.
    The document text is reduced to its length before the shuffle."""
    def census(table: str, rows: DataFrame, interval: F.Column) -> DataFrame:
        return rows.select(
            F.lit(table).alias("table_name"),
            "id",
            "symbol",
            interval.alias("interval"),
            "ingested_at",
            F.char_length("raw_data").cast("bigint").alias("raw_data_chars"),
        )

    stored = census("raw_intraday", raw_intraday, F.col("interval"))
    stored = stored.unionByName(census("raw_crypto_daily", raw_crypto_daily, F.lit(None).cast("string")))
    stored = stored.unionByName(census("raw_overview", raw_overview, F.lit(None).cast("string")))
    keys = ["table_name", "id", "symbol", "interval", "ingested_at", "raw_data_chars"]
    return stored.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))


# Reference SQL (DuckDB) for the quality reports and the bronze census.
QUALITY_NOT_NULL_SQL = "WITH " + INTRADAY_BARS_CTE + """
SELECT 'stg_intraday' AS table_name, 'symbol_not_null' AS check_name,
       count(*) FILTER (WHERE symbol IS NULL) AS violations FROM bars WHERE "interval" = '1min'
UNION ALL
SELECT 'stg_intraday', 'ts_not_null', count(*) FILTER (WHERE ts IS NULL) FROM bars WHERE "interval" = '1min'
"""


def _bronze_checks_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, 'symbol_not_null' AS check_name,
       count(*) FILTER (WHERE symbol IS NULL) AS violations FROM {table}
UNION ALL SELECT '{table}', 'raw_data_not_null', count(*) FILTER (WHERE raw_data IS NULL) FROM {table}
UNION ALL SELECT '{table}', 'ingested_at_not_null', count(*) FILTER (WHERE ingested_at IS NULL) FROM {table}
UNION ALL SELECT '{table}', 'symbol_max_length', count(*) FILTER (WHERE length(symbol) > 10) FROM {table}
UNION ALL SELECT '{table}', 'id_unique', count(*)
          FROM (SELECT id FROM {table} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
"""


QUALITY_CONTRACTS_SQL = "WITH " + INTRADAY_BARS_CTE + """,
summary AS (SELECT symbol, CAST(ts AS DATE) AS trade_date FROM latest WHERE "interval" = '1min' GROUP BY ALL)
""" + "UNION ALL".join(_bronze_checks_sql(t) for t in ("raw_intraday", "raw_crypto_daily", "raw_overview")) + """
UNION ALL SELECT 'stg_intraday', 'symbol_not_null', count(*) FILTER (WHERE symbol IS NULL)
          FROM bars WHERE "interval" = '1min'
UNION ALL SELECT 'stg_intraday', 'ts_not_null', count(*) FILTER (WHERE ts IS NULL)
          FROM bars WHERE "interval" = '1min'
UNION ALL SELECT 'daily_summary', 'symbol_trade_date_unique', count(*)
          FROM (SELECT symbol, trade_date FROM summary GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'daily_summary', 'symbol_not_null', count(*) FILTER (WHERE symbol IS NULL) FROM summary
UNION ALL SELECT 'daily_summary', 'trade_date_not_null', count(*) FILTER (WHERE trade_date IS NULL) FROM summary
"""

BRONZE_DISTINCT_SQL = """
SELECT 'raw_intraday' AS table_name, id, symbol, "interval", ingested_at,
       CAST(length(raw_data) AS BIGINT) AS raw_data_chars, count(*) AS copies
FROM raw_intraday GROUP BY ALL
UNION ALL
SELECT 'raw_crypto_daily', id, symbol, NULL, ingested_at, CAST(length(raw_data) AS BIGINT), count(*)
FROM raw_crypto_daily GROUP BY ALL
UNION ALL
SELECT 'raw_overview', id, symbol, NULL, ingested_at, CAST(length(raw_data) AS BIGINT), count(*)
FROM raw_overview GROUP BY ALL
"""
