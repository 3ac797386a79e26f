"""Flattening stored quote documents into typed rows.

A document is parsed once into a variant, or read as one where the table stores it
parsed (see :func:`parsed_document`).  Its series is an object whose keys
are bar times; ``variant_explode`` turns it into one row per key (an array
series gives one row per element with a null key), and the string leaves are
typed with try-casts, so a bad value becomes null instead of failing the job.
Everything runs as one ``Generate`` pipeline inside a single scan stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickline.functions import (
    bar_time,
    day_time,
    json_document,
    member_text,
    number,
    price,
    strictly,
    whole_number,
)
from tickline.session import configure

DEFAULT_INTERVAL = "1min"
CRYPTO_SERIES = "Time Series (Digital Currency Daily)"

# Field names inside an intraday bar and the typed column each becomes.
BAR_FIELDS = [
    ("1. open", "open_price"),
    ("2. high", "high_price"),
    ("3. low", "low_price"),
    ("4. close", "close_price"),
]
VOLUME_FIELD = ("5. volume", "volume")

# Field names inside a daily crypto bar and the column each becomes.
CRYPTO_FIELDS = [
    ("1a. open (USD)", "open_usd"),
    ("2a. high (USD)", "high_usd"),
    ("3a. low (USD)", "low_usd"),
    ("4a. close (USD)", "close_usd"),
    ("5. volume", "volume"),
    ("6. market cap (USD)", "market_cap_usd"),
]

# Company overview keys and the columns they become.
OVERVIEW_TEXT_FIELDS = [
    ("Name", "name"),
    ("Exchange", "exchange"),
    ("Sector", "sector"),
    ("Industry", "industry"),
]
OVERVIEW_NUMBER_FIELDS = [
    ("MarketCapitalization", "market_cap"),
    ("PERatio", "pe_ratio"),
    ("EPS", "eps"),
    ("DividendYield", "dividend_yield"),
    ("52WeekHigh", "fifty_two_week_high"),
    ("52WeekLow", "fifty_two_week_low"),
]

BAR_COLUMNS = [
    "raw_id", "symbol", "interval", "ts",
    "open_price", "high_price", "low_price", "close_price", "volume", "ingested_at",
]


def series_name(interval) -> F.Column:
    """Name of the series member a row of the given interval carries."""
    return F.concat(F.lit("Time Series ("), interval, F.lit(")"))


def parsed_document(raw: DataFrame) -> F.Column:
    """The documents of ``raw`` as variants: its column ``document`` if that holds
    them parsed, so that the text is neither read nor parsed, else ``raw_data`` parsed."""
    if "document" in raw.columns and isinstance(raw.schema["document"].dataType, T.VariantType):
        return F.col("document")
    return json_document("raw_data")


def intraday_members(raw: DataFrame, intervals: list[str] | None = None) -> DataFrame:
    """One row per member of each stored intraday document's own series.

    Columns: raw_id, symbol, interval, ingested_at, pos, key, value (variant).
    A row's interval (null means 1min) names the series member that is read;
    ``intervals`` optionally restricts the scan (pushed down to Parquet).
    """
    spark = configure(raw.sparkSession)
    if intervals is not None:
        cond = F.col("interval").isin(*intervals)
        if DEFAULT_INTERVAL in intervals:
            cond = cond | F.col("interval").isNull()
        raw = raw.where(cond)
    docs = raw.select(
        F.col("id").alias("raw_id"),
        "symbol",
        F.coalesce(F.col("interval"), F.lit(DEFAULT_INTERVAL)).alias("interval"),
        "ingested_at",
        parsed_document(raw).alias("doc"),
    )
    top = docs.lateralJoin(
        spark.tvf.variant_explode(F.col("doc").outer()).select(
            F.col("key").alias("member"), F.col("value").alias("series")
        )
    ).where(F.col("member") == series_name(F.col("interval")))
    members = top.lateralJoin(spark.tvf.variant_explode(F.col("series").outer()))
    return members.select("raw_id", "symbol", "interval", "ingested_at", "pos", "key", "value")


def type_bars(members: DataFrame, strict: bool = False) -> DataFrame:
    """Typed bar columns from exploded members (see :func:`intraday_members`).

    Lenient (the default): a value that cannot be typed becomes null.  Strict:
    the query fails on the first present value, or object key, that cannot be
    typed; missing fields, JSON nulls and array elements stay null."""
    def checked(typed, text, what):
        return strictly(typed, text, what) if strict else typed

    cols = [F.col("raw_id"), F.col("symbol"), F.col("interval"),
            checked(bar_time("key"), F.col("key"), "a bar time").alias("ts")]
    for field, name in BAR_FIELDS:
        text = member_text("value", field)
        cols.append(checked(price(text), text, f"'{field}'").alias(name))
    volume_text = member_text("value", VOLUME_FIELD[0])
    cols.append(checked(whole_number(volume_text), volume_text, f"'{VOLUME_FIELD[0]}'").alias(VOLUME_FIELD[1]))
    cols += [F.col("ingested_at"), F.col("pos")]
    return members.select(*cols)


def intraday_bars(raw: DataFrame, intervals: list[str] | None = None, strict: bool = False) -> DataFrame:
    """Typed bars of every stored copy, with the member position ``pos``.

    Identical stored copies of a document give identical rows; callers that
    need each document once use :func:`stage_intraday`."""
    return type_bars(intraday_members(raw, intervals), strict)


def stage_intraday(raw: DataFrame, intervals: list[str] | None = None, strict: bool = False) -> DataFrame:
    """Staged intraday bars: one row per stored document (copies of one id
    count once) and series member, every poll's copy kept.

    Documents stored twice under one id are identical, so the copies collapse
    with a hash aggregate on the typed rows (the member position keeps two
    equal members of one document apart)."""
    return intraday_bars(raw, intervals, strict).distinct().select(*BAR_COLUMNS)


def crypto_bars(raw: DataFrame) -> DataFrame:
    """Typed daily crypto bars of every stored copy, with the member position
    ``pos``.  A series that is not an object gives no rows."""
    spark = configure(raw.sparkSession)
    docs = raw.select(
        F.col("id").alias("raw_id"),
        "symbol",
        "ingested_at",
        F.try_variant_get(parsed_document(raw), f'$["{CRYPTO_SERIES}"]', "variant").alias("series"),
    )
    members = docs.lateralJoin(spark.tvf.variant_explode(F.col("series").outer())).where(
        F.col("key").isNotNull()
    )
    cols = [F.col("raw_id"), F.col("symbol"), day_time("key").alias("ts")]
    cols += [number(member_text("value", field)).alias(name) for field, name in CRYPTO_FIELDS]
    cols += [F.col("ingested_at"), F.col("pos")]
    return members.select(*cols)


def stage_crypto_daily(raw: DataFrame) -> DataFrame:
    """Daily crypto bars in US dollars, one per stored document (copies of an id
    count once) and series date."""
    return crypto_bars(raw).distinct().drop("pos")


def overview_rows(raw: DataFrame) -> DataFrame:
    """Typed fundamentals of every stored copy whose document is an object with a
    non-empty text ``Symbol``."""
    configure(raw.sparkSession)
    doc = parsed_document(raw)
    docs = raw.select(
        F.col("id").alias("raw_id"),
        "ingested_at",
        F.try_variant_get(doc, '$["Symbol"]', "variant").alias("symbol_value"),
        doc.alias("doc"),
    )
    is_text_symbol = (F.schema_of_variant("symbol_value") == F.lit("STRING")) & (
        F.length(F.try_variant_get("symbol_value", "$", "string")) > 0
    )
    cols = [F.col("raw_id"), F.try_variant_get("symbol_value", "$", "string").alias("symbol")]
    cols += [member_text("doc", field).alias(name) for field, name in OVERVIEW_TEXT_FIELDS]
    cols += [number(member_text("doc", field)).alias(name) for field, name in OVERVIEW_NUMBER_FIELDS]
    cols += [F.col("ingested_at")]
    return docs.where(F.col("symbol_value").isNotNull() & is_text_symbol).select(*cols)


def stage_overview(raw: DataFrame) -> DataFrame:
    """Company fundamentals, one row per stored snapshot (copies of an id count once)."""
    return overview_rows(raw).distinct()


def quarantine_bad_bars(raw: DataFrame) -> DataFrame:
    """Every bar value present in a stored intraday document that cannot be typed.

    One row per (raw_id, bar_key, field): field 'key' when the member key is
    not a bar time, otherwise the bar field whose text is not a decimal (or
    overflows decimal(18,4)) or, for volume, not a whole number.  Missing
    fields and JSON nulls are not listed; array series are skipped."""
    members = intraday_members(raw).where(F.col("key").isNotNull())
    checks = [F.struct(F.lit("key").alias("field"), F.col("key").alias("raw_value"),
                       bar_time("key").isNotNull().alias("ok"))]
    for field, _ in BAR_FIELDS:
        text = member_text("value", field)
        checks.append(F.struct(F.lit(field).alias("field"), text.alias("raw_value"),
                               price(text).isNotNull().alias("ok")))
    vol_text = member_text("value", VOLUME_FIELD[0])
    checks.append(F.struct(F.lit(VOLUME_FIELD[0]).alias("field"), vol_text.alias("raw_value"),
                           whole_number(vol_text).isNotNull().alias("ok")))
    exploded = members.select("raw_id", "symbol", "interval", F.col("key").alias("bar_key"),
                              F.inline(F.array(*checks)))
    bad = exploded.where(F.col("raw_value").isNotNull() & ~F.col("ok"))
    return bad.select("raw_id", "symbol", "interval", "bar_key", "field", "raw_value").distinct()


# Reference SQL (DuckDB, over the stored tables registered as views under their
# own names) stating what the staging operators return; tests compare them.

# Stored documents once per id, the series member named by each row's interval
# (a repeated key keeps its last occurrence), and its typed members.
INTRADAY_BARS_CTE = """
docs AS (
    SELECT DISTINCT id AS raw_id, symbol, coalesce("interval", '1min') AS "interval", ingested_at,
           CASE WHEN json_valid(raw_data) THEN raw_data END AS doc
    FROM raw_intraday
),
series AS (
    SELECT d.raw_id, d.symbol, d."interval", d.ingested_at, j.value AS series
    FROM docs d, json_each(d.doc) j
    WHERE json_type(d.doc) = 'OBJECT' AND j.key = 'Time Series (' || d."interval" || ')'
    QUALIFY row_number() OVER (PARTITION BY d.raw_id, j.key ORDER BY j.id DESC) = 1
),
members AS (
    SELECT s.raw_id, s.symbol, s."interval", s.ingested_at,
           CASE WHEN json_type(s.series) = 'OBJECT' THEN m.key END AS bar_key, m.value AS bar,
           json_type(s.series) AS series_type
    FROM series s, json_each(s.series) m
    WHERE json_type(s.series) IN ('OBJECT', 'ARRAY')
    QUALIFY json_type(s.series) = 'ARRAY'
         OR row_number() OVER (PARTITION BY s.raw_id, m.key ORDER BY m.id DESC) = 1
),
bars AS (
    SELECT raw_id, symbol, "interval",
           CASE WHEN regexp_full_match(bar_key, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN TRY_CAST(bar_key AS TIMESTAMP) END AS ts,
           TRY_CAST(json_extract_string(bar, '$."1. open"') AS DECIMAL(18,4)) AS open_price,
           TRY_CAST(json_extract_string(bar, '$."2. high"') AS DECIMAL(18,4)) AS high_price,
           TRY_CAST(json_extract_string(bar, '$."3. low"') AS DECIMAL(18,4)) AS low_price,
           TRY_CAST(json_extract_string(bar, '$."4. close"') AS DECIMAL(18,4)) AS close_price,
           CASE WHEN regexp_full_match(json_extract_string(bar, '$."5. volume"'), '[+-]?[0-9]+')
                THEN TRY_CAST(json_extract_string(bar, '$."5. volume"') AS BIGINT) END AS volume,
           ingested_at
    FROM members
),
latest AS (
    SELECT * FROM bars WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, "interval", ts ORDER BY ingested_at DESC, raw_id DESC) = 1
)
"""

STG_INTRADAY_INTERVALS_SQL = "WITH " + INTRADAY_BARS_CTE + """
SELECT raw_id, symbol, "interval", ts, open_price, high_price, low_price, close_price, volume, ingested_at
FROM bars
"""

STG_INTRADAY_SQL = STG_INTRADAY_INTERVALS_SQL + """WHERE "interval" = '1min'
"""

LATEST_BARS_SQL = "WITH " + INTRADAY_BARS_CTE + """
SELECT raw_id, symbol, "interval", ts, open_price, high_price, low_price, close_price, volume, ingested_at
FROM latest
"""

QUARANTINE_BAD_BARS_SQL = "WITH " + INTRADAY_BARS_CTE + """,
checks AS (
    SELECT raw_id, symbol, "interval", bar_key, 'key' AS field, bar_key AS raw_value,
           regexp_full_match(bar_key, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           AND TRY_CAST(bar_key AS TIMESTAMP) IS NOT NULL AS ok
    FROM members WHERE series_type = 'OBJECT'
    UNION ALL
    SELECT raw_id, symbol, "interval", bar_key, f.field, json_extract_string(bar, '$."' || f.field || '"'),
           CASE WHEN f.field = '5. volume'
                THEN regexp_full_match(json_extract_string(bar, '$."' || f.field || '"'), '[+-]?[0-9]+')
                     AND TRY_CAST(json_extract_string(bar, '$."' || f.field || '"') AS BIGINT) IS NOT NULL
                ELSE TRY_CAST(json_extract_string(bar, '$."' || f.field || '"') AS DECIMAL(18,4)) IS NOT NULL END
    FROM members, (VALUES ('1. open'), ('2. high'), ('3. low'), ('4. close'), ('5. volume')) f(field)
    WHERE series_type = 'OBJECT'
)
SELECT raw_id, symbol, "interval", bar_key, field, raw_value
FROM checks WHERE raw_value IS NOT NULL AND NOT ok
"""

_NUMBER = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'"


def _number_sql(text: str) -> str:
    """DuckDB: numeric text as double, anything else null."""
    return f"CASE WHEN regexp_full_match({text}, {_NUMBER}) THEN TRY_CAST({text} AS DOUBLE) END"


def _field_sql(field: str) -> str:
    """DuckDB: the text of one member of a bar object."""
    return f"""json_extract_string(bar, '$."{field}"')"""


CRYPTO_BARS_CTE = """
docs AS (
    SELECT DISTINCT id AS raw_id, symbol, ingested_at,
           CASE WHEN json_valid(raw_data) THEN raw_data END AS doc
    FROM raw_crypto_daily
),
series AS (
    SELECT d.raw_id, d.symbol, d.ingested_at, j.value AS series
    FROM docs d, json_each(d.doc) j
    WHERE json_type(d.doc) = 'OBJECT' AND j.key = 'Time Series (Digital Currency Daily)'
    QUALIFY row_number() OVER (PARTITION BY d.raw_id, j.key ORDER BY j.id DESC) = 1
),
members AS (
    SELECT s.raw_id, s.symbol, s.ingested_at, m.key AS day_key, m.value AS bar
    FROM series s, json_each(s.series) m
    WHERE json_type(s.series) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY s.raw_id, m.key ORDER BY m.id DESC) = 1
),
crypto AS (
    SELECT raw_id, symbol,
           CASE WHEN regexp_full_match(day_key, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(TRY_CAST(day_key AS DATE) AS TIMESTAMP) END AS ts,
""" + "".join(
    f"           {_number_sql(_field_sql(field))} AS {name},\n" for field, name in CRYPTO_FIELDS
) + """           ingested_at
    FROM members
)
"""

STG_CRYPTO_DAILY_SQL = "WITH " + CRYPTO_BARS_CTE + """
SELECT raw_id, symbol, ts, open_usd, high_usd, low_usd, close_usd, volume, market_cap_usd, ingested_at FROM crypto
"""

_VALUE_TEXT = "(value ->> '$')"

OVERVIEW_CTE = """
docs AS (
    SELECT DISTINCT id AS raw_id, ingested_at, CASE WHEN json_valid(raw_data) THEN raw_data END AS doc
    FROM raw_overview
),
fields AS (
    SELECT d.raw_id, d.ingested_at, j.key, j.value, j.type
    FROM docs d, json_each(d.doc) j
    WHERE json_type(d.doc) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY d.raw_id, j.key ORDER BY j.id DESC) = 1
),
snapshots AS (
    SELECT raw_id, ingested_at,
           max(CASE WHEN key = 'Symbol' AND type = 'VARCHAR' THEN value ->> '$' END) AS symbol,
""" + "".join(
    f"           max(CASE WHEN key = '{field}' THEN value ->> '$' END) AS {name},\n"
    for field, name in OVERVIEW_TEXT_FIELDS
) + ",\n".join(
    f"           max(CASE WHEN key = '{field}' THEN {_number_sql(_VALUE_TEXT)} END) AS {name}"
    for field, name in OVERVIEW_NUMBER_FIELDS
) + """
    FROM fields GROUP BY raw_id, ingested_at
),
overview AS (
    SELECT raw_id, symbol, name, exchange, sector, industry, market_cap, pe_ratio, eps, dividend_yield,
           fifty_two_week_high, fifty_two_week_low, ingested_at
    FROM snapshots WHERE symbol IS NOT NULL AND length(symbol) > 0
)
"""

STG_OVERVIEW_SQL = "WITH " + OVERVIEW_CTE + "SELECT * FROM overview\n"
