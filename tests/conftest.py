"""Shared fixtures.  TEST_DATA_DIR names the folder holding sf0.001, sf0.01,
sf0.1 and odd; it has no default."""

from __future__ import annotations

import os
import time
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["raw_intraday", "raw_crypto_daily", "raw_overview", "ingest_requests", "fetch_responses",
          "ingest_log", "watchlist", "tick_responses"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tickline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(checkpoints))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def norm(value):
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, Decimal):
        return value.normalize()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def as_bag(columns: list[str], rows) -> Counter:
    return Counter(tuple(norm(row[i]) for i in range(len(columns))) for row in rows)


def assert_close_rows(spark_df, sql: str, folder: str, keys: list[str]) -> None:
    """Like :func:`assert_same_rows` for sums of doubles, whose last digits depend on the order of adding."""
    columns, expected = duck(sql, folder)
    assert spark_df.columns == columns
    at = [columns.index(key) for key in keys]
    got = {tuple(row[i] for i in at): tuple(row) for row in spark_df.collect()}
    assert len(got) == len(expected) and spark_df.count() == len(expected)
    for row in expected:
        for mine, theirs in zip(got[tuple(row[i] for i in at)], row):
            assert mine == (pytest.approx(theirs, rel=1e-12) if isinstance(theirs, float) else theirs), row


def assert_same_rows(spark_df, sql: str, folder: str) -> None:
    columns, expected = duck(sql, folder)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in columns]
    got = as_bag(spark_df.columns, spark_df.collect())
    want = as_bag(columns, expected)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
