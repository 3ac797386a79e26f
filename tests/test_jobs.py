"""Table-writing jobs: reruns add nothing, incremental and streaming builds equal
the full rebuild, and layers are created idempotently."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickline.operators.latest import latest_bars
from tickline.operators.staging import BAR_COLUMNS, quarantine_bad_bars, stage_crypto_daily, stage_intraday, stage_overview
from tickline.operators.summary import daily_summary
from tickline.plans import  models
from tickline.plans.lakehouse import TABLES, Lakehouse
from tickline.sources.tables import read_table, stream_table
from tickline.streaming import bars as stream_bars
from tickline.streaming import ingest as stream_ingest


@pytest.fixture
def folder():
    return data_dir("sf0.01")


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_upserts_equal_full_rebuild(spark, tmp_path, folder):
    raw = read_table(spark, folder, "raw_intraday")
    lo, hi = raw.select(F.min("ingested_at"), F.max("ingested_at")).first()
    cutoff = lo + (hi - lo) / 3
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    models.initial_build(lake, raw.where(F.col("ingested_at") < F.lit(cutoff)))
    later = raw.where(F.col("ingested_at") >= F.lit(cutoff))
    models.upsert(lake, later)
    assert bag(models.read_bars(lake)) == bag(latest_bars(raw))
    assert bag(models.read_summary(lake)) == bag(daily_summary(raw))
    models.upsert(lake, later)
    assert bag(models.read_summary(lake)) == bag(daily_summary(raw))


def test_streaming_equals_batch_across_restart(spark, tmp_path, folder):
    raw = read_table(spark, folder, "raw_intraday")
    landing = tmp_path / "landing"
    # the stored table cut into two landed files: newer documents first, older ones later
    lo, hi = raw.select(F.min("ingested_at"), F.max("ingested_at")).first()
    mid = lo + (hi - lo) / 2
    raw.where(F.col("ingested_at") >= F.lit(mid)).coalesce(1).write.parquet(str(landing / "part1"))
    raw.where(F.col("ingested_at") < F.lit(mid)).coalesce(1).write.parquet(str(landing / "part2"))
    (landing / "drop").mkdir()
    files = sorted((landing / "part1").glob("*.parquet")) + sorted((landing / "part2").glob("*.parquet"))
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    checkpoint = str(tmp_path / "checkpoint")
    files[0].rename(landing / "drop" / "raw_intraday-1.parquet")
    stream_bars.stream_daily_summary(lake, stream_table(spark, str(landing / "drop"), "raw_intraday"),
                                     checkpoint, available_now=True).awaitTermination()
    files[1].rename(landing / "drop" / "raw_intraday-2.parquet")
    stream_bars.stream_daily_summary(lake, stream_table(spark, str(landing / "drop"), "raw_intraday"),
                                     checkpoint, available_now=True).awaitTermination()
    assert bag(models.read_bars(lake)) == bag(latest_bars(raw))
    assert bag(models.read_summary(lake)) == bag(daily_summary(raw))


def forget_layers(spark):
    """Drops the catalog entries that other tests' deployments left."""
    for table, (namespace, *_) in TABLES.items():
        spark.sql(f"DROP TABLE IF EXISTS {namespace}.{table}")


def test_create_layers_is_idempotent(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    first = sorted(lake.create_layers().collect())
    second = sorted(lake.create_layers().collect())
    assert first == second and len(first) == 6
    assert spark.catalog.tableExists("raw.raw_intraday") and spark.catalog.tableExists("transformed.fct_market_summary")


@pytest.mark.parametrize("managed", [True, False])
def test_existing_catalog_tables_survive(spark, tmp_path, folder, managed):
    """A table of the same name, managed or elsewhere, keeps its place and its rows."""
    spark.sql("CREATE DATABASE IF NOT EXISTS raw")
    spark.sql("DROP TABLE IF EXISTS raw.raw_intraday")
    writer = spark.range(3).write
    (writer if managed else writer.option("path", str(tmp_path / "own"))).saveAsTable("raw.raw_intraday")
    try:
        for root in ("first", "first", "second"):
            lake = Lakehouse(spark, str(tmp_path / root))
            lake.create_layers()
            models.refresh_models(lake, read_table(spark, folder, "raw_intraday"))
            assert spark.table("raw.raw_intraday").count() == 3
            assert models.read_summary(lake).count() > 0
    finally:
        spark.sql("DROP TABLE raw.raw_intraday")


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_files_and_folders_of_parts(spark, tmp_path, folder, parts):
    raw = read_table(spark, folder, "raw_intraday")
    raw.repartition(parts).write.parquet(str(tmp_path / "in" / "raw_intraday.parquet"))
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    stream_bars.stream_daily_summary(lake, stream_table(spark, str(tmp_path / "in"), "raw_intraday"),
                                     str(tmp_path / "checkpoint"), available_now=True).awaitTermination()
    assert bag(models.read_bars(lake)) == bag(latest_bars(raw)) and models.read_bars(lake).count() > 0
    assert bag(models.read_summary(lake)) == bag(daily_summary(raw))


def test_stream_stores_the_resolved_document_and_finds_late_requests(spark, tmp_path):
    from tickline import schemas
    from tests.helpers import utc

    lake, t = Lakehouse(spark, str(tmp_path / "lake")), utc(2026, 3, 16)
    posted, landing = [1], tmp_path / "landing"

    def requests():
        return spark.createDataFrame([(i, None, t, ["ZQX"], "overview", None) for i in posted], schemas.INGEST_REQUESTS)

    def land(*rows):  # (request_id, attempt, status, body), made up for the test
        spark.createDataFrame([(r, 0, "ZQX", "overview", None, a, t, t, s, b, None) for r, a, s, b in rows],
                              schemas.FETCH_RESPONSES).coalesce(1).write.mode("append").parquet(str(landing))
        stream_ingest.stream_ingest(lake, requests, spark.readStream.schema(schemas.FETCH_RESPONSES).parquet(str(landing)), t,
                                    str(tmp_path / "progress"), available_now=True).awaitTermination()
        return sorted(r["raw_data"] for r in lake.read("raw_overview").collect())

    assert land((1, 3, 200, '{"n":3}'), (2, 1, 200, '{"n":9}')) == []  # attempts are missing; request 2 is not posted
    posted.append(2)
    assert land((1, 2, 200, '{"n":2}'), (1, 1, 500, "x")) == ['{"n":2}', '{"n":9}']
    assert land((1, 1, 500, "x"), (2, 1, 200, '{"n":9}')) == ['{"n":2}', '{"n":9}']  # copies change nothing
    log = stream_ingest.current_log(lake, requests(), t).collect()
    assert len(log) == lake.read("ingest_log").count() == 2 and all(r["loaded"] for r in log)


def test_upsert_adds_bars_and_rewrites_summaries_of_touched_dates(spark, tmp_path, folder):
    raw = read_table(spark, folder, "raw_intraday")
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    models.initial_build(lake, raw)
    newest = raw.select(F.max("ingested_at")).first()[0]
    late = raw.where(F.col("ingested_at") >= F.lit(newest.replace(hour=0, minute=0, second=0, microsecond=0)))

    def files(table):
        root = tmp_path / "lake" / "transformed" / table
        return {p.parent.name + "/" + p.name: p.stat().st_mtime_ns for p in root.glob("trade_date=*/*.parquet")}

    bars, summaries = files("bar_versions"), files("fct_market_summary")
    touched = {f"trade_date={d}" for d in models.upsert(lake, late)}
    kept = {k: v for k, v in summaries.items() if k.split("/")[0] not in touched}
    assert touched and kept and kept.items() <= files("fct_market_summary").items()
    after = files("bar_versions")
    assert bars.items() <= after.items()
    added = [str(tmp_path / "lake" / "transformed" / "bar_versions" / name) for name in after.keys() - bars.keys()]
    assert {name.split("/")[0] for name in after.keys() - bars.keys()} == touched
    assert bag(spark.read.parquet(*added).select(*BAR_COLUMNS)) == bag(latest_bars(late))
    assert bag(models.read_summary(lake)) == bag(daily_summary(raw))


def test_compacting_keeps_the_newest_versions(spark, tmp_path, folder):
    forget_layers(spark)
    raw = read_table(spark, folder, "raw_intraday")
    lo, hi = raw.select(F.min("ingested_at"), F.max("ingested_at")).first()
    late = raw.where(F.col("ingested_at") >= F.lit(lo + (hi - lo) / 2))
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    assert models.compact_bars(lake) == []
    lake.create_layers()
    models.initial_build(lake, raw)
    touched = models.upsert(lake, late)
    bars = bag(latest_bars(raw))
    assert models.compact_bars(lake) == []
    assert lake.read("bar_versions").count() > sum(bars.values()) == spark.table("transformed.intraday_bars").count()
    assert set(touched) <= set(models.compact_bars(lake, small_files=1))
    assert lake.read("bar_versions").count() == sum(bars.values())
    assert bag(models.read_bars(lake)) == bars == bag(spark.table("transformed.intraday_bars").select(*BAR_COLUMNS))


def test_a_stream_compacts_its_bars(spark, tmp_path, folder, monkeypatch):
    raw = read_table(spark, folder, "raw_intraday")
    for part in range(4):
        raw.where(F.col("id") % 4 == part).coalesce(1).write.mode("append").parquet(str(tmp_path / "in" / "raw_intraday.parquet"))
    seen = []
    monkeypatch.setattr(stream_bars, "compact_bars", lambda lake: seen.append(models.compact_bars(lake, small_files=1)))
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    documents = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in" / "raw_intraday.parquet"))
    stream_bars.stream_bars(lake, documents, str(tmp_path / "checkpoint"), available_now=True, compact_every=2).awaitTermination()
    assert len(seen) == 2 and all(seen)
    assert lake.read("bar_versions").count() == latest_bars(raw).count()
    assert bag(models.read_bars(lake)) == bag(latest_bars(raw))


def test_contract_report_on_the_stored_summary(spark, tmp_path, folder):
    from tickline.operators.quality import quality_contracts

    raw = read_table(spark, folder, "raw_intraday")
    crypto, overview = read_table(spark, folder, "raw_crypto_daily"), read_table(spark, folder, "raw_overview")
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    models.refresh_models(lake, raw)
    stored = quality_contracts(raw, crypto, overview, summary=models.read_summary(lake))
    assert bag(stored) == bag(quality_contracts(raw, crypto, overview))


def test_reattaching_a_deployment_sees_its_data(spark, tmp_path, folder):
    forget_layers(spark)
    root = str(tmp_path / "lake")
    first = Lakehouse(spark, root)
    models.initial_build(first, read_table(spark, folder, "raw_intraday"))
    spark.sql("DROP TABLE IF EXISTS transformed.fct_market_summary")
    again = Lakehouse(spark, root)
    again.create_layers()
    assert spark.table("transformed.fct_market_summary").count() == models.read_summary(first).count() > 0
    assert spark.table("transformed.intraday_bars").count() == models.read_bars(first).count() > 0
