"""Health panels over the kept hourly figures equal those over the whole log."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickline import schemas
from tickline.operators import hourly, monitoring
from tickline.plans.lakehouse import Lakehouse
from tickline.sources.tables import read_table
from tickline.streaming.monitoring import add_figures, read_figures, stream_monitoring


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_panels_equal_those_of_the_whole_log(spark, tmp_path, data):
    log = read_table(spark, data_dir(data), "ingest_log")
    lake = Lakehouse(spark, str(tmp_path))
    add_figures(lake, log, 0)
    figures = read_figures(lake).cache()
    newest = log.agg(F.max("ingested_at")).first()[0]

    def rows(df):
        return sorted(map(str, df.collect()))

    assert rows(hourly.last_ingestion(figures)) == rows(monitoring.last_ingestion(log))
    for as_of in (newest, newest.replace(minute=0, second=0, microsecond=0) - timedelta(hours=30)):
        fresh = hourly.data_freshness(figures, log, as_of)
        assert rows(fresh) == rows(monitoring.data_freshness(log, as_of))
        rate = hourly.success_rate(figures, log, as_of)
        assert rows(rate.select("total", "succeeded", "failed", "success_rate")) == rows(monitoring.success_rate_24h(log, as_of))
        by_feed = hourly.success_rate(figures, log, as_of, by_feed=True).select("data_type", "total", "succeeded", "failed", "success_rate")
        assert rows(by_feed) == rows(monitoring.success_rate_by_feed(log, as_of))


def test_copies_and_restarts_count_once(spark, tmp_path):
    log = read_table(spark, data_dir("sf0.01"), "ingest_log")
    lake, landing = Lakehouse(spark, str(tmp_path / "lake")), str(tmp_path / "landing")
    for part in (log.where("request_id % 3 = 0"), log.where("request_id % 3 <> 1"), log):  # later files repeat rows
        part.coalesce(1).write.mode("append").parquet(landing)
        stream_monitoring(lake, spark.readStream.schema(schemas.INGEST_LOG).parquet(landing), str(tmp_path / "progress"),
                          available_now=True).awaitTermination()
    whole = hourly.hourly_figures(log.distinct()).select(*hourly.FIGURES).drop("latency_seconds")
    found = read_figures(lake).drop("latency_seconds")
    assert found.exceptAll(whole).count() == whole.exceptAll(found).count() == 0
    before = sorted(map(str, found.collect()))
    add_figures(lake, log, 2)  # the last batch runs again
    assert sorted(map(str, read_figures(lake).drop("latency_seconds").collect())) == before
