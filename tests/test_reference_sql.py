"""Every query with a reference SQL statement returns the same rows as DuckDB
running that statement over the same stored tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_close_rows, data_dir, duck
from tickline.operators import (
    correlation, history, market, quota, summary,
)
from tickline.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_coin_periods_match_reference_sql(spark, folder):
    path = data_dir(folder)
    assert_close_rows(jobs.crypto_daily_summary(spark, path), market.CRYPTO_DAILY_SUMMARY_SQL, path,
                      ["symbol", "period", "period_end"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sectors_match_reference_sql(spark, folder):
    path = data_dir(folder)
    assert_close_rows(jobs.sector_performance(spark, path), history.SECTOR_PERFORMANCE_SQL, path, ["sector", "trade_date"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_correlations_match_reference_sql(spark, folder):
    """A correlation is a quotient of small sums, so fewer digits agree."""
    path = data_dir(folder)
    columns, rows = duck(correlation.CORRELATE_SYMBOLS_SQL, path)
    result = jobs.correlate_symbols(spark, path)
    assert result.columns == columns
    found = {tuple(r[:3]): r[3] for r in result.collect()}
    assert found.keys() == {r[:3] for r in rows} and found
    for *key, expected in rows:
        assert found[tuple(key)] == (expected if expected is None else pytest.approx(expected, abs=1e-9)), key
