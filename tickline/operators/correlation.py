"""Which symbols move together.

The number of pairs grows with the square of the number of symbols, so pairs are never
joined minute by minute.  Symbols are dealt into blocks; every two blocks make a tile,
whose pairs are worked out together, a day at a time, by products of matrices.  A larger
market gives more tiles of the same size, not larger ones.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.operators.latest import latest_bars
from tickline.operators.staging import DEFAULT_INTERVAL, LATEST_BARS_SQL

# A task holds some twenty numbers for every pair of a tile, and each change is sent
# to as many tiles as there are blocks.
SYMBOLS_PER_BLOCK = 800
LEAST_BLOCKS = 8  # so that a small market is spread over several tasks, too
# Pairs compared minute by minute at once.
PAIRS_AT_ONCE = 1000


def minute_changes(raw: DataFrame) -> DataFrame:
    """(symbol, ts, change): the relative change of the close from the minute before.
    Missing minutes are not bridged."""
    closes = latest_bars(raw, [DEFAULT_INTERVAL]).where(
        (F.col("interval") == DEFAULT_INTERVAL) & F.col("close_price").isNotNull() & F.col("symbol").isNotNull()).select(
        "symbol", "ts", F.col("close_price").cast("double").alias("close"))
    # Each close meets the next one at that one's minute, so documents are parsed once.
    none = F.lit(None).cast("double")
    placed = closes.select("symbol", F.inline(F.array(
        F.struct("ts", "close", none.alias("earlier")),
        F.struct((F.col("ts") + F.expr("interval 1 minute")).alias("ts"), none.alias("close"), F.col("close").alias("earlier")))))
    met = placed.groupBy("symbol", "ts").agg(F.max("close").alias("close"), F.max("earlier").alias("earlier"))
    return met.where("close IS NOT NULL AND earlier <> 0").select("symbol", "ts", (F.col("close") / F.col("earlier") - 1).alias("change"))


def correlate_symbols(raw: DataFrame) -> DataFrame:
    """The correlation of the changes of every two symbols over the minutes in which
    both changed; null for a single minute or where one of them always changed alike."""
    second = F.hour("ts") * 3600 + F.minute("ts") * 60 + F.second("ts")
    days = minute_changes(raw).groupBy("symbol", F.unix_date(F.to_date("ts")).alias("day")).agg(
        F.collect_list(F.struct(second.alias("second"), "change")).alias("bars"))
    symbols = F.approx_count_distinct("symbol")
    blocks = raw.agg(F.greatest(F.lit(LEAST_BLOCKS), F.ceil(symbols / SYMBOLS_PER_BLOCK)).cast("int")).scalar()
    dealt = days.select("day", "symbol", F.col("bars.second").alias("seconds"), F.col("bars.change").alias("changes"),
                        F.pmod(F.xxhash64("symbol"), blocks).cast("int").alias("block"),
                        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    tiles = dealt.select(F.least("block", "other").alias("block_a"), F.greatest("block", "other").alias("block_b"),
                         "day", "block", "symbol", "seconds", "changes")
    pairs = tiles.repartition("block_a", "block_b").sortWithinPartitions("block_a", "block_b", "day").mapInArrow(
        _correlate_tiles, "one string, another string, minutes long, correlation double")
    return pairs.select(F.least("one", "another").alias("symbol_a"), F.greatest("one", "another").alias("symbol_b"), "minutes", "correlation")


def _correlate_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of each tile; rows come tile by tile, and day by day within a tile."""
    for (block_a, block_b), rows in groupby(_symbol_days(batches), key=itemgetter(0)):
        places_a: dict[str, int] = {}
        places_b = places_a if block_a == block_b else {}
        total = np.zeros((6, 0, 0))
        for _, day in groupby(rows, key=itemgetter(1)):
            bars = list(day)
            minutes = np.unique(np.concatenate([row[4] for row in bars]))
            a = [row for row in bars if row[2] == block_a]
            b = [row for row in bars if row[2] == block_b]
            at_a, at_b = ([places.setdefault(row[3], len(places)) for row in side] for places, side in ((places_a, a), (places_b, b)))
            total = np.pad(total, ((0, 0), (0, len(places_a) - total.shape[1]), (0, len(places_b) - total.shape[2])))
            if a and b:
                at = np.ix_(range(len(total)), at_a, at_b)
                total[at] = _combined(total[at], _day_moments(*_matrix(a, minutes), *_matrix(b, minutes)))
        n, _, _, spread_a, spread_b, both = total
        one, another = np.nonzero(np.triu(n, 1) if block_a == block_b else n)
        n, spread_a, spread_b, both = (m[one, another] for m in (n, spread_a, spread_b, both))
        varied = (spread_a > 0) & (spread_b > 0)
        correlation = np.clip(both / np.where(varied, np.sqrt(spread_a) * np.sqrt(spread_b), 1), -1, 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(places_a), pa.string()).take(pa.array(one)), pa.array(list(places_b), pa.string()).take(pa.array(another)),
             pa.array(n.astype(np.int64)), pa.array(correlation, mask=~varied)],
            names=["one", "another", "minutes", "correlation"])


def _symbol_days(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(tile, day, block, symbol, seconds, changes) for each row."""
    for batch in batches:
        block_a, block_b, day, block, symbol = (batch.column(n).to_pylist() for n in range(5))
        seconds, changes = batch.column(5), batch.column(6)
        lists = [(c.offsets.to_numpy(), c.values.to_numpy()) for c in (seconds, changes)]
        for n in range(batch.num_rows):
            yield ((block_a[n], block_b[n]), day[n], block[n], symbol[n], *(values[ends[n]:ends[n + 1]] for ends, values in lists))


def _matrix(rows: list[tuple], minutes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The changes of each row's symbol at ``minutes``, 0 where it has none, and 1 where it has one."""
    changes, known = np.zeros((2, len(rows), len(minutes)))
    for n, row in enumerate(rows):
        at = np.searchsorted(minutes, row[4])
        changes[n, at], known[n, at] = row[5], 1
    return changes, known


def _day_moments(x: np.ndarray, in_x: np.ndarray, y: np.ndarray, in_y: np.ndarray) -> np.ndarray:
    """For every row of ``x`` with every row of ``y``, over the minutes known in both: their
    number, both means, both sums of squared deviations, and the sum of their products."""
    n, sum_x, sum_y = in_x @ in_y.T, x @ in_y.T, in_x @ y.T
    squares_x, squares_y = (x * x) @ in_y.T, in_x @ (y * y).T
    mean_x, mean_y = sum_x / np.maximum(n, 1), sum_y / np.maximum(n, 1)
    moments = np.stack([n, mean_x, mean_y, squares_x - mean_x * sum_x, squares_y - mean_y * sum_y, x @ y.T - mean_x * sum_y])
    moments[3:, n < 2] = 0
    # Differences of nearly equal sums have few right digits: such pairs are taken minute by minute.
    unsure = np.argwhere((n > 1) & ((moments[3] < squares_x / 100) | (moments[4] < squares_y / 100)))
    for low in range(0, len(unsure), PAIRS_AT_ONCE):
        i, j = unsure[low:low + PAIRS_AT_ONCE].T
        shared = (in_x[i] * in_y[j]) > 0
        (mean_x, off_x), (mean_y, off_y) = _deviations(x[i], shared), _deviations(y[j], shared)
        moments[1:, i, j] = mean_x, mean_y, (off_x * off_x).sum(1), (off_y * off_y).sum(1), (off_x * off_y).sum(1)
    return moments


def _deviations(values: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's mean over its shared minutes and the deviations from it, exactly 0 for equal values."""
    low, high = np.where(shared, values, np.inf).min(1), np.where(shared, values, -np.inf).max(1)
    mean = np.clip(np.where(shared, values, 0).sum(1) / shared.sum(1), low, high)
    return mean, np.where(shared, values - mean[:, None], 0)


def _combined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The moments (see ``_day_moments``) of two sets of minutes taken together."""
    n = a[0] + b[0]
    share = b[0] / np.maximum(n, 1)
    apart_x, apart_y = b[1] - a[1], b[2] - a[2]
    weight = a[0] * share
    return np.stack([n, a[1] + apart_x * share, a[2] + apart_y * share, a[3] + b[3] + apart_x * apart_x * weight,
                     a[4] + b[4] + apart_y * apart_y * weight, a[5] + b[5] + apart_x * apart_y * weight])


# Tiles are worked out in Python workers; shipping this module's code with the
# task means executors need PySpark only, not an installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# Reference SQL (DuckDB).
CORRELATE_SYMBOLS_SQL = f"""
WITH closes AS (
    SELECT symbol, ts, CAST(close_price AS DOUBLE) AS c FROM ({LATEST_BARS_SQL}) WHERE "interval" = '1min' AND close_price IS NOT NULL
),
changes AS (
    SELECT n.symbol, n.ts, n.c / e.c - 1 AS change
    FROM closes n JOIN closes e ON e.symbol = n.symbol AND e.ts = n.ts - INTERVAL 1 MINUTE WHERE e.c <> 0
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS minutes,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change) END AS correlation
FROM changes a JOIN changes b ON a.ts = b.ts AND a.symbol < b.symbol GROUP BY ALL
"""
