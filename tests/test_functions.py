"""Column functions on edge values, checked against plain Python."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal
from pyspark.sql import types as T

from tickline.functions import bar_time, day_time, exact_vwap, number, whole_number


def _python_vwap(units: int, volume: int):
    if volume == 0:
        return None
    return (Decimal(units) / Decimal(volume) / Decimal(10000)).quantize(Decimal("0.0001"), ROUND_HALF_UP)


def test_exact_vwap_rounds_once_half_up(spark):
    rng = random.Random(7)
    # a VWAP lies between the smallest and largest close, so |n| < v * 10**18 (closes fit decimal(18,4))
    cases = [(0, 5), (5, 0), (15, 2), (-15, 2), (15, -2), (-15, -2), (10001 * 499 + 10000 * 501, 1000),
             (10**29 + 1, 10**12), (-(10**29) - 5, 10**12)]
    for _ in range(200):
        v = rng.randint(1, 10**9)
        cases.append((rng.randint(-v * 10**17, v * 10**17), v))
    schema = T.StructType([T.StructField("n", T.DecimalType(38, 0)), T.StructField("v", T.LongType())])
    df = spark.createDataFrame([(Decimal(n), v) for n, v in cases], schema)
    got = [r[0] for r in df.select(exact_vwap("n", "v")).collect()]
    assert got == [_python_vwap(n, v) for n, v in cases]


def test_text_parsing(spark):
    keys = ["2026-03-16 09:30:00", "2026-03-16 9:30:00", "2026-03-16", "2026-02-30 09:30:00", "junk",
            "2026-03-16 09:30:00\n", " 2026-03-16 09:30:00", None]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r[0] for r in df.select(bar_time("k")).collect()]
    assert got[0] is not None and got[0].strftime("%Y-%m-%d %H:%M:%S") == keys[0]
    assert got[1:] == [None] * (len(keys) - 1)
    days = [r[0] for r in df.select(day_time("k")).collect()]
    assert days[2] is not None and days[2].strftime("%Y-%m-%d %H:%M") == "2026-03-16 00:00"
    assert [d for i, d in enumerate(days) if i != 2] == [None] * (len(keys) - 1)
    texts = ["12", "-3.5", "1e3", ".5", "None", "-", "", "NaN", "Infinity", "1.5d", "0x10", "12.67"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    numbers = [r[0] for r in df.select(number("t")).collect()]
    assert numbers == [12.0, -3.5, 1000.0, 0.5, None, None, None, None, None, None, None, 12.67]
    wholes = [r[0] for r in df.select(whole_number("t")).collect()]
    assert wholes[0] == 12 and wholes[-1] is None and wholes[1] is None


def test_spread_only_when_a_scan_has_fewer_splits_than_cores(spark, tmp_path):
    from tickline.operators.parallel import spread_for_parsing

    cores = spark.sparkContext.defaultParallelism
    spark.range(1000).coalesce(1).write.parquet(str(tmp_path / "one"))
    spark.range(1000).repartition(cores * 2).write.parquet(str(tmp_path / "many"))
    one = spark.read.parquet(str(tmp_path / "one"))
    many = spark.read.parquet(str(tmp_path / "many"))
    assert spread_for_parsing(one).rdd.getNumPartitions() == 2 * cores
    assert spread_for_parsing(many) is many


def test_only_whole_json_texts_are_documents(spark):
    from tickline.functions import json_document

    good = ['{"a":1}', " [1, 2] ", "null", '"x"', "7", '{"a":{"b":[]}}', "{}"]
    bad = ["200 OK", '{"a":1} trailing text', '{"a":1}{"Note":2}', '{"a":1},{"b":2}', "1],[2", "", "<html>", '{"a":', None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select(json_document("t").isNotNull()).collect()
    assert [r[0] for r in rows] == [True] * len(good) + [False] * len(bad)


def test_typed_values_have_no_blanks_around_them(spark):
    from tickline.functions.parsing import price, whole_number

    rows = spark.createDataFrame([("12",), (" 12 ",), ("12\n",)], "t string").select(price("t"), whole_number("t")).collect()
    assert [tuple(x is not None for x in r) for r in rows] == [(True, True), (False, False), (False, False)]
