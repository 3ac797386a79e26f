"""Exact close-weighted VWAP.

Dividing two decimal sums in Spark yields a quotient already rounded to six
places, so rounding that to four places rounds twice (closes of 1.0000 x 501
and 1.0001 x 499 would give 1.0001).  Instead the numerator is kept as an
exact integer count of 1/10000 units and the division rounds once, half up,
in integer arithmetic: q = (2|N| + |V|) div (2|V|), with the sign restored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickline.schemas import PRICE

PRICE_UNITS = 10_000


def weighted_close_units(close: str = "close_price", volume: str = "volume") -> Column:
    """close x volume in 1/10000 units as an exact decimal(38,0); null unless both are present."""
    c, v = F.col(close), F.col(volume)
    units = (c * F.lit(PRICE_UNITS)).cast("decimal(38,0)") * v.cast("decimal(20,0)")
    return F.when(c.isNotNull() & v.isNotNull(), units.cast("decimal(38,0)"))


def exact_vwap(weighted_sum: str, volume_sum: str) -> Column:
    """Round-once-half-up VWAP from the sum of :func:`weighted_close_units` and the
    volume sum; null when the volume sum is 0 or null."""
    n, v = weighted_sum, volume_sum
    quotient = f"((2 * abs({n}) + abs({v})) div (2 * abs({v})))"
    signed = f"CASE WHEN ({n} < 0) <> ({v} < 0) THEN -{quotient} ELSE {quotient} END"
    return F.expr(
        f"CASE WHEN {v} IS NULL OR {v} = 0 THEN NULL "
        f"ELSE CAST(CAST({signed} AS DECIMAL(22,0)) * 0.0001BD AS DECIMAL(18,4)) END"
    ).cast(PRICE)
