"""tickline: market quote ingestion and daily OHLCV analytics on Apache Spark.

Raw quote documents (intraday equity bars, daily crypto bars, company
fundamentals) land whole in append-only bronze tables.  The library flattens
them into typed bars, keeps the newest version of every bar, rolls bars up into
daily open/high/low/close, volume and VWAP summaries, and reports on the
ingestion itself (outcomes, freshness, success rates, latency, recovery).

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark
SQL expressions, so batch jobs and Structured Streaming share the same code.

Packages:

* ``tickline.functions``: column expressions (JSON parsing, exact VWAP, redaction).
* ``tickline.sources``: table readers, file streams, live and replay transports.
* ``tickline.operators``: staging, newest versions, summaries, requests and
  responses, monitoring and data quality.
* ``tickline.plans``: jobs that write tables, and ``plans.jobs`` with one
  ``(spark, folder)`` entry point per query.
* ``tickline.streaming``: Structured Streaming jobs.
"""

from tickline.session import configure

__all__ = ["configure"]
