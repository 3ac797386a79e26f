"""Reading exported tables (``<folder>/<table>.parquet``) with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickline.operators.parallel import spread_for_parsing
from tickline.schemas import SOURCE_TABLES
from tickline.session import configure

# Tables whose rows carry JSON documents that the operators parse.
# Worth setting on one machine, where a table may be a single file; off by default,
# as on a large cluster it shuffles whole documents.
SPREAD_SMALL_SCANS = "spark.tickline.spreadSmallScans"
DOCUMENT_TABLES = ("raw_intraday", "raw_crypto_daily", "raw_overview", "fetch_responses")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, spread: bool = True) -> DataFrame:
    """Scan one exported table.  Column pruning and filter pushdown reach the
    Parquet reader.  Where the session sets ``spark.tickline.spreadSmallScans`` to
    true, tables of JSON documents are spread over all cores before parsing (see
    ``spread_for_parsing``); ``spread=False`` skips that for reads that do not parse."""
    configure(spark)
    scan = spark.read.schema(SOURCE_TABLES[name]).parquet(table_path(folder, name))
    wanted = spark.conf.get(SPREAD_SMALL_SCANS, "false") == "true"
    return spread_for_parsing(scan) if wanted and spread and name in DOCUMENT_TABLES else scan


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table as a file stream.  ``<name>*.parquet`` in the export folder is
    watched: single files, and folders of part files whatever the parts are
    called.  ``max_files_per_trigger`` bounds one micro-batch."""
    configure(spark)
    reader = spark.readStream.schema(SOURCE_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")
