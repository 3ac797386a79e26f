"""Table layout of one deployment: the ``raw`` and ``transformed`` namespaces.

Tables are Parquet folders under a root path (a shared file system or object
store), partitioned by ``ingest_date`` (bronze, log) or ``trade_date`` (bars,
summary), so incremental jobs prune and rewrite single partitions.  Reads and
writes go through the paths; the catalog entries created by
:meth:`Lakehouse.create_layers` make the same tables visible to SQL users.

An optional *seed* folder holds previously exported tables (``<name>.parquet``)
that count as already stored rows; it is only ever read.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickline import schemas
from tickline.session import configure
from tickline.sources.tables import read_table

RAW = "raw"
TRANSFORMED = "transformed"

BRONZE_TABLES = ("raw_intraday", "raw_crypto_daily", "raw_overview")

# name -> (namespace, schema, partition column)
TABLES = {
    "raw_intraday": (RAW, schemas.BRONZE, "ingest_date"),
    "raw_crypto_daily": (RAW, schemas.BRONZE, "ingest_date"),
    "raw_overview": (RAW, schemas.BRONZE, "ingest_date"),
    "ingest_log": (RAW, schemas.STORED_LOG, "ingest_date"),
    "bar_versions": (TRANSFORMED, schemas.STORED_BAR, "trade_date"),
    "fct_market_summary": (TRANSFORMED, schemas.DAILY_SUMMARY, "trade_date"),
}

# The bar table as SQL users see it.  trade_date is part of the key, so that a filter on
# it reaches the partitions.
CURRENT_BARS_VIEW = f"""
CREATE VIEW IF NOT EXISTS {TRANSFORMED}.intraday_bars AS
SELECT * EXCEPT (version) FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_date, symbol, interval, ts ORDER BY ingested_at DESC, raw_id DESC) AS version
    FROM {TRANSFORMED}.bar_versions)
WHERE version = 1"""

# Job records kept beside the layer tables: model test results,
# failure gates of scheduled runs and the recovery queue.
RECORDS = {
    "model_tests": TRANSFORMED,
    "current_crypto_bars": TRANSFORMED,
    "current_overview": TRANSFORMED,
    "run_gates": RAW,
    "recovery_queue": RAW,
    "bronze_id_marks": RAW,
    "ingest_rejections": RAW,
    "ingest_state": RAW,
}


def empty_frame(spark: SparkSession, schema: T.StructType | str) -> DataFrame:
    """An empty DataFrame with no partitions (a local empty list would start a
    Python task per core just to produce nothing)."""
    return spark.createDataFrame(spark.sparkContext.emptyRDD(), schema)


def literal_rows(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A few literal rows built inside the JVM (no Python task per core)."""
    if not rows:
        return empty_frame(spark, schema)
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)])
               for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def utc_datetime(value: datetime | str) -> datetime:
    """A timezone-aware UTC datetime; naive values and ISO text are read as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def utc_date(value: datetime | str) -> date:
    return utc_datetime(value).date()


def instant_literal(value: datetime | str):
    """A Spark timestamp literal for a UTC instant (session time zone is UTC)."""
    naive = utc_datetime(value).replace(tzinfo=None)
    return F.lit(naive.isoformat(sep=" ")).cast("timestamp")


class Lakehouse:
    """Paths, reads and layer DDL of one deployment rooted at ``root``."""

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self.seed = seed
        self.registered: set[str] = set()

    def path(self, table: str) -> str:
        if table in BRONZE_TABLES:
            return f"{self.bronze_root}/target_table={table}"
        namespace = TABLES[table][0] if table in TABLES else RECORDS.get(table, "state")
        return f"{self.root}/{namespace}/{table}"

    @property
    def bronze_root(self) -> str:
        """The three bronze tables are the ``target_table`` partitions of one
        dataset, so one write job appends to all of them."""
        return f"{self.root}/{RAW}/bronze"

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """Stored rows written by this deployment (empty when none yet)."""
        schema = schema or TABLES[table][1]
        try:
            return self.spark.read.schema(schema).parquet(self.path(table))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
            return empty_frame(self.spark, schema)

    def exists(self, table: str) -> bool:
        """Whether the table's folder exists (a metadata listing, no data read)."""
        try:
            self.spark.read.schema(TABLES[table][1]).parquet(self.path(table))
            return True
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return False
            raise

    def exists_path(self, table: str) -> bool:
        """Whether a table folder exists, for tables without a fixed layer schema."""
        try:
            self.spark.read.parquet(self.path(table))
            return True
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return False
            raise

    def stored_bronze(self, table: str) -> DataFrame:
        """Bronze rows written here plus those of the seed export, if any."""
        rows = self.read(table).select("id", "symbol", "interval", "raw_data", "ingested_at")
        if self.seed:
            seed = read_table(self.spark, self.seed, table, spread=False)
            if "interval" not in seed.columns:
                seed = seed.withColumn("interval", F.lit(None).cast("string"))
            rows = rows.unionByName(seed.select("id", "symbol", "interval", "raw_data", "ingested_at"))
        return rows

    def stored_log(self) -> DataFrame:
        """Ingest-log rows written here plus those of the seed export, if any."""
        rows = self.read("ingest_log").drop("ingest_date")
        if self.seed:
            rows = rows.unionByName(read_table(self.spark, self.seed, "ingest_log", spread=False))
        return rows

    def create_layers(self) -> DataFrame:
        """Create both namespaces, all tables and the view ``intraday_bars`` if missing
        (idempotent) and return (namespace, table_name, location) of every table.  A catalog table
        of the same name that lies elsewhere is left alone; this deployment then
        works through its paths only."""
        spark = self.spark
        for namespace in (RAW, TRANSFORMED):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{self.root}/{namespace}'")
        created = []
        for table, (namespace, schema, partition) in TABLES.items():
            name = f"{namespace}.{table}"
            location = self.path(table)
            if spark.catalog.tableExists(name) and self._location(name) != location.rstrip("/"):
                created.append((namespace, table, location))
                continue
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
                f"PARTITIONED BY ({partition}) LOCATION '{location}'"
            )
            if self.exists(table):
                # re-attaching a deployment that already holds data
                spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
            self.registered.add(table)
            created.append((namespace, table, location))
        if "bar_versions" in self.registered:
            spark.sql(CURRENT_BARS_VIEW)
        listing = T.StructType([T.StructField(n, T.StringType()) for n in ("namespace", "table_name", "location")])
        return literal_rows(spark, created, listing)

    def publish(self, table: str, values=None) -> None:
        """Make partitions written by path visible through the catalog table, if
        this deployment registered its layers: the given partition values, or
        every partition found (after a full rewrite)."""
        if table not in self.registered:
            return
        namespace, _, partition = TABLES[table]
        name = f"{namespace}.{table}"
        if values is None:
            self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        else:
            specs = " ".join(f"PARTITION ({partition} = '{v}')" for v in values)
            if specs:
                self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {specs}")
        self.spark.catalog.refreshTable(name)

    def _location(self, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
        if not rows:
            return ""
        location = rows[0]["data_type"].rstrip("/")
        if location.startswith("file:") and not self.root.startswith("file:"):
            return location[len("file:"):]
        return location

    def overwrite_partitions(self, rows: DataFrame, table: str, partition: str | None = None) -> None:
        """Replace exactly the partitions present in ``rows`` (dynamic overwrite).
        ``rows`` must not read the partitions it replaces; callers checkpoint first."""
        partition = partition or TABLES[table][2]
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition).parquet(self.path(table)))

    def append(self, rows: DataFrame, table: str, partition: str | None = None) -> None:
        rows.write.mode("append").partitionBy(partition or TABLES[table][2]).parquet(self.path(table))
