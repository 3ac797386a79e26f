"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickline.session import new_run_dir

# Lets Spark delete the shuffle files of a query when the query has ended.
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """``rows`` written to the shared folder and read back: later steps neither
    repeat the work nor depend on executors that may be lost.  The shuffle files
    behind them are released, so a job holds those of one step at a time.  Steps that
    each read the rows with one value of a column have the table parted ``by`` it."""
    conf = rows.sparkSession.conf
    path, before = new_run_dir(rows.sparkSession, name), conf.get(RELEASE_SHUFFLES, "false")
    conf.set(RELEASE_SHUFFLES, "true")
    try:
        rows.write.parquet(path, partitionBy=by)
    finally:
        conf.set(RELEASE_SHUFFLES, before)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
