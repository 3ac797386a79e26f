"""Spreading CPU-heavy row work over the cluster.

Parsing quote documents costs far more than reading them.  A large table scans
into many more splits than there are cores, so parsing runs fully parallel in
the scan stage.  A small table (or one stored as a few large row groups) may
scan into fewer splits than cores; then the rows are first spread evenly, a
shuffle that is cheap exactly because the input is small relative to the
cluster.  Streaming frames are left alone: micro-batches are spread in
``foreachBatch``, where they are ordinary frames.

Apply it to a plain file scan (optionally filtered or projected): counting a
scan's splits only lists files, whereas counting the partitions of a plan
with a shuffle or a broadcast would run those stages.  Filters and column
pruning applied afterwards still reach the Parquet reader below the spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_for_parsing(rows: DataFrame) -> DataFrame:
    """``rows`` repartitioned round-robin into two tasks per core when its scan
    would use fewer tasks than cores (documents vary in size, so two per core
    balance better than one)."""
    if rows.isStreaming:
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() < cores:
        return rows.repartition(2 * cores)
    return rows
