"""Join helpers that decide broadcasting from a measured size.

Broadcasting is only safe for a side whose size has been checked.  These
helpers count the candidate side first (a cheap aggregate over narrow
columns) and broadcast it only when it is within a bound; beyond the bound the
plain DataFrame is returned and Spark plans a shuffle join (with adaptive
execution re-planning it at runtime when statistics allow).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.session import written

# Default row bound for broadcasting a key set or lookup table.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame, int]:
    """Return ``(df or broadcast(df), row_count)``, broadcasting only within ``max_rows``.

    The frame is written before it is counted, so the join that follows reads
    the stored rows instead of recomputing them.
    """
    df = written(df, "keys")
    n = df.count()
    return (F.broadcast(df) if n <= max_rows else df), n


def bounded_rows(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a table to the driver only after checking it has at most ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; refusing to collect it")
    return rows


def spread(df: DataFrame, factor: int = 2) -> DataFrame:
    """Round-robin repartition a small input read as fewer partitions than the cluster has cores.

    Large inputs already have many splits and are returned unchanged; only an
    input with too few splits for CPU-heavy stages that follow (embedding,
    extraction) pays for one shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism * factor
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
