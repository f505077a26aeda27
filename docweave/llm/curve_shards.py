"""Shards of equal row counts along a Hilbert curve through several columns.

Each column is cut into ranges that hold about equally many rows.  The ranges
of all columns are coordinates of a cell, and a Hilbert curve visits all cells,
always going on to a neighbour.  A run of rows along the curve therefore spans a
small part of every column, so that readers who filter by any of them can
skip most files by their statistics.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docweave.llm.common import free_name, read_table, stored

#: Each column is cut into two to this power ranges.
BITS = 6
SHARDS = 24
_ROW = (1 << 33) - 1


def hilbert_index(axes: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Place of each cell on the curve through ``2 ** bits`` cells an axis (Skilling, 2004)."""
    x = [np.asarray(a, np.int64).copy() for a in axes]
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for i in range(len(x)):
            upper = (x[i] >> level & 1).astype(bool)
            swapped = np.where(upper, 0, (x[0] ^ x[i]) & below)
            x[i] = x[i] ^ swapped
            x[0] = x[0] ^ np.where(upper, below, swapped) if i else np.where(upper, x[0] ^ below, x[0])
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turned = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            index = index << 1 | (axis ^ turned) >> level & 1
    return index


def _before(rows: DataFrame, order: Sequence[str | Column], out: str, weight: str | None = None) -> DataFrame:
    """Add how many rows, or how much ``weight``, precede each row in this order.

    Rows are sorted in ranges; only the totals of these meet in one task.
    """
    at, part, total = (free_name(rows, n) for n in ("_at", "_part", "_total"))
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(at, F.monotonically_increasing_id()), "ordered")
    placed = placed.withColumn(part, F.shiftright(at, 33))
    if weight:
        within = F.coalesce(F.sum(weight).over(Window.partitionBy(part).orderBy(at).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    else:
        within = F.col(at).bitwiseAND(_ROW)
    sums = placed.groupBy(part).agg((F.sum(weight) if weight else F.count("*")).alias(total))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    # One short row per range, as many as the sort had tasks.
    starts = F.broadcast(sums.select(part, F.coalesce(F.sum(total).over(earlier), F.lit(0)).alias(total)))
    return placed.withColumn(out, within).join(starts, part).withColumn(out, F.col(out) + F.col(total)).drop(at, part, total)


def shard_rows(rows: DataFrame, by: Sequence[str], ties: Sequence[str], shards: int = SHARDS, bits: int = BITS) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (from 0 without gaps in each shard).

    Shards hold equally many rows, or one more.  ``by`` names the columns to
    prune by, ``ties`` those that order rows of one cell; rows equal in all of
    them may change places.  Nulls come before all values.  An empty table gives
    no rows, and columns of ``rows`` named like the new ones are replaced.
    """
    if len(by) * bits > 62:
        raise ValueError("the curve's index needs 62 bits at most")
    rows = rows.drop("shard", "slot")
    n = max(1, rows.count())
    axes = [free_name(rows, f"_axis{i}") for i in range(len(by))]
    curve, place = free_name(rows, "_curve"), free_name(rows, "_place")
    for name, axis in zip(by, axes):
        value = free_name(rows, "_value")
        values = rows.groupBy(F.col(name).alias(value)).agg(F.count("*").alias("n"))
        ranges = stored(_before(values, [value], "before", "n").select(value, F.expr(f"before * {1 << bits} div {n}").alias(axis)), "ranges")
        rows = rows.join(ranges, rows[name].eqNullSafe(ranges[value])).drop(value)

    def along(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(curve, pa.array(hilbert_index([batch.column(a).to_numpy() for a in axes], bits)))

    schema = rows.withColumn(curve, F.lit(0).cast("long")).schema
    placed = _before(rows.mapInArrow(along, schema).drop(*axes), [curve, *ties], place)
    shard = F.expr(f"{place} * {shards} div {n}")
    return placed.withColumn("shard", shard.cast("int")).withColumn(
        "slot", F.col(place) - F.expr(f"(CAST(shard AS LONG) * {n} + {shards - 1}) div {shards}")).drop(curve, place)


def write_shards(rows: DataFrame, path: str, by: Sequence[str], ties: Sequence[str], shards: int = SHARDS) -> None:
    """Write rows with all their columns as Parquet, one folder for each shard."""
    shard_rows(rows, by, ties, shards).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards by language, source and length.

    A null text has no bytes; eight are added to each document for its id.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_rows(docs, ["lang", "source", "size"], ["text_crc32", "doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
