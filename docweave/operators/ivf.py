"""Inverted-file vector index over cells (Jegou et al., 2011, without compression).

An index is three tables in one namespace:

* ``<name>_v<N>``: the entries of version N (key columns, passthrough
  columns, ``cell``, ``norm2``, ``embedding``), partitioned by ``cell`` so a
  search reads only the cells it probes (partition pruning);
* ``<name>_v<N>_centroids``: ``cell, centroid``, so that a new version never changes
  how an older one is searched;
* ``<name>_meta``: one row per version (``version, embedder, dim, n_cells,
  entries_table, base_version``), appended last, so a reader that takes the
  highest listed version never sees a half-written one.

A version is either full or holds only the documents that changed: their new
entries, and in ``<name>_v<N>_replaced`` the ids of all of them, deleted ones
included.  Such a version is read together with the last full one
(``base_version``) and the changes in between; each document's entries are those
of its latest change.  After ``MAX_CHANGES`` versions of changes the next is full.

Default centroids are the ``n_cells`` non-zero vectors whose key text has the
smallest md5, numbered from 0 in that order (reproducible anywhere); trained
centroids come from :func:`docweave.operators.kmeans.spherical_kmeans`.
Every entry goes to the centroid of highest cosine, ties to the lowest cell;
null and zero vectors go to cell -1 and are never searched.  An index without
any vector has no centroids.

Centroids are a bounded table (``n_cells x dim``) and are broadcast; the
assignment itself is a ``mapInArrow`` NumPy product per batch, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.operators.embed import ensure_norm2, short_batches
from docweave.operators.joins import bounded_rows, broadcast_if_small
from docweave.operators.grid import LANE
from docweave.operators.search import _vector_matrix, usable, vector_search

MAX_CELLS = 65_536
#: Versions of changes that are merged at most when an index is read.
MAX_CHANGES = 16


def key_text(key: Sequence[str]) -> F.Column:
    """Decimal key text, composite keys joined with ``:``."""
    parts = [F.col(c).cast("string") for c in key]
    return parts[0] if len(parts) == 1 else F.concat_ws(":", *parts)


def default_centroids(entries: DataFrame, n_cells: int = 16, key: Sequence[str] = ("doc_id", "chunk_no")) -> DataFrame:
    """``cell, centroid`` from the ``n_cells`` non-zero vectors with the smallest md5 of their key text.

    Uses a top-``n`` (``orderBy().limit()``, planned as a per-partition
    take-ordered) rather than a global sort.
    """
    spark = entries.sparkSession
    usable = ensure_norm2(entries).filter(F.col("embedding").isNotNull() & (F.col("norm2") > 0))
    picked = usable.select(F.md5(key_text(key)).alias("h"), *key, "embedding").orderBy("h", *key).limit(n_cells)
    rows = bounded_rows(picked, n_cells, "centroid sample")
    data = [(i, [float(x) for x in r["embedding"]]) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, "cell int, centroid array<double>")


def centroid_matrix(centroids: DataFrame) -> np.ndarray:
    """Centroids as an ``(n_cells, dim)`` float64 matrix in cell order (bounded collect)."""
    rows = bounded_rows(centroids.select("cell", "centroid").orderBy("cell"), MAX_CELLS, "centroids")
    cells = [r["cell"] for r in rows]
    if cells != list(range(len(cells))):
        raise ValueError("centroid cells must be numbered 0..n-1")
    return np.asarray([r["centroid"] for r in rows], dtype=np.float64) if rows else np.zeros((0, 0))


def nearest_cells(mat: np.ndarray, norm2: np.ndarray, cent: np.ndarray, cent_norm2: np.ndarray) -> np.ndarray:
    """Cell of highest cosine per row (first maximum = lowest cell); -1 for zero rows."""
    cells = np.full(len(mat), -1, dtype=np.int32)
    ok = norm2 > 0
    if ok.any() and len(cent):
        good = cent_norm2 > 0
        # fixed-order reduction per (row, centroid), independent of batching
        dots = np.einsum("id,cd->ic", mat[ok], cent, optimize=False)
        cos = dots / np.sqrt(np.outer(norm2[ok], np.where(good, cent_norm2, 1.0)))
        cos[:, ~good] = -np.inf
        cells[ok] = np.argmax(cos, axis=1).astype(np.int32)
    return cells


def assign_cells(entries: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add ``cell`` (and ``norm2`` if missing) to every row of a vector table."""
    spark = entries.sparkSession
    cent = centroid_matrix(centroids)
    cent_norm2 = np.einsum("ij,ij->i", cent, cent)
    bc = spark.sparkContext.broadcast((cent, cent_norm2))
    entries = ensure_norm2(entries).drop("cell")
    schema = T.StructType(entries.schema.fields + [T.StructField("cell", T.IntegerType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c, cn = bc.value
        for batch in short_batches(batches):
            n = batch.num_rows
            emb = batch.column("embedding")
            if isinstance(emb, pa.ChunkedArray):
                emb = emb.combine_chunks()
            valid = np.asarray(emb.is_valid().to_numpy(zero_copy_only=False), dtype=bool)
            norm2 = batch.column("norm2").to_numpy(zero_copy_only=False).astype(np.float64)
            norm2 = np.where(valid, np.nan_to_num(norm2), 0.0)
            cells = np.full(n, -1, dtype=np.int32)
            if valid.any():
                filled = emb.fill_null([]) if not valid.all() else emb
                idx = np.flatnonzero(valid)
                sub = _vector_matrix(filled.take(pa.array(idx)), len(idx))
                cells[idx] = nearest_cells(sub, norm2[idx], c, cn)
            yield pa.RecordBatch.from_arrays(
                list(batch.columns) + [pa.array(cells, pa.int32())], names=batch.schema.names + ["cell"]
            )

    return entries.mapInArrow(run, schema)


def probe_cells(centroids_mat: np.ndarray, n_probe: int):
    """A function giving, per query, a boolean mask of its ``n_probe`` best cells (ties to lower cells)."""
    cent = centroids_mat
    cent_norm2 = np.einsum("ij,ij->i", cent, cent)

    def probe(q_mat: np.ndarray, q_norm2: np.ndarray) -> np.ndarray:
        n_cells = len(cent)
        mask = np.zeros((len(q_mat), n_cells), dtype=bool)
        if n_cells == 0:
            return mask
        good = cent_norm2 > 0
        dots = np.einsum("id,cd->ic", q_mat, cent, optimize=False)
        cos = dots / np.sqrt(np.outer(q_norm2, np.where(good, cent_norm2, 1.0)))
        cos[:, ~good] = -np.inf
        cell_ids = np.broadcast_to(np.arange(n_cells), cos.shape)
        order = np.lexsort((cell_ids, -cos), axis=1)[:, : min(n_probe, n_cells)]
        rows = np.repeat(np.arange(len(q_mat)), order.shape[1])
        mask[rows, order.reshape(-1)] = True
        return mask

    return probe


def route_queries(queries: DataFrame, centroids: DataFrame, n_probe: int, columns: Sequence[str]) -> DataFrame:
    """One row for each query and each of its ``n_probe`` best cells, which is its ``lane``."""
    probe = queries.sparkSession.sparkContext.broadcast(centroid_matrix(centroids))
    rows = usable(queries, *columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = probe_cells(probe.value, n_probe)
        for batch in batches:
            if batch.num_rows and len(probe.value):
                mat = _vector_matrix(batch.column("embedding"), batch.num_rows)
                at, cell = np.nonzero(cells(mat, batch.column("norm2").to_numpy(zero_copy_only=False)))
                yield batch.take(pa.array(at)).append_column(LANE, pa.array(cell.astype(np.int32)))

    return rows.mapInArrow(run, T.StructType([*rows.schema, T.StructField(LANE, T.IntegerType())]))


def index_search(
    entries: DataFrame,
    centroids: DataFrame,
    queries: DataFrame,
    k: int = 5,
    n_probe: int = 4,
    where=None,
    min_score: float | None = None,
    key: Sequence[str] = ("doc_id", "chunk_no"),
    query_key: str = "query_id",
) -> DataFrame:
    """Top-k through the index: each query meets only the entries of its ``n_probe`` best cells.

    Entries must carry ``cell``; where a stored table is partitioned by it, only
    the partitions of probed cells are read.  A cell with many entries is
    searched in several blocks.  With ``n_probe`` equal to the number of cells
    the result equals :func:`docweave.operators.search.vector_search`.
    """
    if where is not None:
        entries = entries.where(where)
    groups = ["groups"] if "reader_group" in entries.columns else []
    routed = route_queries(queries, centroids, n_probe, [query_key, *groups])
    return vector_search(entries.withColumn(LANE, F.col("cell")), routed, k, None, min_score, key, query_key)


# ---------------------------------------------------------------- index tables


def _meta_table(name: str) -> str:
    return f"{name}_meta"


def _centroids_table(name: str, version: int) -> str:
    return f"{name}_v{version}_centroids"


def latest_version(spark: SparkSession, name: str) -> dict | None:
    """The highest version row of an index's metadata table, or None."""
    if not spark.catalog.tableExists(_meta_table(name)):
        return None
    row = spark.table(_meta_table(name)).orderBy(F.col("version").desc()).limit(1).collect()
    return row[0].asDict() if row else None


def read_index(spark: SparkSession, name: str, version: int | None = None) -> tuple[DataFrame, DataFrame, dict]:
    """``(entries, centroids, meta)`` of the latest (or given) version of an index."""
    meta = latest_version(spark, name)
    if meta is None:
        raise ValueError(f"no index named {name}")
    if version is not None and version != meta["version"]:
        rows = spark.table(_meta_table(name)).filter(F.col("version") == version).collect()
        if not rows:
            raise ValueError(f"index {name} has no version {version}")
        meta = rows[0].asDict()
    return _merged_entries(spark, name, meta), spark.table(_centroids_table(name, meta["version"])), meta


def _merged_entries(spark: SparkSession, name: str, meta: dict) -> DataFrame:
    base, last = int(meta["base_version"]), int(meta["version"])
    full = spark.table(f"{name}_v{base}")
    if base == last:
        return full
    entries, replaced = full.withColumn("_since", F.lit(base)), None
    for version in range(base + 1, last + 1):
        since = F.lit(version)
        entries = entries.unionByName(spark.table(f"{name}_v{version}").withColumn("_since", since))
        ids = spark.table(f"{name}_v{version}_replaced").withColumn("_latest", since)
        replaced = ids if replaced is None else replaced.unionByName(ids)
    document = replaced.columns[0]
    latest, _ = broadcast_if_small(replaced.groupBy(document).agg(F.max("_latest").alias("_latest")))
    return entries.join(latest, document, "left").where(F.col("_since") == F.coalesce("_latest", F.lit(base))).select(*full.columns)


def write_index_version(
    entries: DataFrame,
    centroids: DataFrame,
    name: str,
    embedder_name: str,
    dim: int,
    n_cells: int,
    replaced: DataFrame | None = None,
) -> dict:
    """Write entries and their centroids as the next version, and the metadata last.

    With ``replaced`` (one column, the ids of changed and deleted documents)
    ``entries`` are those of these documents only, and all others stay as they are.
    """
    spark = entries.sparkSession
    prev = latest_version(spark, name)
    version = 1 if prev is None else int(prev["version"]) + 1
    base = version
    if replaced is not None:
        if version - int(prev["base_version"]) <= MAX_CHANGES:
            base = int(prev["base_version"])
            replaced.write.mode("overwrite").format("parquet").saveAsTable(f"{name}_v{version}_replaced")
        else:
            kept = _merged_entries(spark, name, prev).join(replaced, replaced.columns[0], "left_anti")
            entries = kept.unionByName(entries)
    table = f"{name}_v{version}"
    centroids.write.mode("overwrite").format("parquet").saveAsTable(_centroids_table(name, version))
    entries.write.mode("overwrite").format("parquet").partitionBy("cell").saveAsTable(table)
    meta = {
        "version": version,
        "embedder": embedder_name,
        "dim": int(dim),
        "n_cells": int(n_cells),
        "entries_table": table,
        "base_version": base,
    }
    schema = "version int, embedder string, dim int, n_cells int, entries_table string, base_version int"
    spark.createDataFrame([meta], schema).write.mode("append").format("parquet").saveAsTable(_meta_table(name))
    return meta


def build_index(
    entries: DataFrame,
    name: str,
    embedder_name: str,
    dim: int,
    n_cells: int = 16,
    centroids: DataFrame | None = None,
    key: Sequence[str] = ("doc_id", "chunk_no"),
) -> tuple[DataFrame, dict]:
    """Assign cells and write a new index version; returns the written entries and metadata.

    ``entries`` must already hold ``embedding`` (and ideally ``norm2``); they
    are checkpointed first so the embedding stage runs once even though
    centroids are picked from it and it is written afterwards.
    """
    from docweave.session import checkpoint_root

    checkpoint_root(entries.sparkSession)
    entries = ensure_norm2(entries).checkpoint(eager=True)
    if centroids is None:
        centroids = default_centroids(entries, n_cells, key)
    centroids = centroids.checkpoint(eager=True)
    n = centroids.count()
    placed = assign_cells(entries, centroids)
    meta = write_index_version(placed, centroids, name, embedder_name, dim, n)
    return entries.sparkSession.table(meta["entries_table"]), meta
