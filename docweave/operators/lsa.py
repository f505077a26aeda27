"""A dense text embedder learned from the corpus: randomized latent semantic analysis.

Fitting (Deerwester et al., 1990; randomized as in Halko et al., 2011):

1. tokens (the same tokens as the hashed embedder) are hashed into ``D``
   features; inverse document frequencies are learned from the training
   texts with one Spark aggregate (``idf = ln((1 + N) / (1 + df)) + 1``);
2. each text's tf-idf vector, scaled to unit length, is multiplied by a
   seeded Gaussian matrix ``R`` (``D x sketch``), which preserves its geometry;
   each task draws some columns of ``R`` itself from the seed;
3. ``pyspark.ml.feature.PCA`` finds the top ``dim`` principal directions of
   those sketches (a ``sketch x sketch`` covariance, computed distributedly).

The fitted model is the ``D x dim`` matrix ``R @ PC`` plus the idf vector,
both bounded by ``D`` and broadcast; embedding is one ``mapInArrow`` pass
with sparse NumPy products.  Identical texts always get identical vectors;
fitting twice with the same seed gives the same model.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.functions import text as tx
from docweave.operators.embed import Embedder, _passthrough, _vectors_to_arrow, _with_vectors, short_batches
from docweave.operators.joins import bounded_rows
from docweave.session import written

N_FEATURES = 1 << 16
#: Rows of the matrix that are gathered at once, in numbers, and texts projected before their vectors are handed on.
GATHERED, TEXTS = 1 << 21, 1_024
#: Columns of the random matrix that a task holds, and rows of it that are drawn at once.
COLUMNS, DRAWN = 128, 4_096


def feature_ids(text, n_features: int = N_FEATURES):
    """Hashed feature id of every token occurrence (repeats kept: they are term frequencies)."""
    return F.transform(tx.tokens(text), lambda t: F.pmod(tx.token_hash(t), F.lit(n_features)).cast("int"))


def _project(ids: pa.Array, idf: np.ndarray, matrix: np.ndarray, sublinear: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Unit tf-idf vectors of a batch multiplied by ``matrix``; returns (vectors, has_tokens).

    Each distinct feature of a text takes a row of the matrix, so texts are
    taken in parts with a bounded number of tokens, or one by one.
    """
    if isinstance(ids, pa.ChunkedArray):
        ids = ids.combine_chunks()
    n = len(ids)
    out = np.zeros((n, matrix.shape[1]), dtype=np.float64)
    offsets = np.asarray(ids.offsets.to_numpy(), dtype=np.int64)
    values = ids.values.to_numpy(zero_copy_only=False)
    limit, start = max(1, GATHERED // matrix.shape[1]), 0
    while start < n:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1)
        part = np.repeat(np.arange(stop - start, dtype=np.int64), np.diff(offsets[start: stop + 1]))
        _project_part(part, values[offsets[start]: offsets[stop]], idf, matrix, sublinear, out[start:stop])
        start = stop
    return out, np.diff(offsets) > 0


def _project_part(rows: np.ndarray, values: np.ndarray, idf: np.ndarray, matrix: np.ndarray, sublinear: bool, out: np.ndarray) -> None:
    if len(values) == 0:
        return
    d = len(idf)
    keys, counts = np.unique(rows * d + values, return_counts=True)
    r, j = keys // d, keys % d
    tf = 1.0 + np.log(counts) if sublinear else counts.astype(np.float64)
    w = tf * idf[j]
    norms = np.sqrt(np.bincount(r, weights=w * w, minlength=len(out)))
    w = w / norms[r]
    contrib = matrix[j]
    contrib *= w[:, None]
    starts = np.r_[0, np.flatnonzero(np.diff(r)) + 1]
    out[r[starts]] = np.add.reduceat(contrib, starts, axis=0)


class LsaEmbedder(Embedder):
    """A fitted randomized-LSA model (see module notes)."""

    def __init__(self, idf: np.ndarray, matrix: np.ndarray, seed: int, name: str | None = None):
        self.idf = np.asarray(idf, dtype=np.float64)
        self.matrix = np.asarray(matrix, dtype=np.float64)
        self.dim = int(self.matrix.shape[1])
        self.seed = seed
        self.name = name or f"lsa-{len(self.idf)}-{self.dim}-seed{seed}"

    def embed(self, df: DataFrame, text: str = "text", out: str = "embedding") -> DataFrame:
        spark = df.sparkSession
        bc = spark.sparkContext.broadcast((self.idf, self.matrix))
        fcol = "__feature_ids"
        staged = df.drop(*[c for c in (out, "norm2") if c in df.columns]).withColumn(
            fcol, F.when(F.col(text).isNotNull(), feature_ids(F.col(text), len(self.idf)))
        )
        schema = _with_vectors(df, out)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            idf, matrix = bc.value
            for batch in short_batches(batches, TEXTS):
                col = batch.column(fcol)
                valid = np.asarray(col.is_valid().to_numpy(zero_copy_only=False), dtype=bool)
                vec, _ = _project(col, idf, matrix)
                yield _passthrough(batch, {fcol}, _vectors_to_arrow(vec.astype(np.float32), valid), out)

        return staged.mapInArrow(run, schema)

    def save(self, spark: SparkSession, table: str) -> None:
        """Write the model: ``<table>`` holds one row per feature (idf and projection row),
        ``<table>_meta`` its name, dimension and seed (for index metadata)."""
        rows = [(j, float(self.idf[j]), [float(x) for x in self.matrix[j]]) for j in range(len(self.idf))]
        spark.createDataFrame(rows, "feature int, idf double, projection array<double>").write.mode(
            "overwrite"
        ).format("parquet").saveAsTable(table)
        spark.createDataFrame(
            [(self.name, self.dim, self.seed, len(self.idf))], "name string, dim int, seed int, features int"
        ).write.mode("overwrite").format("parquet").saveAsTable(f"{table}_meta")

    @classmethod
    def load(cls, spark: SparkSession, table: str) -> "LsaEmbedder":
        meta = bounded_rows(spark.table(f"{table}_meta"), 1, "embedder metadata")[0]
        rows = bounded_rows(spark.table(table).orderBy("feature"), meta["features"], "embedder features")
        idf = np.asarray([r["idf"] for r in rows])
        matrix = np.asarray([r["projection"] for r in rows])
        return cls(idf, matrix, meta["seed"], meta["name"])


def random_rows(n_features: int, sketch: int, seed: int) -> Iterator[tuple[slice, np.ndarray]]:
    """The seeded Gaussian matrix in parts of some rows, so that nobody holds or sends the whole of it."""
    rng = np.random.default_rng(seed)
    for start in range(0, n_features, DRAWN):
        rows = slice(start, min(start + DRAWN, n_features))
        yield rows, rng.standard_normal((rows.stop - start, sketch)) / np.sqrt(sketch)


def random_columns(n_features: int, sketch: int, seed: int, columns: slice) -> np.ndarray:
    """Some columns of the matrix of :func:`random_rows`."""
    out = np.empty((n_features, columns.stop - columns.start))
    for rows, part in random_rows(n_features, sketch, seed):
        out[rows] = part[:, columns]
    return out


def fit_lsa(texts: DataFrame, text: str = "text", dim: int = 64, sketch: int = 512,
            n_features: int = N_FEATURES, seed: int = 11, group: str | None = None,
            whiten: bool = False) -> LsaEmbedder:
    """Fit the embedder on a column of training texts (see module notes).

    With ``group`` (e.g. the document id of each chunk) the principal
    directions are taken over group means, i.e. the directions that separate
    documents rather than chunks; ``whiten`` scales each direction to unit
    variance.
    """
    spark = texts.sparkSession
    # Without groups each text stands for itself.
    gcol = F.col(group) if group else F.monotonically_increasing_id()
    ids = written(texts.select(gcol.alias("g"), feature_ids(F.col(text), n_features).alias("ids")).filter(F.size("ids") > 0), "feature-ids")
    n_docs = ids.count()
    df_rows = ids.select(F.explode(F.array_distinct("ids")).alias("j")).groupBy("j").count()
    idf = np.full(n_features, np.log((1.0 + n_docs) / 1.0) + 1.0)
    for r in bounded_rows(df_rows, n_features, "feature frequencies"):
        idf[r["j"]] = np.log((1.0 + n_docs) / (1.0 + r["count"])) + 1.0
    bc = spark.sparkContext.broadcast(idf)
    schema = T.StructType([ids.schema["g"], T.StructField("part", T.IntegerType()), T.StructField("y", T.ArrayType(T.DoubleType()))])

    def sketched(columns: slice) -> DataFrame:
        width = columns.stop - columns.start

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matrix = None
            for batch in short_batches(batches, TEXTS):
                if matrix is None:
                    matrix = random_columns(n_features, sketch, seed, columns)
                vec, _ = _project(batch.column("ids"), bc.value, matrix)
                flat = pa.array(vec.reshape(-1), pa.float64())
                offs = pa.array(np.arange(0, (len(vec) + 1) * width, width, dtype=np.int32))
                part = pa.array(np.full(len(vec), columns.start, np.int32))
                yield pa.RecordBatch.from_arrays([batch.column("g"), part, pa.ListArray.from_arrays(offs, flat)], names=["g", "part", "y"])

        return ids.mapInArrow(run, schema)

    parts = reduce(DataFrame.unionByName, [sketched(slice(c, min(c + COLUMNS, sketch))) for c in range(0, sketch, COLUMNS)])
    if group:
        parts = parts.groupBy("g", "part").agg(Summarizer.mean(array_to_vector("y")).alias("v")).select("g", "part", vector_to_array("v").alias("y"))
    sketches = written(parts.groupBy("g").agg(F.array_sort(F.collect_list(F.struct("part", "y"))).alias("parts")).select(
        F.flatten("parts.y").alias("y")), "sketches").select(array_to_vector("y").alias("v"))
    model = PCA(k=dim, inputCol="v", outputCol="p").fit(sketches)
    pc = model.pc.toArray()
    if whiten:
        var = np.asarray(model.explainedVariance.toArray())
        pc = pc / np.sqrt(np.maximum(var, 1e-12))[None, :]
    bc.unpersist()
    return LsaEmbedder(idf, np.concatenate([part @ pc for _, part in random_rows(n_features, sketch, seed)]), seed)
