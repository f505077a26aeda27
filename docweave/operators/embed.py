"""Text embedders: a column of text in, ``embedding array<float>`` and ``norm2`` out.

An embedder has a ``name`` and a ``dim`` (recorded in index metadata, so an
index is never searched with vectors of another model) and an
:meth:`Embedder.embed` method adding the two columns to a DataFrame.

:class:`HashedTokenEmbedder` is the built-in offline model: signed feature
hashing (Weinberger et al., 2009) of the distinct tokens of a text into 256
buckets with integer weights, so dot products are exact on every engine.
Tokenising and hashing (``md5``) run as Spark expressions; only the scatter of
token hashes into a dense vector runs in an Arrow UDF (vectorised NumPy over
whole batches).  It matches words, not meaning.

:class:`FunctionEmbedder` plugs in any model through a picklable factory that
runs once per task and maps a list of strings to a list of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.functions import text as tx

#: Texts whose dense vectors are held at once.
VECTOR_ROWS = 2_048


def short_batches(batches: Iterator[pa.RecordBatch], rows: int = VECTOR_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``; memory that Arrow no longer uses goes back to the system after each.

    Vectors of a batch take far more memory than its texts, and Python workers live on after a task.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
        pa.default_memory_pool().release_unused()


def _vectors_to_arrow(mat: np.ndarray, valid: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Dense (n, d) matrix to ``(embedding list<float>, norm2 double)`` arrays; invalid rows are null."""
    n, d = mat.shape
    flat = pa.array(mat.reshape(-1).astype(np.float32, copy=False), pa.float32())
    offsets = pa.array(np.arange(0, (n + 1) * d, d, dtype=np.int32))
    invalid = pa.array(~valid)
    lists = pa.ListArray.from_arrays(offsets, flat, mask=invalid)
    m64 = mat.astype(np.float64)
    norm2 = pa.array(np.einsum("ij,ij->i", m64, m64), pa.float64(), mask=~valid)
    return lists, norm2


def _scatter_codes(hashes: pa.Array, dim: int) -> tuple[pa.Array, pa.Array]:
    """Signed bucket sums of token codes ``bucket * 2 + sign_bit`` into dense vectors."""
    if isinstance(hashes, pa.ChunkedArray):
        hashes = hashes.combine_chunks()
    n = len(hashes)
    valid = np.asarray(hashes.is_valid().to_numpy(zero_copy_only=False), dtype=bool)
    offsets = np.asarray(hashes.offsets.to_numpy(), dtype=np.int64)
    values = hashes.values.to_numpy(zero_copy_only=False).astype(np.int64, copy=False)
    values = values[offsets[0]: offsets[-1]]
    rows = np.repeat(np.arange(n, dtype=np.int64), np.diff(offsets))
    bucket = values >> 1
    sign = 1 - 2 * (values & 1)
    dense = np.bincount(rows * dim + bucket, weights=sign, minlength=n * dim).reshape(n, dim)
    return _vectors_to_arrow(dense.astype(np.float32), valid)


def _with_vectors(df: DataFrame, out: str) -> T.StructType:
    fields = [f for f in df.schema.fields if f.name not in (out, "norm2")]
    return T.StructType(
        fields + [T.StructField(out, T.ArrayType(T.FloatType())), T.StructField("norm2", T.DoubleType())]
    )


def _passthrough(batch: pa.RecordBatch, drop: set[str], vec: tuple[pa.Array, pa.Array], out: str) -> pa.RecordBatch:
    names = [n for n in batch.schema.names if n not in drop]
    arrays = [batch.column(n) for n in names]
    return pa.RecordBatch.from_arrays(arrays + list(vec), names=names + [out, "norm2"])


class Embedder:
    """A named text-to-vector model of fixed dimension."""

    name: str
    dim: int

    def embed(self, df: DataFrame, text: str = "text", out: str = "embedding") -> DataFrame:
        raise NotImplementedError

    def describe(self) -> dict:
        return {"embedder": self.name, "dim": self.dim}


class HashedTokenEmbedder(Embedder):
    """Signed feature hashing of distinct tokens (see :func:`docweave.functions.text.tokens`).

    Token hashes are computed as a Spark expression and reduced to 16-bit
    signed-bucket codes; a ``mapInArrow`` stage scatters them into dense
    vectors and passes every other column through.
    """

    def __init__(self, dim: int = 256):
        if dim <= 0:
            raise ValueError("dim must be positive")
        self.dim = dim
        self.name = f"hashed-tokens-md5-{dim}"

    def embed(self, df: DataFrame, text: str = "text", out: str = "embedding") -> DataFrame:
        hcol = "__token_codes"
        t = F.col(text)
        schema = _with_vectors(df, out)
        staged = df.drop(*[c for c in (out, "norm2") if c in df.columns]).withColumn(
            hcol, F.when(t.isNotNull(), tx.token_codes(t, self.dim))
        )
        dim = self.dim

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in short_batches(batches):
                vec = _scatter_codes(batch.column(hcol), dim)
                yield _passthrough(batch, {hcol}, vec, out)

        return staged.mapInArrow(run, schema)


class FunctionEmbedder(Embedder):
    """Any model given as ``factory() -> fn(list[str | None]) -> list[vector | None]``.

    The factory runs once per partition (load weights there), the function
    once per Arrow batch.  A vector of the wrong dimension raises.
    """

    def __init__(self, name: str, dim: int, factory: Callable[[], Callable[[list], Sequence]]):
        self.name, self.dim, self.factory = name, dim, factory

    def embed(self, df: DataFrame, text: str = "text", out: str = "embedding") -> DataFrame:
        d, make = self.dim, self.factory
        schema = _with_vectors(df, out)
        staged = df.drop(*[c for c in (out, "norm2") if c in df.columns])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fn = None
            for batch in batches:
                if fn is None:
                    fn = make()
                values = batch.column(text).to_pylist()
                vecs = list(fn(values))
                if len(vecs) != len(values):
                    raise ValueError("embedder returned a different number of vectors")
                mat = np.zeros((len(values), d), dtype=np.float32)
                valid = np.zeros(len(values), dtype=bool)
                for i, v in enumerate(vecs):
                    if v is None or values[i] is None:
                        continue
                    arr = np.asarray(v, dtype=np.float32)
                    if arr.shape != (d,):
                        raise ValueError(f"embedder returned dimension {arr.shape}, expected {d}")
                    mat[i] = arr
                    valid[i] = True
                yield _passthrough(batch, set(), _vectors_to_arrow(mat, valid), out)

        return staged.mapInArrow(run, schema)


def embed_text(df: DataFrame, text: str = "text", embedder: Embedder | None = None, out: str = "embedding") -> DataFrame:
    """Add ``embedding`` and ``norm2`` for the ``text`` column (default: hashed tokens)."""
    return (embedder or HashedTokenEmbedder()).embed(df, text, out)


def sparse_weights(df: DataFrame, key: Sequence[str], text: str = "text", dim: int = 256) -> DataFrame:
    """Non-zero ``(key..., bucket, weight)`` rows of the hashed embedding of ``text``.

    The dense vector is built per row and exploded with its position, so no
    shuffle is needed to sum token weights.
    """
    vec = HashedTokenEmbedder(dim).embed(df.select(*key, text), text).filter(F.col("embedding").isNotNull())
    exploded = vec.select(*key, F.posexplode("embedding").alias("bucket", "weight"))
    return exploded.filter(F.col("weight") != 0).select(
        *key, F.col("bucket").cast("int").alias("bucket"), F.col("weight").cast("int").alias("weight")
    )


def ensure_norm2(df: DataFrame, vector: str = "embedding") -> DataFrame:
    """Add ``norm2`` (squared length, double) when a vector table lacks it."""
    if "norm2" in df.columns:
        return df
    return df.withColumn(
        "norm2",
        F.aggregate(F.col(vector), F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")),
    )
