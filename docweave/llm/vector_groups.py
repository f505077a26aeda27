"""Near-duplicate embeddings by product quantisation.

Vectors are dealt to coarse cells, and what remains of each is written as one
code per subspace.  A vector looks for its neighbours in every cell whose
border is near enough, by distances from lookup tables of the codes; those
that may be near enough, given the error of their code, are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm.common import read_table, stored
from docweave.llm.graph import connected_components

LEAST_COSINE = 0.95
#: Vectors per coarse cell, the most cells, and vectors learned from per cell.
PER_CELL, MOST_CELLS, SAMPLE_PER_CELL = 64, 16_384, 12
SUBSPACES, CODES = 8, 64
#: A border counts as near within so many standard deviations of what a link's
#: difference adds along one direction; 3.2 finds over 99 % of all links.
BORDER = 3.2
#: Vectors of a cell compared in one task: those that lie in it, and those that look into it.
HOME_BLOCK, LOOK_BLOCK = 2_048, 8_192
SEED = 5


def _means(data: np.ndarray, k: int, passes: int, rng: np.random.Generator) -> np.ndarray:
    """k-means by Lloyd's rounds; empty clusters keep their centre."""
    centres = data[rng.choice(len(data), k, replace=False)]
    for _ in range(passes):
        near = nearest(data, centres)
        order = np.argsort(near, kind="stable")
        used, first = np.unique(near[order], return_index=True)
        centres = centres.copy()
        centres[used] = np.add.reduceat(data[order], first) / np.diff(np.append(first, len(data)))[:, None]
    return centres


def nearest(data: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half = (centres**2).sum(1) / 2
    return np.concatenate([(half - data[i : i + 2048] @ centres.T).argmin(1) for i in range(0, len(data), 2048)] or [np.zeros(0, int)])


@dataclass
class Quantiser:
    """Coarse centres and, per subspace, the centres of what remains."""

    centres: np.ndarray
    books: np.ndarray

    @classmethod
    def fit(cls, data: np.ndarray, cells: int) -> Quantiser:
        rng = np.random.default_rng(SEED)
        centres = _means(data, min(cells, len(data)), 5, rng)
        rest = data - centres[nearest(data, centres)]
        parts = np.array_split(np.arange(data.shape[1]), min(SUBSPACES, data.shape[1]))
        width = max(map(len, parts))
        books = np.zeros((len(parts), min(CODES, len(data)), width), np.float32)
        for m, p in enumerate(parts):
            books[m, :, : len(p)] = _means(rest[:, p], books.shape[1], 8, rng)
        return cls(centres, books)

    def split(self, rest: np.ndarray) -> np.ndarray:
        """Vectors by subspace, filled up with zeros to equal width."""
        out = np.zeros((len(rest), *self.books.shape[::2]), np.float32)
        for m, p in enumerate(np.array_split(np.arange(rest.shape[1]), len(self.books))):
            out[:, m, : len(p)] = rest[:, p]
        return out

    def encode(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cell, codes and the distance that these leave."""
        cell = nearest(unit, self.centres)
        parts = self.split(unit - self.centres[cell])
        codes = np.stack([nearest(parts[:, m], self.books[m]) for m in range(len(self.books))], 1)
        left = parts - self.books[np.arange(len(self.books))[None, :], codes]
        return cell, codes.astype(np.uint8), np.sqrt((left**2).sum((1, 2)))


def _unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _read_vectors(dimension: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for v in batch.column("embedding"):
                v = np.array([np.nan if x is None else x for x in v.as_py() or []], np.float64)
                good = len(v) == dimension and np.isfinite(v).all() and v.any()
                keys.append(hashlib.md5(v.tobytes()).digest() if good else None)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], ["vec_id", "embedding", "same"])

    return rows


def _locate(shared, radius: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the cell, the code, its error and all cells to look into."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q: Quantiser = shared.value
        squares = (q.centres**2).sum(1)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                unit = _unit(_matrix(part.column("embedding"))).astype(np.float32)
                cell, codes, error = q.encode(unit)
                distance = squares - 2 * unit @ q.centres.T
                apart = np.sqrt(np.maximum(squares[cell][:, None] + squares - 2 * q.centres[cell] @ q.centres.T, 1e-12))
                reach = BORDER / np.sqrt(unit.shape[1]) * radius
                near = (distance - distance[np.arange(len(cell)), cell][:, None]) / (2 * apart) <= reach
                near[np.arange(len(cell)), cell] = True
                looks = pa.array([np.flatnonzero(n).astype(np.int32) for n in near], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(cell.astype(np.int32)), pa.array([c.tobytes() for c in codes]), pa.array(error.astype(np.float32)), looks],
                    ["vec_id", "n", "embedding", "cell", "codes", "error", "looks"])

    return rows


class _Joined:
    """Local components of the vectors of one task."""

    def __init__(self, n: int):
        self.of = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = np.maximum(self.of[a], self.of[b]), np.minimum(self.of[a], self.of[b])
            a, b = a[a != b], b[a != b]
            np.minimum.at(self.of, a, b)
            while (self.of != self.of[self.of]).any():
                self.of = self.of[self.of]


def _compare(shared, least: float, radius: float) -> Callable[[pa.Table], pa.Table]:
    """Counts links of the looking vectors of one block and joins what is linked."""
    def block(rows: pa.Table) -> pa.Table:
        q: Quantiser = shared.value
        rows = rows.combine_chunks()
        ids, n = rows["vec_id"].to_numpy(), rows["n"].to_numpy()
        home = rows["home"].to_numpy(zero_copy_only=False)
        unit = _unit(_matrix(rows["embedding"].combine_chunks()))
        at, looking = np.flatnonzero(home), np.flatnonzero(~home)
        codes = np.frombuffer(b"".join(rows["codes"].to_pylist()), np.uint8).reshape(len(ids), -1)[at]
        far = (radius + rows["error"].to_numpy()[at] + 1e-4) ** 2
        counts, (every, same) = np.zeros(len(looking), np.int64), np.unique(ids, return_inverse=True)
        joined = _Joined(len(every))
        centre = q.centres[rows["cell"][0].as_py()]
        for i in range(0, len(looking) if len(at) else 0, 128):
            own = looking[i : i + 128]
            parts = q.split((unit[own] - centre).astype(np.float32))
            tables = ((parts[:, :, None, :] - q.books[None]) ** 2).sum(3)
            distance = sum(tables[:, m][:, codes[:, m]] for m in range(len(q.books)))
            a, b = np.nonzero(distance <= far)
            if len(a) > 0.02 * distance.size:
                cosine = (unit[own] @ unit[at].T)[a, b]
            else:
                cosine = np.einsum("ij,ij->i", unit[own[a]], unit[at[b]])
            good = (cosine >= least) & (ids[own[a]] != ids[at[b]])
            a, b = a[good], b[good]
            counts[i : i + 128] = np.bincount(a, weights=n[at[b]], minlength=len(own))
            joined.link(same[own[a]], same[at[b]])
        some = np.flatnonzero(joined.of != np.arange(len(every)))
        linked = counts > 0
        return pa.table({
            "vec_id": np.concatenate([ids[looking][linked], every[some]]),
            "links": np.concatenate([counts[linked], np.zeros(len(some), np.int64)]),
            "other": pa.array([None] * int(linked.sum()) + every[joined.of[some]].tolist(), pa.int64())})

    return block


def group_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Links and components of all vectors with a cosine of at least ``least``.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns one row per row:
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest id reachable) and ``kept`` (whether that is its own).  Equal
    vectors are compared once and counted for each.  Vectors that are null,
    zero, of another length than most, or hold null or non-finite components
    link with nothing.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"))
    common = rows.where("size(embedding) > 0").groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").first()
    members = stored(rows.mapInArrow(_read_vectors(common["d"] if common else 0), "vec_id long, embedding array<float>, same binary"), "vectors")
    kinds = stored(members.where("same is not null").groupBy("same").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("n"), F.any_value("embedding").alias("embedding")), "vector-kinds")
    total = kinds.count()
    alone = F.col("vec_id").alias("component_id")
    if not total:
        return members.select("vec_id", F.lit(0).cast("long").alias("n_links"), alone, F.lit(True).alias("kept"))

    cells = max(1, min(MOST_CELLS, total // PER_CELL))
    part = min(1.0, max(4_096, cells * SAMPLE_PER_CELL) / total)
    sample = kinds.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(part * 1_000_000) + 1).select("embedding").toArrow()
    if not sample.num_rows:
        sample = kinds.limit(1).select("embedding").toArrow()
    shared = spark.sparkContext.broadcast(Quantiser.fit(_unit(_matrix(sample["embedding"].combine_chunks())).astype(np.float32), cells))
    radius = float(np.sqrt(2 - 2 * least))
    located = stored(kinds.select("vec_id", "n", "embedding").mapInArrow(
        _locate(shared, radius),
        "vec_id long, n long, embedding array<float>, cell int, codes binary, error float, looks array<int>"), "vector-cells")

    # One row per cell: how many blocks its vectors, and those looking into it, make.
    look = located.select(F.explode("looks").alias("cell")).groupBy("cell").agg(F.ceil(F.count("*") / LOOK_BLOCK).alias("look_blocks"))
    lie = located.groupBy("cell").agg(F.ceil(F.count("*") / HOME_BLOCK).alias("home_blocks"))
    blocks = F.broadcast(stored(lie.join(look, "cell").coalesce(1), "cell-blocks"))
    kept = ["vec_id", "n", "embedding", "codes", "error"]
    homes = located.join(blocks, "cell").select(
        "cell", F.pmod(F.hash("vec_id"), F.col("home_blocks")).alias("h"), F.explode(F.sequence(F.lit(0), F.col("look_blocks") - 1)).alias("l"),
        F.lit(True).alias("home"), *kept)
    looking = located.select(F.explode("looks").alias("cell"), *kept).join(blocks, "cell").select(
        "cell", F.explode(F.sequence(F.lit(0), F.col("home_blocks") - 1)).alias("h"), F.pmod(F.hash("vec_id"), F.col("look_blocks")).alias("l"),
        F.lit(False).alias("home"), *kept)
    found = stored(homes.union(looking).groupBy("cell", "h", "l").applyInArrow(
        _compare(shared, least, radius), "vec_id long, links long, other long"), "vector-links")
    joined = connected_components(found.where("other is not null").select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    result = stored(kinds.select("same", "n", "vec_id").join(links, "vec_id", "left").join(joined.withColumnRenamed("node", "vec_id"), "vec_id", "left").select(
        "same", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")), "vector-groups")
    return members.select("vec_id", "same").join(result, "same", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of all embeddings."""
    return group_vectors(read_table(spark, root, "embeddings"))
