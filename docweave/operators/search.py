"""Exact and cell-restricted cosine top-k search.

``score = dot / sqrt(norm2_query * norm2_entry)`` in double precision.  Hits
are ordered by score descending, then by the entry key ascending (a total
order, so results never depend on partitioning); ``rank`` starts at 1.

Queries and entries meet in blocks (:mod:`docweave.operators.grid`).  A matrix
product gives the candidates of two blocks, and the scores of the likely ones are
computed again pair by pair.  Filters apply to the entries before any vector is
read.  Entries may be readable by one group only; then a question's own groups
decide, inside the scoring, whether an entry competes for its ranks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.operators import starts
from docweave.operators.embed import ensure_norm2, short_batches
from docweave.operators.grid import LANE, Scorer, compare_blocks, ranked
from docweave.operators.joins import broadcast_if_small
from docweave.session import written

# Upper bound on elements of one score tile (queries x entries), 8 MB in float32.
TILE_ELEMENTS = 1 << 21
# Pairs whose vectors are gathered at once for their exact scores.
PAIRS = 1 << 11
# Scores of which only the highest is sorted at first.
STRIDE = 8
# Vectors with the same start that are compared at once, and rows of one batch of filed vectors.
PART_ROWS, FILED_ROWS = 1 << 11, 1 << 14


def pair_scores(q_mat, q_norm2, e_mat, e_norm2, qi, ej):
    """Cosine of the given (query, entry) pairs, each reduced in a fixed order.

    Matrix products group their sums by the blocking of the whole matrix, so
    the last bit of a score would depend on how rows were batched.  Scores
    that are reported or compared at a cut-off are recomputed here, pair by
    pair, so they depend on the two vectors alone.  Only the vectors of these
    pairs are widened to double precision.
    """
    dots = np.empty(len(qi))
    for lo in range(0, len(qi), PAIRS):
        part = slice(lo, lo + PAIRS)
        dots[part] = np.einsum("ij,ij->i", q_mat[qi[part]].astype(np.float64), e_mat[ej[part]].astype(np.float64))
    return dots / np.sqrt(q_norm2[qi] * e_norm2[ej])


def _margin(dim: int) -> float:
    """How far a float32 product of two unit vectors may be from their cosine."""
    return (dim + 8) * 2.0**-23


def _vector_matrix(col: pa.Array, n: int, dtype=np.float64) -> np.ndarray:
    """One row for each vector; with ``dtype`` None as it is stored, which takes no copy."""
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    if n == 0:
        return np.zeros((0, 0))
    offsets = col.offsets.to_numpy()
    lengths = np.diff(offsets)
    if lengths.min() != lengths.max():
        raise ValueError("vectors of different dimensions in one table")
    values = col.values.to_numpy(zero_copy_only=False)[offsets[0]: offsets[-1]]
    return (values if dtype is None else values.astype(dtype)).reshape(n, int(lengths[0]))


def _unit(mat: np.ndarray, norm2: np.ndarray) -> np.ndarray:
    return np.divide(mat, np.sqrt(norm2)[:, None], out=np.empty(mat.shape, np.float32), casting="same_kind")


def chosen(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the few true cells of a large mask, several times faster than its ``nonzero``."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _likely_pairs(asked: pa.RecordBatch, rows: pa.RecordBatch, choose) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of two blocks that ``choose`` picks from approximate scores and their margin, with their exact ones."""
    q_mat, e_mat = (_vector_matrix(b.column("embedding"), b.num_rows, None) for b in (asked, rows))
    if q_mat.shape[1] != e_mat.shape[1]:
        raise ValueError(f"entry dimension {e_mat.shape[1]} differs from query dimension {q_mat.shape[1]}")
    q_norm2, e_norm2 = (b.column("norm2").to_numpy(zero_copy_only=False).astype(np.float64) for b in (asked, rows))
    q_unit, unit, margin = _unit(q_mat, q_norm2), _unit(e_mat, e_norm2), _margin(q_mat.shape[1])
    tile = max(1, TILE_ELEMENTS // len(q_mat))
    for lo in range(0, len(e_mat), tile):
        qi, ej = chosen(choose(q_unit @ unit[lo : lo + tile].T, lo, margin))
        if len(qi):
            yield qi, ej + lo, pair_scores(q_mat, q_norm2, e_mat, e_norm2, qi, ej + lo)


def readable(asked: pa.RecordBatch, rows: pa.RecordBatch) -> np.ndarray | None:
    """Which entries (columns) each question (row) may read; None if the entries name no ``reader_group``.

    An entry without a group is open to all.  Groups compare as exact strings.
    """
    if "reader_group" not in rows.schema.names:
        return None
    groups = rows.column("reader_group").dictionary_encode()
    names = {g: i for i, g in enumerate(groups.dictionary.to_pylist())}
    may = np.zeros((asked.num_rows, len(names) + 1), bool)
    may[:, -1] = True
    for i, own in enumerate(asked.column("groups").to_pylist()):
        may[i, [names[g] for g in own or () if g in names]] = True
    return may[:, groups.indices.fill_null(len(names)).to_numpy(zero_copy_only=False)]


def likely_best(scores: np.ndarray, floor: np.ndarray, k: int, margin: float = 0.0) -> np.ndarray:
    """Which scores may be among the best ``k`` of their row, none of them below the row's ``floor``.

    ``margin`` is how far a score may be from its true value.
    """
    ok = scores >= (floor - margin).astype(scores.dtype)[:, None]
    many = np.flatnonzero(np.count_nonzero(ok, axis=1) > k)
    if len(many):
        rows = scores[many]
        # The k-th best of the maxima of some columns each is a lower bound that takes far less sorting.
        parts = rows.shape[1] // STRIDE
        tops = rows[:, : parts * STRIDE].reshape(len(rows), STRIDE, parts).max(axis=1) if parts >= 4 * k else rows
        place = tops.shape[1] - k
        ok[many] &= rows >= np.partition(tops, place, axis=1)[:, place, None] - scores.dtype.type(2 * margin)
    return ok


def _nearest(k: int, min_score: float | None) -> Scorer:
    def score(asked: pa.RecordBatch, rows: pa.RecordBatch, floor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        may = readable(asked, rows)

        def choose(scores: np.ndarray, lo: int, margin: float) -> np.ndarray:
            if may is not None:
                scores[~may[:, lo : lo + scores.shape[1]]] = -np.inf
            ok = likely_best(scores, floor if min_score is None else np.maximum(floor, min_score), k, margin)
            return ok if may is None else ok & np.isfinite(scores)

        for qi, ej, exact in _likely_pairs(asked, rows, choose):
            keep = exact >= floor[qi]
            if min_score is not None:
                keep &= exact > min_score
            yield qi[keep], ej[keep], exact[keep]

    return score


def usable(vectors: DataFrame, *columns: str) -> DataFrame:
    """Rows whose vector is neither null nor zero, with the given columns."""
    vectors = ensure_norm2(vectors)
    return vectors.where(F.col("embedding").isNotNull() & (F.col("norm2") > 0)).select(*columns, "embedding", "norm2")


def vector_search(
    entries: DataFrame,
    queries: DataFrame,
    k: int = 5,
    where: Column | str | None = None,
    min_score: float | None = None,
    key: Sequence[str] = ("doc_id", "chunk_no"),
    query_key: str = "query_id",
) -> DataFrame:
    """Cosine top-k of ``entries`` for each row of ``queries``.

    ``entries``: ``key..., embedding[, norm2]``; ``queries``:
    ``query_key, embedding[, norm2]``.  ``where`` filters entries before
    ranking; ``min_score`` is exclusive.  Null or zero vectors on either side
    give no hits; fewer than ``k`` hits is a valid result.  If both sides have
    ``lane``, a query only meets the entries of its lanes.  If entries have
    ``reader_group``, queries need ``groups``: see :func:`readable`.
    Result: ``query_key, rank, key..., score``.
    """
    if where is not None:
        entries = entries.where(where)
    lanes = [LANE] if LANE in queries.columns else []
    closed = "reader_group" in entries.columns
    found = compare_blocks(
        usable(entries, *key, *lanes, *(["reader_group"] if closed else [])),
        usable(queries, query_key, *lanes, *(["groups"] if closed else [])), _nearest(k, min_score), list(key), query_key, k)
    return ranked(found, list(key), query_key, k)


def _signed_squares(batch: pa.RecordBatch) -> np.ndarray:
    """Squares of the unit vectors' components, positive ones first and then negative ones."""
    mat = _vector_matrix(batch.column("embedding"), batch.num_rows)
    squares = mat * mat / batch.column("norm2").to_numpy(zero_copy_only=False)[:, None]
    return np.concatenate([np.where(mat > 0, squares, 0), np.where(mat < 0, squares, 0)], axis=1)


def _component_order(vectors: DataFrame, threshold: float) -> tuple[np.ndarray, int | None]:
    """Signed components, rare ones first, and how many a vector needs at least to be similar to a long one.

    Long vectors are those with too many :mod:`starts <docweave.operators.starts>`; None if there are none.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short_batches(batches):
            squares = _signed_squares(batch)
            n = np.count_nonzero(squares, axis=0)
            used, spare = starts.spare_components(squares, threshold)
            needed = (used - spare)[spare > starts.SPARE]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(n)), pa.int32()), pa.array(n, pa.int64()), pa.array([min(needed.tolist(), default=None)] * len(n), pa.int32())],
                ["component", "n", "needed"])

    rows = vectors.mapInArrow(count, "component int, n long, needed int").groupBy("component").agg(F.sum("n").alias("n"), F.min("needed").alias("needed"))
    rows = rows.orderBy("n", "component").collect()
    return np.array([r["component"] for r in rows], int), rows[0]["needed"] if rows else None


def _of_components(vectors: DataFrame, threshold: float, needed: int, spare: int) -> DataFrame:
    """Vectors that have at least ``needed`` components and could do without at least ``spare`` of them."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short_batches(batches):
            used, free = starts.spare_components(_signed_squares(batch), threshold)
            yield batch.filter(pa.array((used >= needed) & (free >= spare)))

    return vectors.mapInArrow(choose, vectors.schema)


def _filed_by_start(vectors: DataFrame, threshold: float, key: str, order: np.ndarray) -> DataFrame:
    """``start, key, norm2, places, weights``: vectors that are not long, once for each of their starts, without their zeros."""
    schema = T.StructType([
        T.StructField("start", T.LongType()), vectors.schema[key], T.StructField("norm2", T.DoubleType()),
        T.StructField("places", T.ArrayType(T.IntegerType())), T.StructField("weights", T.ArrayType(T.FloatType()))])

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short_batches(batches):
            squares = _signed_squares(batch)[:, order]
            few = starts.spare_components(squares, threshold)[1] <= starts.SPARE
            batch = batch.filter(pa.array(few))
            if not batch.num_rows:
                continue
            mat = _vector_matrix(batch.column("embedding"), batch.num_rows, None)
            at, place = np.nonzero(mat)
            ends = pa.array(np.searchsorted(at, np.arange(len(mat) + 1)), pa.int32())
            vector = [pa.ListArray.from_arrays(ends, pa.array(c)) for c in (place.astype(np.int32), mat[at, place].astype(np.float32))]
            row, start = starts.shared_starts(squares[few], threshold)
            found = pa.RecordBatch.from_arrays([batch.column(key), batch.column("norm2"), *vector], schema.names[1:])
            for lo in range(0, len(row), FILED_ROWS):
                part = slice(lo, lo + FILED_ROWS)
                yield pa.RecordBatch.from_arrays([pa.array(start[part]), *found.take(pa.array(row[part])).columns], schema.names)

    return written(vectors.mapInArrow(file, schema), "vectors-by-start")


def _pairs_by_start(filed: DataFrame, threshold: float, key: str, dim: int) -> DataFrame:
    """``id_a, id_b, score`` of similar vectors with a common start, in any order and maybe several times.

    Vectors with a frequent start are dealt into parts, and each two parts meet in a cell of their own.
    """
    many = filed.groupBy("start").count().where(F.col("count") > PART_ROWS)
    many, _ = broadcast_if_small(many.select("start", F.ceil(F.col("count") / PART_ROWS).cast("int").alias("parts")))
    dealt = filed.join(many, "start", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.hash(key), "parts")).withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
    cell = ["start", "low", "high"]
    cells = dealt.select("start", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), key, "norm2", "places", "weights")
    schema = T.StructType([T.StructField(c, filed.schema[key].dataType) for c in ("id_a", "id_b")] + [T.StructField("score", T.DoubleType())])

    def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            ends = np.any([np.diff(batch.column(c).to_numpy()) != 0 for c in cell], axis=0)
            cut = int(np.flatnonzero(ends)[-1]) + 1 if ends.any() else 0
            if cut:
                yield pa.concat_batches([*held, batch.slice(0, cut)])
                held = []
            held.append(batch.slice(cut))
        if held:
            yield pa.concat_batches(held)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_cells(batches):
            new = np.any([np.diff(batch.column(c).to_numpy(), prepend=-1) != 0 for c in cell], axis=0)
            sizes = np.diff(np.append(np.flatnonzero(new), len(new)))
            # Most cells have one vector only.
            batch = batch.filter(pa.array(np.repeat(sizes > 1, sizes)))
            places, weights, norm2 = (batch.column(c) for c in ("places", "weights", "norm2"))
            mat, norm2 = np.zeros((batch.num_rows, dim), np.float32), norm2.to_numpy()
            mat[np.repeat(np.arange(len(mat)), np.diff(places.offsets)), places.flatten()] = weights.flatten()
            for a, b in starts.close_in_cells(_unit(mat, norm2), sizes[sizes > 1], threshold - _margin(dim)):
                scores = pair_scores(mat, norm2, mat, norm2, a, b)
                a, b, scores = (c[scores >= threshold] for c in (a, b, scores))
                yield pa.RecordBatch.from_arrays([*(batch.column(key).take(pa.array(c)) for c in (a, b)), pa.array(scores)], schema.names)
            pa.default_memory_pool().release_unused()

    return cells.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(compare, schema)


def similar_pairs(items: DataFrame, threshold: float, key: str = "item_id") -> DataFrame:
    """All ordered pairs ``id_a, id_b, score`` of distinct items with cosine >= ``threshold``.

    Vectors of few components, such as those of questions, meet only where they share
    some rare ones (:mod:`docweave.operators.starts`).  Long ones, which are few among
    them, meet all that have enough components.
    """
    def score(asked: pa.RecordBatch, rows: pa.RecordBatch, _: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        a, b = (x.column(c).to_numpy(zero_copy_only=False) for x, c in ((asked, "id_a"), (rows, "id_b")))

        def choose(scores: np.ndarray, lo: int, margin: float) -> np.ndarray:
            return (scores >= threshold - margin) & (a[:, None] != b[None, lo : lo + scores.shape[1]])

        for qi, ej, exact in _likely_pairs(asked, rows, choose):
            keep = exact >= threshold
            yield qi[keep], ej[keep], exact[keep]

    def compared(entries: DataFrame, queries: DataFrame) -> DataFrame:
        return compare_blocks(entries.withColumnRenamed(key, "id_b"), queries.withColumnRenamed(key, "id_a"), score, ["id_b"], "id_a")

    vectors = usable(items, key)
    if threshold <= 0:
        return compared(vectors, vectors)
    order, needed = _component_order(vectors, threshold)
    pairs = _pairs_by_start(_filed_by_start(vectors, threshold, key, order), threshold, key, len(order) // 2)
    if needed is not None:
        pairs = pairs.union(compared(_of_components(vectors, threshold, needed, 0), _of_components(vectors, threshold, 0, starts.SPARE + 1)))
    # Two vectors may meet more than once.
    once = pairs.where("id_a <> id_b").select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b"), "score").distinct()
    both = F.explode(F.expr("array(named_struct('id_a', a, 'id_b', b), named_struct('id_a', b, 'id_b', a))"))
    return once.select(both.alias("ids"), "score").select("ids.*", "score")
