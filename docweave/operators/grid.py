"""Every query against every entry, in blocks that meet in a join.

Queries and entries are packed into blocks of some thousand rows.  A block of
queries has to meet every block of entries, so both are dealt into groups and
each pair of groups is one key of an equi-join: queries are copied once for each
group of entries and the other way round.  The number of groups follows the cores
of the cluster, not the input, so what is shuffled grows with the rows and not with
their square; the side that takes more room is copied less often.  A scorer compares two blocks at a time and returns candidates; each
task keeps the best ``k`` of a query, and a window picks the final ones.

Neither side goes through the driver, and the plan has the same size for any
number of queries.  Where all queries together are small, which is measured,
they are broadcast and the entries are not shuffled.

Both sides may have a ``lane``: then only blocks of the same lane meet.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from docweave.operators.embed import short_batches
from docweave.session import written

QUERY_ROWS, ENTRY_ROWS = 4_096, 8_192
#: Queries of this number and size together are broadcast.
BROADCAST_ROWS, BROADCAST_BYTES = 16_384, 16 << 20
#: Blocks of rows that a task collects at most while it packs several lanes.
HELD_BLOCKS = 4
#: Shuffled bytes of one candidate, about.
CANDIDATE_BYTES = 16
#: Candidates that are collected before they are compared with the best known ones.
COLLECTED = 1 << 16
LANE = "lane"

#: Compares a block of queries with one of entries: positions in both, and scores.
#: The third argument has the score that an entry needs for each query, and rises meanwhile.
Scorer = Callable[[pa.RecordBatch, pa.RecordBatch, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]


def _blocks(df: DataFrame, rows: int) -> DataFrame:
    """``lane, block, n, data``: up to ``rows`` rows of one lane as a compressed Arrow stream, packed where they lie.

    Rows of different lanes may come in any order: each lane collects its own, and
    the fullest one is packed early when all together hold too many.  So vectors
    need not be sorted, which would spill them to disk.
    """
    laned = LANE in df.columns

    def data(parts: list[pa.RecordBatch]) -> bytes:
        table = pa.Table.from_batches(parts).combine_chunks()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_table(table)
        return sink.getvalue().to_pybytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[pa.RecordBatch]] = {}
        sizes: dict[int, int] = {}

        def block(lane: int) -> pa.RecordBatch:
            n, parts = sizes.pop(lane), held.pop(lane)
            return pa.RecordBatch.from_arrays([pa.array([lane], pa.int32()), pa.array([n], pa.int32()), pa.array([data(parts)], pa.binary())], [LANE, "n", "data"])

        for batch in short_batches(batches, rows):
            lanes = batch.column(LANE).to_numpy() if laned else np.zeros(batch.num_rows, np.int32)
            order = np.argsort(lanes, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(lanes[order])) + 1):
                while len(own):
                    lane = int(lanes[own[0]])
                    part, own = np.split(own, [rows - sizes.get(lane, 0)])
                    # Taken rows are a copy, so that a few of them do not keep their whole batch.
                    held.setdefault(lane, []).append(batch.take(pa.array(part)))
                    sizes[lane] = sizes.get(lane, 0) + len(part)
                    if sizes[lane] == rows:
                        yield block(lane)
            while sum(sizes.values()) > HELD_BLOCKS * rows:
                yield block(max(sizes, key=sizes.get))
        for lane in list(sizes):
            yield block(lane)

    return df.mapInArrow(pack, f"{LANE} int, n int, data binary").withColumn("block", F.monotonically_increasing_id())


def _unpacked(data: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(data.as_buffer()).read_all().combine_chunks().to_batches()[0]


def first_per_query(queries: np.ndarray, scores: np.ndarray, keys: list[np.ndarray], k: int) -> np.ndarray:
    """Positions of the first ``k`` candidates of each query, by score descending, then key ascending."""
    order = np.lexsort((*reversed(keys), -scores, queries))
    if not len(order):
        return order
    ordered = queries[order]
    starts = np.flatnonzero(np.diff(ordered, prepend=ordered[0] - 1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[place < k]


def _groups(spark: SparkSession, pairs: dict[int, int], costs: dict[int, float] | None = None) -> DataFrame:
    """``lane, down, across``: into how many groups queries and entries of each lane are dealt, by its number of pairs.

    ``costs`` says how many times the room of a copy of a lane's entries is taken by
    one of its queries with their candidates.  Both kinds of copies then take about
    the same room in all.
    """
    every, tasks, rows = sum(pairs.values()), 4 * spark.sparkContext.defaultParallelism, []
    for lane, n in pairs.items():
        share = max(1, tasks * n // every)
        down = min(share, max(1, round(math.sqrt(share * (costs or {}).get(lane, 1)))))
        rows.append((lane, down, share // down))
    return spark.createDataFrame(rows, f"{LANE} int, down int, across int")


def _paired(entries: DataFrame, queries: DataFrame, k: int | None) -> DataFrame:
    """Rows of ``block, query_data, data``: each block of queries with each of entries in its lane."""
    def sizes(blocks: DataFrame) -> dict:
        return {r[LANE]: r for r in blocks.groupBy(LANE).agg(F.sum("n").alias("n"), F.sum(F.length("data")).alias("size")).collect()}

    found = written(_blocks(queries, QUERY_ROWS), "query-blocks")
    # Lanes are few by the index's bound on cells; naming them prunes partitions of stored entries.
    lanes = sizes(found)
    if LANE in queries.columns:
        entries = entries.where(F.col(LANE).isin(list(lanes)))
    blocks = _blocks(entries, ENTRY_ROWS).select(LANE, "n", "data", F.col("block").alias("entry_block"))
    asked = found.select(LANE, "block", F.col("data").alias("query_data"))
    if sum(r["n"] for r in lanes.values()) <= BROADCAST_ROWS and sum(r["size"] for r in lanes.values()) <= BROADCAST_BYTES:
        return blocks.join(F.broadcast(asked), LANE).select("block", "query_data", "data")
    blocks = written(blocks, "entry-blocks")
    held = sizes(blocks)
    pairs = {lane: r["n"] * lanes[lane]["n"] for lane, r in held.items()}
    costs = {lane: (lanes[lane]["size"] + lanes[lane]["n"] * (k or 0) * CANDIDATE_BYTES) / r["size"] for lane, r in held.items()}
    groups = F.broadcast(_groups(entries.sparkSession, pairs, costs))
    asked = asked.join(groups, LANE).withColumn("row", F.pmod(F.hash("block"), "down")).withColumn("column", F.explode(F.expr("sequence(0, across - 1)")))
    blocks = blocks.join(groups, LANE).withColumn("column", F.pmod(F.hash("entry_block"), "across")).withColumn("row", F.explode(F.expr("sequence(0, down - 1)")))
    # With queries on the left, a block of them meets all entries of its group before the next one begins.
    return asked.hint("merge").join(blocks.drop("n"), [LANE, "row", "column"]).select("block", "query_data", "data")


class _Best:
    """The best ``k`` candidates of each query of a block so far."""

    def __init__(self, ids: pa.Array, k: int):
        self.ids, self.k, self.known, self.new, self.waiting = ids, k, None, [], 0
        self.floor = np.full(len(ids), -np.inf)

    def add(self, at: np.ndarray, scores: np.ndarray, keys: list[np.ndarray]) -> None:
        self.new.append((at, scores, *keys))
        self.waiting += len(at)
        # The first candidates are compared soon: the higher the floor, the fewer scores are looked at again.
        if self.waiting >= min(COLLECTED, len(self.ids)) and self.waiting > (0 if self.known is None else len(self.known[0]) // 2):
            self.merge()

    def merge(self) -> None:
        if not self.new:
            return
        every = [np.concatenate(c) for c in zip(*([self.known] if self.known else []), *self.new)]
        kept = first_per_query(every[0], every[1], every[2:], self.k)
        self.known, self.new, self.waiting = tuple(c[kept] for c in every), [], 0
        at, scores = self.known[:2]
        full = np.flatnonzero(np.bincount(at, minlength=len(self.ids)) == self.k)
        self.floor[full] = scores[np.searchsorted(at, full, side="right") - 1]


def compare_blocks(
    entries: DataFrame, queries: DataFrame, scorer: Scorer, key: Sequence[str], query_key: str, k: int | None = None
) -> DataFrame:
    """Candidates ``query_key, key..., score`` of all queries; with ``k``, the best ``k`` that each task saw of each query."""
    schema = T.StructType([queries.schema[query_key], *(entries.schema[c] for c in key), T.StructField("score", T.DoubleType())])
    arrow = to_arrow_schema(schema)

    def found(ids: pa.Array, at: np.ndarray, scores: np.ndarray, *keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(at), COLLECTED):
            part = slice(start, start + COLLECTED)
            columns = [ids.take(pa.array(at[part])), *(pa.array(c[part]) for c in keys), pa.array(scores[part], pa.float64())]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, _Best] = {}

        def done() -> Iterator[pa.RecordBatch]:
            for b in best.values():
                b.merge()
                if b.known:
                    yield from found(b.ids, *b.known)
            best.clear()
            pa.default_memory_pool().release_unused()

        for batch in batches:
            for block, asked, data in zip(batch.column("block").to_pylist(), batch.column("query_data"), batch.column("data")):
                questions, rows = _unpacked(asked), _unpacked(data)
                ids = questions.column(query_key)
                own = [rows.column(c).to_numpy(zero_copy_only=False) for c in key]
                if k is None:
                    for at, of, scores in scorer(questions, rows, np.full(len(ids), -np.inf)):
                        yield from found(ids, at, scores, *(c[of] for c in own))
                    continue
                if block not in best:
                    # Blocks that come back later only cost candidates; those of a broadcast are few and all stay.
                    if sum(len(b.ids) for b in best.values()) >= BROADCAST_ROWS:
                        yield from done()
                    best[block] = _Best(ids, k)
                for at, of, scores in scorer(questions, rows, best[block].floor):
                    best[block].add(at, scores, [c[of] for c in own])
        yield from done()

    return _paired(entries, queries, k).mapInArrow(compare, schema)


def ranked(candidates: DataFrame, key: Sequence[str], query_key: str, k: int) -> DataFrame:
    """``query_key, rank, key..., score`` of the best ``k`` candidates of each query."""
    order = Window.partitionBy(query_key).orderBy(F.desc("score"), *key)
    return candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(query_key, "rank", *key, "score")
