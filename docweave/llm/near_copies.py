"""Near-duplicate documents by SetSketch registers over word shingles.

A sketch keeps, for each of its registers, the exponentially spaced level of
the smallest value that any shingle draws.  Registers of similar sets are
often equal, so documents that agree on a band of them are candidates; a
likelihood estimate from all registers drops most false ones, and the shingle
sets themselves confirm the rest.

Members of a band are first compared with one partner each.  Those that are not
in the same component then are compared in blocks: by their registers first, and
by their shingle sets only if these make them likely partners.  A block returns
only the links that join components, not the pairs that it looked at.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm.common import free_name, read_table, slices, stored
from docweave.llm.graph import connected_components

SHINGLE_WORDS = 5
#: Documents are linked from this similarity on, in hundredths.
SIMILARITY = 80
REGISTERS, BAND = 128, 4
#: Base and rate of the register levels, and the highest level.
BASE, RATE, TOP = 1.001, 20.0, (1 << 16) - 2
#: Pairs are confirmed if their estimate is at most four standard errors below the threshold.
MARGIN = 4 * (0.8 * 0.2 / REGISTERS) ** 0.5
#: Members of a band compared at once, and shingles that they have together.
BLOCK, BLOCK_SHINGLES = 2_048, 1 << 20
_MULTIPLIERS = (np.random.default_rng(11).integers(1, 1 << 63, REGISTERS, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)
SKETCH = "doc_id long, n_shingles long, same binary, registers binary"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles of ``words`` words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
    text with fewer words has one shingle of all of them; one without has none.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = split.flatten().dictionary_encode()
    tokens = coded.indices.to_numpy()
    names = np.array(coded.dictionary.to_pylist() or [""], object)
    real = (names != "")[tokens] if len(tokens) else np.zeros(0, bool)
    ends = np.concatenate([[0], np.cumsum(real)])[split.offsets.to_numpy() - split.offsets[0].as_py()]
    hashed = pd.util.hash_array(names, categorize=False)[tokens[real]]
    factor, n = np.uint64(0x9E3779B97F4A7C15), max(0, len(hashed) - words + 1)
    rolled = np.zeros(n, np.uint64)
    for i in range(words):
        rolled = (rolled + hashed[i : i + n]) * factor
        rolled ^= rolled >> np.uint64(32)
    rolled = _mix(rolled)
    sets = []
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
        if b - a >= words:
            sets.append(np.unique(rolled[a : b - words + 1]))
        elif b > a:
            one = np.array([b - a], np.uint64)
            for h in hashed[a:b]:
                one = _mix(one + h)
            sets.append(one)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Register levels of each set, one row per set; empty sets have level 0."""
    levels = np.zeros((len(sets), REGISTERS), np.uint16)
    some = [i for i, s in enumerate(sets) if len(s)]
    if not some:
        return levels
    every = np.concatenate([sets[i] for i in some])
    sizes = np.array([len(sets[i]) for i in some])
    at, least = np.cumsum(sizes) - sizes, np.empty((len(some), REGISTERS))
    for r in range(REGISTERS):
        least[:, r] = np.minimum.reduceat(every * _MULTIPLIERS[r], at)
    drawn = -np.log1p(-np.clip((least + 1) / 2.0**64, 1e-300, 1 - 1e-16)) / RATE
    levels[some] = np.clip(np.floor(1 - np.log(drawn) / np.log(BASE)), 0, TOP + 1)
    return levels


def estimate(above: np.ndarray, below: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Most likely similarity of two sets of sizes ``a`` and ``b``.

    ``above`` and ``below`` count the registers in which the first or the
    second sketch is higher.
    """
    equal, u = REGISTERS - above - below, a / (a + b)
    v = 1 - u

    def chance(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-12, 1)

    def likelihood(j: np.ndarray) -> np.ndarray:
        more, less = chance(u - v * j), chance(v - u * j)
        return above * np.log(more) + below * np.log(less) + equal * np.log(np.clip(1 - more - less, 1e-12, 1))

    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(18):
        left, right = low + (high - low) / 3, high - (high - low) / 3
        better = likelihood(left) < likelihood(right)
        low, high = np.where(better, left, low), np.where(better, high, right)
    return (low + high) / 2


def _sketch(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch.column("text"), words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([hashlib.md5(s.tobytes()).digest() if len(s) else None for s in sets], pa.binary()),
                 pa.array([r.tobytes() for r in sketches(sets)])], ["doc_id", "n_shingles", "same", "registers"])

    return rows


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = _registers(batch.column("registers")).reshape(batch.num_rows, -1, BAND).astype(np.uint64)
        keys = np.broadcast_to(np.arange(1, values.shape[1] + 1, dtype=np.uint64), values.shape[:2])
        for i in range(BAND):
            keys = _mix(keys * np.uint64(65_537) + values[:, :, i])
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(batch.column("id").to_numpy(), keys.shape[1])),
             pa.array(np.tile(np.arange(keys.shape[1], dtype=np.int8), batch.num_rows))], ["band", "id", "place"])


def _estimate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            x, y = _registers(batch.column("registers_a")), _registers(batch.column("registers_b"))
            found = estimate((x > y).sum(1), (x < y).sum(1), batch.column("size_a").to_numpy(), batch.column("size_b").to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(found)], ["a", "b", "likely"])


def _hashes(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch.column("text"), words)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([s.tobytes() for s in sets], pa.binary())], ["id", "shingles"])

    return rows


def _partners(rows: pa.Table, similarity: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Function from a member's row and the components of all rows to the rows of its likely partners.

    Partners lie in the second block and in another component, and have enough
    equal registers.  Pairs that meet in an earlier band too are left to that one.
    """
    least = (similarity / 100 - MARGIN - 0.05) * REGISTERS
    registers, place = _registers(rows["registers"]), rows["place"][0].as_py()
    second = np.flatnonzero(rows["own"].to_numpy() == rows["j"][0].as_py())
    theirs = registers[second]

    def partners(x: int, of: np.ndarray) -> np.ndarray:
        apart = of[second] != of[x]
        if not apart.any():
            return second[:0]
        equal = theirs == registers[x]
        # Eight registers are added at once: every byte of a sum counts one of them.
        count = (equal.view(np.uint64).sum(1) * np.uint64(0x0101010101010101)) >> np.uint64(56)
        likely = np.flatnonzero(apart & (count >= least))
        met = equal[likely, : place * BAND].reshape(len(likely), place, BAND).all(2).any(1)
        return second[likely[~met]]

    return partners


def _with_partners(similarity: int) -> Callable[[pa.Table], pa.Table]:
    """Members of two blocks of one band that have a likely partner there."""
    def block(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        of, partners, some = rows["component"].to_numpy(), _partners(rows, similarity), np.zeros(rows.num_rows, bool)
        for x in np.flatnonzero(rows["own"].to_numpy() == rows["i"][0].as_py()):
            y = partners(x, of)
            some[y] = True
            some[x] |= len(y) > 0
        return rows.filter(pa.array(some))

    return block


def _links_within(similarity: int) -> Callable[[pa.Table], pa.Table]:
    """Links between two blocks of one band that join different components.

    Likely partners are confirmed on their full sets.  Once linked, their
    components count as one, so a block returns fewer links than it has members.
    """
    def block(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        ids, of, sets = rows["id"].to_numpy(), rows["component"].to_numpy().copy(), rows["shingles"].to_pylist()
        partners, sizes = _partners(rows, similarity), np.array([len(s) // 8 for s in sets])
        codes = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True)[1].astype(np.int32)
        begins, present = np.cumsum(sizes) - sizes, np.zeros(len(codes), np.int32)
        found: list[tuple[int, int]] = []
        for x in np.flatnonzero(rows["own"].to_numpy() == rows["i"][0].as_py()):
            y = partners(x, of)
            if not len(y):
                continue
            mine = codes[begins[x] : begins[x] + sizes[x]]
            present[mine] = 1
            shared = np.add.reduceat(present[codes], begins)[y]
            present[mine] = 0
            y = y[100 * shared >= similarity * (sizes[x] + sizes[y] - shared)]
            joined, at = np.unique(of[y], return_index=True)
            found += [(ids[x], ids[i]) for i in y[at]]
            of[np.isin(of, joined)] = of[x]
        return pa.table({"a": pa.array([f[0] for f in found], pa.int64()), "b": pa.array([f[1] for f in found], pa.int64())})

    return block


def _confirm(words: int, similarity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text_a"):
            one, two = (shingle_sets(batch.column(c), words) for c in ("text_a", "text_b"))
            good = []
            for x, y in zip(one, two):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * shared >= similarity * (len(x) + len(y) - shared) > 0)
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return rows


def group_copies(docs: DataFrame, words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Components of documents whose shingle sets are similar enough.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest ``doc_id`` reachable by links) and ``kept``
    (whether that is its own).  Texts that are null or without words link with
    nothing.  Equal sets are compared once.  Only ``doc_id`` and ``text`` are read.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    members = stored(rows.mapInArrow(_sketch(words), SKETCH), "sketches")
    kinds = stored(members.where("same is not null and doc_id is not null").groupBy("same").agg(
        F.min("doc_id").alias("id"), F.any_value("n_shingles").alias("size"), F.any_value("registers").alias("registers")), "shingle-sets")

    bands = stored(kinds.select("id", "registers").mapInArrow(_bands, "band long, id long, place byte"), "bands")
    shared = stored(bands.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1"), "shared-bands")
    pairs = bands.join(shared, "band").where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()

    def side(name: str) -> DataFrame:
        return kinds.select(F.col("id").alias(name), F.col("size").alias(f"size_{name}"), F.col("registers").alias(f"registers_{name}"))

    least = similarity / 100 - MARGIN
    likely = stored(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(
        _estimate_pairs, "a long, b long, likely double").where(F.col("likely") >= least), "likely-pairs")

    def confirmed(found: DataFrame) -> DataFrame:
        """The pairs whose sets are similar, by the texts of their documents."""
        found = stored(found, "pairs")
        # Stored first, so that Spark knows how few they are and need not shuffle all texts.
        involved = stored(found.select(F.col("a").alias("doc_id")).union(found.select("b")).distinct(), "pair-ids")
        texts = stored(rows.join(involved, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "pair-texts")
        both = found.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
        return stored(both.mapInArrow(_confirm(words, similarity), "a long, b long"), "links")

    def across(found: DataFrame, components: DataFrame) -> DataFrame:
        """The pairs that lie in different components so far."""
        named = found.join(components.toDF("a", "in_a"), "a", "left").join(components.toDF("b", "in_b"), "b", "left")
        return named.where("coalesce(in_a, a) <> coalesce(in_b, b)").select("a", "b")

    best = stored(likely.groupBy("b").agg(F.max_by("a", F.struct("likely", "a")).alias("a")).select("a", "b"), "best-pairs")
    links = confirmed(best)
    components = stored(connected_components(links), "components")
    rest = across(likely.join(best, ["a", "b"], "left_anti"), components)

    # Members of one band that its first member did not bring together; bands with the same members count once.
    mixed = stored(bands.join(shared.where("n > 2").select("band"), "band").join(components.toDF("id", "in_id"), "id", "left").join(
        kinds.select("id", "size"), "id").select("band", "place", "id", "size", F.coalesce("in_id", "id").alias("component")), "band-members")
    split = stored(mixed.groupBy("band", "place").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"), F.sum("size").alias("shingles"),
        F.bit_xor(F.xxhash64("id")).alias("who"),
    ).where("low <> high").groupBy("who", "n", "shingles").agg(F.min_by("band", "place").alias("band")).select(
        "band", F.ceil(F.greatest(F.col("n") / BLOCK, F.col("shingles") / BLOCK_SHINGLES)).alias("blocks")), "mixed-bands")
    dealt = (
        mixed.join(split, "band")
        .withColumn("own", F.pmod(F.hash("id"), "blocks").cast("long"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .join(kinds.select("id", "registers"), "id")
        .select("band", "place", "id", "component", "registers", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    likely_members = stored(dealt.groupBy("band", "i", "j").applyInArrow(_with_partners(similarity), dealt.schema), "band-partners")
    wanted = stored(likely_members.select(F.col("id").alias("doc_id")).distinct(), "band-ids")
    sets = stored(rows.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]).mapInArrow(
        _hashes(words), "id long, shingles binary").where("length(shingles) > 0"), "band-sets")
    within = stored(likely_members.join(sets, "id").groupBy("band", "i", "j").applyInArrow(
        _links_within(similarity), "a long, b long"), "band-links")
    more = stored(confirmed(rest).union(within), "other-links")
    if not more.isEmpty():
        components = stored(connected_components(links.union(more)), "components")

    found = stored(kinds.select("same", "id").join(components.toDF("id", "component"), "id", "left").select(
        "same", F.coalesce("component", "id").alias("component_id")), "copy-groups")
    component = F.coalesce("component_id", "doc_id")
    return members.select("doc_id", "n_shingles", "same").join(found, "same", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def without_copies(docs: DataFrame, words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """One document of each group of near copies, and all others, with all their columns.

    Rows that share a ``doc_id`` count as one document and stay or go together.
    """
    own = free_name(docs, "dropped_id")
    dropped = stored(group_copies(docs, words, similarity).where("not kept").select(F.col("doc_id").alias(own)).distinct(), "dropped-copies")
    return docs.join(dropped, docs["doc_id"] == dropped[own], "left_anti").select(*docs.columns)


def copied_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among all documents, by shingles of four words."""
    return group_copies(read_table(spark, root, "documents"), words=4)
