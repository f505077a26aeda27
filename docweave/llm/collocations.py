"""Collocations: phrases whose words occur together more often than their parts suggest.

Texts are cut into chunks wherever a window of words has a hash that divides
evenly, so the same passage is cut in the same places wherever it stands
(prefix-free parsing).  Neighbouring chunks share that window.  Each distinct
chunk is kept once with the number of its occurrences, and phrases are counted
inside distinct chunks, with that weight.  A phrase inside a shared window
counts for the chunk in which its first word is not part of the window at the
end, so once.

A phrase is at most as frequent as its parts.  Words that are too rare end a
piece of text like punctuation does, and a phrase is only counted if both of its
parts that are one word shorter are frequent.  For that, hashes of phrases are
counted in buckets, one number of words after the other, and a bitmap keeps the
full buckets.  It may let rare phrases through to the exact count, which
comes last, but holds none back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docweave.llm.common import read_table, slices, stored

LONGEST = 5
#: One window in so many ends a chunk.
MODULUS = 16
#: Bits for each frequent phrase, and the size at which the bitmap stops growing (32 MB).
BITS_EACH, MOST_BITS = 16, 1 << 28
#: Phrase hashes are counted in buckets, one for each word of the corpus or this many, and buckets in blocks.
FEWEST_BUCKETS, BLOCK_BITS = 1 << 22, 22
#: Phrases held by a task before it sums them up.
HELD = 1 << 21
BREAK = "."
COUNTS = "lang string, phrase string, f long"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _strings(names: pa.Array) -> np.ndarray:
    return names.to_numpy(zero_copy_only=False) if len(names) else np.array([""], object)


def _hashes(names: pa.Array) -> np.ndarray:
    return pd.util.hash_array(_strings(names), categorize=False)


def _rolled(words: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on; the last positions are left out."""
    n = max(0, len(words) - size + 1)
    mixed = seeds[:n].copy()
    for i in range(size):
        mixed = (mixed + words[i : i + n]) * _FACTOR
        mixed ^= mixed >> np.uint64(29)
    return mixed


class Bitmap:
    """Which phrase hashes may belong to a frequent phrase."""

    def __init__(self, bits: int, slots: np.ndarray, values: np.ndarray):
        self.bits, self.words = np.uint64(bits), np.zeros(bits >> 6, np.uint64)
        self.words[slots] = values.view(np.uint64)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes % self.bits
        return (self.words[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def _bitmap(buckets: DataFrame) -> Bitmap:
    """Bitmap of ``bucket``, the lower bits of phrase hashes."""
    bits, wanted = 1 << 16, buckets.count() * BITS_EACH
    while bits < min(wanted, MOST_BITS):
        bits *= 2
    at = buckets.select(F.col("bucket").bitwiseAND(bits - 1).alias("at"))
    found = at.groupBy(F.shiftright("at", 6).alias("slot")).agg(F.expr("bit_or(shiftleft(1L, CAST(at & 63 AS INT)))").alias("value")).toArrow()
    return Bitmap(bits, found["slot"].to_numpy(), found["value"].to_numpy())


def _word_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            hashes = _rolled(_hashes(batch.column("phrase")), _hashes(batch.column("lang")), 1)
            yield pa.RecordBatch.from_arrays([pa.array((hashes % np.uint64(MOST_BITS)).astype(np.int64))], ["bucket"])


class Pieces:
    """Words of texts in order, with the piece of text that each is in.

    Pieces end at ``[.,;:!?]`` and at line breaks; A-Z are lower-cased.
    """

    def __init__(self, langs: pa.Array, texts: pa.Array):
        marked = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(texts, "")), r"[.,;:!?\n-\r]", f" {BREAK} ")
        split = pc.ascii_split_whitespace(marked)
        coded = split.flatten().dictionary_encode()
        self.names, codes = coded.dictionary, coded.indices.to_numpy()
        at = split.offsets.to_numpy() - split.offsets[0].as_py()
        text = np.repeat(np.arange(len(texts)), np.diff(at))
        listed = _strings(self.names)
        ends = ((listed == BREAK) | (listed == ""))[codes] if len(codes) else np.zeros(0, bool)
        self.codes, self.text = codes[~ends], text[~ends]
        self.piece = (np.cumsum(ends) + text)[~ends]
        self.langs = langs

    def seeds(self) -> np.ndarray:
        return _hashes(self.langs)[self.text] if len(self.text) else np.zeros(0, np.uint64)


def _joined(names: pa.Array, codes: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Words of each range of ``codes``, joined by spaces; ranges may overlap."""
    sizes = ends - begins
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - begins, sizes)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), names.take(pa.array(codes[at]))), " ")


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        pieces = Pieces(batch.column("lang"), batch.column("text"))
        if len(pieces.codes):
            langs = batch.column("lang").dictionary_encode()
            size = len(pieces.names)
            found, n = np.unique(langs.indices.to_numpy()[pieces.text].astype(np.int64) * size + pieces.codes, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(found // size)), pieces.names.take(pa.array(found % size)), pa.array(n)], ["lang", "phrase", "f"])


def _chunks(words, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Chunks of frequent words with their numbers; ``last`` marks those at the end of a piece, which share no words with a next one."""
    shared = longest - 1

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            pieces = Pieces(batch.column("lang"), batch.column("text"))
            if not len(pieces.codes):
                continue
            hashes, seeds = _hashes(pieces.names)[pieces.codes], pieces.seeds()
            common = words.value.has(_rolled(hashes, seeds, 1))
            piece = (np.cumsum(~common) + pieces.piece)[common]
            codes, hashes, text = pieces.codes[common], hashes[common], pieces.text[common]
            n = len(codes)
            if not n:
                continue
            starts = np.ones(n, bool)
            starts[1:] = piece[1:] != piece[:-1]
            cut = _rolled(hashes, np.zeros(n, np.uint64), shared) % np.uint64(MODULUS) == 0
            starts[: len(cut)] |= cut & (piece[shared - 1 :] == piece[: len(cut)])
            begins = np.flatnonzero(starts)
            ends = np.append(begins[1:], n)
            last = np.append(piece[begins[1:]] != piece[begins[:-1]], True)
            ends = np.where(last, ends, ends + shared)
            long = ends - begins > 1
            begins, ends, last = begins[long], ends[long], last[long]
            table = pa.table({
                "lang": batch.column("lang").take(pa.array(text[begins])), "chunk": _joined(pieces.names, codes, begins, ends), "last": pa.array(last)})
            counted = table.group_by(["lang", "chunk", "last"]).aggregate([([], "count_all")]).rename_columns({"count_all": "n"})
            yield from counted.select(["lang", "chunk", "last", "n"]).combine_chunks().to_batches()

    return rows


class Chunks:
    """Words of distinct chunks, and which phrases start in their own part."""

    def __init__(self, batch: pa.RecordBatch, longest: int):
        split = pc.split_pattern(batch.column("chunk"), " ")
        coded = split.flatten().dictionary_encode()
        at = split.offsets.to_numpy() - split.offsets[0].as_py()
        self.names, self.codes, self.chunk = coded.dictionary, coded.indices.to_numpy(), np.repeat(np.arange(batch.num_rows), np.diff(at))
        self.own = at[1:] - np.where(batch.column("last").to_numpy(zero_copy_only=False), 0, longest - 1)
        self.seeds, self.hashed = _hashes(batch.column("lang"))[self.chunk], _hashes(self.names)[self.codes]

    def hashes(self, size: int) -> np.ndarray:
        return _rolled(self.hashed, self.seeds, size)

    def begins(self, parts: Bitmap, size: int) -> np.ndarray:
        """Where phrases of ``size`` words begin whose two parts that are a word shorter may be frequent."""
        likely = parts.has(self.hashes(size - 1))
        at = np.flatnonzero(likely[:-1] & likely[1:])
        return at[(self.chunk[at] == self.chunk[at + size - 1]) & (at < self.own[self.chunk[at]])]


def _bucket_counts(parts, size: int, longest: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Weights of phrase hashes, summed in the task, by blocks of buckets."""
    def packed(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        every, weights = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(every)
        every, weights = every[order], weights[order]
        firsts = np.flatnonzero(np.diff(every, prepend=-1))
        every, sums = every[firsts], np.add.reduceat(weights, firsts)
        begins = np.flatnonzero(np.diff(every >> BLOCK_BITS, prepend=-1))
        # The upper bits of sorted numbers come in long runs, which Spark's compression takes out.
        parts = [x.tobytes() for kind in (every.astype(np.uint16), (every >> 16 & 63).astype(np.uint8), sums) for x in np.split(kind, begins[1:])]
        low, high, total = (pa.array(parts[i * len(begins) : (i + 1) * len(begins)], pa.binary()) for i in range(3))
        return pa.RecordBatch.from_arrays([pa.array(every[begins] >> BLOCK_BITS), low, high, total], ["block", "low", "high", "sums"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = [], 0
        for batch in slices(batches, "chunk"):
            chunks = Chunks(batch, longest)
            at = chunks.begins(parts.value, size)
            if len(at):
                found.append(((chunks.hashes(size)[at] % np.uint64(buckets)).astype(np.int64), batch.column("n").to_numpy()[chunks.chunk[at]]))
                n += len(at)
            if n > HELD:
                yield packed(found)
                found, n = [], 0
        if found:
            yield packed(found)

    return rows


def _full_buckets(least: int) -> Callable[[pa.Table], pa.Table]:
    def block(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        base = rows["block"][0].as_py() << BLOCK_BITS
        low, high, sums = (np.frombuffer(b"".join(rows[c].to_pylist()), kind) for c, kind in (("low", np.uint16), ("high", np.uint8), ("sums", np.int64)))
        sums = np.bincount(high.astype(np.int64) << 16 | low, sums)
        return pa.table({"bucket": pa.array(np.flatnonzero(sums >= least) + base)})

    return block


def _phrases(parts: list, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Phrases that may be frequent, with their weights.  ``parts`` holds a bitmap for each number of words but the largest."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "chunk"):
            chunks = Chunks(batch, longest)
            for size in range(2, longest + 1):
                at = chunks.begins(parts[size - 2].value, size)
                if size < longest:
                    at = at[parts[size - 1].value.has(chunks.hashes(size)[at])]
                if len(at):
                    of = pa.array(chunks.chunk[at])
                    table = pa.table({"lang": batch.column("lang").take(of), "phrase": _joined(chunks.names, chunks.codes, at, at + size), "n": batch.column("n").take(of)})
                    counted = table.group_by(["lang", "phrase"]).aggregate([("n", "sum")]).rename_columns({"n_sum": "f"})
                    yield from counted.append_column("size", pa.array(np.full(len(counted), size, np.int32))).select(
                        ["lang", "phrase", "f", "size"]).combine_chunks().to_batches()

    return rows


def phrase_counts(docs: DataFrame, least: int = 100, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Exact counts of frequent words and phrases, and the number of words, by language.

    Returns ``lang, phrase, f, size`` of all phrases of up to ``longest`` words
    with ``f >= least``, and ``lang, n``.  Occurrences may overlap; none runs
    over the end of a piece.  A null ``lang`` is ``und``, a null text is empty;
    other columns are not read.  Empty tables give no rows.
    """
    if longest < 2:
        raise ValueError("phrases have two words at least")
    spark = docs.sparkSession
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = stored(rows.mapInArrow(_word_counts, COUNTS).groupBy("lang", "phrase").agg(F.sum("f").alias("f")), "word-counts")
    frequent = stored(words.where(F.col("f") >= least), "frequent-words")
    parts = [spark.sparkContext.broadcast(_bitmap(frequent.mapInArrow(_word_buckets, "bucket long")))]
    chunks = stored(rows.mapInArrow(_chunks(parts[0], longest), "lang string, chunk string, last boolean, n long").groupBy(
        "lang", "chunk", "last").agg(F.sum("n").alias("n")), "chunks")
    buckets, wanted = FEWEST_BUCKETS, words.agg(F.sum("f")).first()[0] or 0
    while buckets < wanted:
        buckets *= 2
    for size in range(2, longest):
        found = chunks.mapInArrow(_bucket_counts(parts[-1], size, longest, buckets), "block long, low binary, high binary, sums binary")
        full = stored(found.groupBy("block").applyInArrow(_full_buckets(least), "bucket long"), f"buckets-{size}")
        parts.append(spark.sparkContext.broadcast(_bitmap(full)))
    phrases = chunks.mapInArrow(_phrases(parts, longest), f"{COUNTS}, size int").groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f"))
    counts = stored(frequent.withColumn("size", F.lit(1)).unionByName(phrases.where(F.col("f") >= least)), "phrases")
    return counts, words.groupBy("lang").agg(F.sum("f").alias("n"))


def _words(first, count):
    """``count`` words of the phrase from word ``first`` on."""
    return F.array_join(F.slice("words", first, count), " ")


def collocations(docs: DataFrame, least: int = 100, longest: int = LONGEST, top: int = 2000, inside: int = 100) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    A phrase with ``a`` occurrences is cut in two wherever that gives the lowest
    ``score = floor(1000 * a * n / (l * r))``, of parts with ``l`` and ``r``
    occurrences among ``n`` words; ties go to the shorter first part.  Phrases
    that occur inside a longer one in at least ``inside`` of 100 cases are left
    out.  Returns ``lang, rank, phrase, a, l, r, n, score``, ranked by score,
    then ``a``, both descending, then the phrase in byte order.  Nulls, empty
    tables and other columns are as in :func:`phrase_counts`; repeated rows count
    each time.
    """
    counts, totals = phrase_counts(docs, least, longest)
    phrases = counts.where("size > 1").withColumn("words", F.split("phrase", " "))
    # Exact in 38 digits, where a product of counts may pass 64 bits.
    exact = "(1000BD * CAST(a AS DECIMAL(16)) * CAST(n AS DECIMAL(16))) div (CAST(l AS DECIMAL(16)) * CAST(r AS DECIMAL(16)))"
    cuts = phrases.select("lang", "phrase", F.col("f").alias("a"), "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _words(F.lit(1), F.col("k")).alias("first"), _words(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    parts = counts.select("lang", "phrase", "f")
    scored = cuts.join(parts.toDF("lang", "first", "l"), ["lang", "first"]).join(parts.toDF("lang", "rest", "r"), ["lang", "rest"]).join(
        totals, "lang").withColumn("score", F.expr(exact))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda m: F.transform(
        F.sequence(F.lit(1), F.col("size") - m + 1), lambda i: _words(i, m))))
    held = phrases.where("size > 2").select("lang", "f", F.explode(spans).alias("phrase")).groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    kept = best.join(held, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < inside * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest collocations of each language over all documents."""
    return collocations(read_table(spark, root, "documents"))
