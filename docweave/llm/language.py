"""Language identification with bit-sliced Bloom filters of character n-grams.

All languages share one table of slots.  A slot holds one bit per language, so
the slots of an n-gram, and-ed together, give all languages that contain it at
once.  Per document the bits are counted by language, the counts are corrected
for each filter's false-positive rate, and the largest share decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm.common import read_table, slices

GRAM = 4
SLOTS = 1 << 20
HASHES = 3
#: Documents learned from, per language; a bound on the training sample, not on what is classified.
SAMPLE = 5_000
#: A language holds an n-gram that it uses at least so often, compared with the language using it most.
LEAST_SHARE = 0.2
UNDETERMINED = "und"

#: Byte to byte: lower-case ASCII letters and all bytes of longer characters stay, the rest is a space.
_KEPT = np.full(256, 32, np.uint8)
_KEPT[97:123] = np.arange(97, 123)
_KEPT[128:] = np.arange(128, 256)


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all texts as 32-bit integers, and how many each text has.

    Texts are lower-cased UTF-8 with one space for anything between words and
    at both ends.
    """
    padded = pc.binary_join_element_wise("", pc.utf8_lower(pc.fill_null(texts, "")), "", " ")
    ends = np.cumsum(pc.binary_length(padded).to_numpy(zero_copy_only=False), dtype=np.int64)
    data = _KEPT[np.frombuffer(pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(padded)], pa.int32()), padded), "")[0].as_buffer(), np.uint8)]
    starts = np.concatenate([[0], ends[:-1]])
    keep = (data != 32) | (np.concatenate([[0], data[:-1]]) != 32)
    keep[starts] = True
    held = np.concatenate([[0], np.cumsum(keep)])
    data = data[keep].astype(np.uint32)
    if len(data) < GRAM:
        return np.zeros(0, np.uint32), np.zeros(len(ends), np.int64)
    values = data[: len(data) - GRAM + 1].copy()
    for i in range(1, GRAM):
        values |= data[i : len(data) - GRAM + 1 + i] << np.uint32(8 * i)
    counts = np.maximum(held[ends] - held[starts] - GRAM + 1, 0)
    inside = np.zeros(len(values) + 1, np.int64)
    has = counts > 0
    inside[held[starts][has]] += 1
    np.add.at(inside, held[starts][has] + counts[has], -1)
    return values[np.cumsum(inside[:-1]) > 0], counts


def slots_of(values: np.ndarray) -> list[np.ndarray]:
    """Slots of each n-gram, from different bits of one multiplicative hash."""
    mixed = values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return [((mixed >> np.uint64(4 + 20 * i)) & np.uint64(SLOTS - 1)).astype(np.int32) for i in range(HASHES)]


@dataclass
class LanguageFilters:
    """Languages by frequency, and the slots: one row of 64-bit words per 64 languages."""

    languages: list[str]
    planes: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        filled = [np.mean((self.planes[i // 64] >> np.uint64(i % 64)) & np.uint64(1)) for i in range(len(self.languages))]
        return np.array(filled) ** HASHES

    def shares(self, texts: pa.Array, rates: np.ndarray) -> np.ndarray:
        """Corrected share of each text's n-grams that each language contains."""
        values, counts = grams(texts)
        found = np.zeros((len(counts), len(self.languages)))
        some = np.flatnonzero(counts)
        if not len(some):
            return found
        at = (np.cumsum(counts) - counts)[some]
        slots = slots_of(values)
        for p, plane in enumerate(self.planes):
            known = plane[slots[0]]
            for s in slots[1:]:
                known &= plane[s]
            for i in range(64 * p, min(64 * p + 64, len(self.languages))):
                found[some, i] = np.add.reduceat((known >> np.uint64(i % 64)) & np.uint64(1), at)
        raw = found / np.maximum(counts, 1)[:, None]
        return np.clip((raw - rates) / (1 - rates), 0, 1)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        languages = batch.column("language").to_numpy()
        values, counts = grams(batch.column("text"))
        keys, n = np.unique((np.repeat(languages.astype(np.uint64), counts) << np.uint64(32)) | values, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array((keys >> np.uint64(32)).astype(np.int32)),
                                          pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(n.astype(np.int64))],
                                         ["language", "gram", "n"])


def _mark_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = slots_of(batch.column("gram").to_numpy().astype(np.uint32))
        for s in slots:
            yield pa.RecordBatch.from_arrays([batch.column("plane"), pa.array(s), batch.column("bits")], ["plane", "slot", "bits"])


def learn_filters(labelled: DataFrame, sample: int = SAMPLE) -> LanguageFilters:
    """Filters from rows with ``doc_id``, ``text`` and ``lang``; null texts and languages are left out.

    About ``sample`` documents per language are learned from, chosen by a hash
    of their id.  What reaches the driver is the table of slots, whose size is
    fixed.
    """
    rows = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes, key=lambda x: (-sizes[x], x))
    planes = np.zeros((max(1, -(-len(languages) // 64)), SLOTS), np.uint64)
    if not languages:
        return LanguageFilters([], planes)
    spark = labelled.sparkSession
    known = spark.createDataFrame(
        [(x, i, int(min(1.0, sample / sizes[x]) * 1_000_000)) for i, x in enumerate(languages)], "lang string, language int, part long")
    chosen = rows.join(F.broadcast(known), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("part"))
    counted = (
        chosen.select("language", "text").mapInArrow(_count_grams, "language int, gram long, n long")
        .groupBy("gram", "language").agg(F.sum("n").alias("n")))
    totals = counted.groupBy("language").agg(F.sum("n").alias("total"))
    shares = counted.where("n > 1").join(F.broadcast(totals), "language").withColumn("share", F.col("n") / F.col("total"))
    held = (
        shares.groupBy("gram").agg(F.max("share").alias("most"), F.collect_list(F.struct("language", "share")).alias("by"))
        .select("gram", "most", F.explode("by").alias("x")).where(F.col("x.share") >= LEAST_SHARE * F.col("most"))
        .groupBy("gram", F.expr("cast(x.language div 64 as int)").alias("plane"))
        .agg(F.bit_or(F.expr("shiftleft(1L, x.language % 64)")).alias("bits")))
    table = (
        held.select("gram", "plane", "bits").mapInArrow(_mark_slots, "plane int, slot int, bits long")
        .groupBy("plane", "slot").agg(F.bit_or("bits").alias("bits")).toArrow())
    planes[table["plane"].to_numpy(), table["slot"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return LanguageFilters(languages, planes)


def _predict(filters) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: LanguageFilters = filters.value
        rates = model.false_positive_rates()
        for batch in slices(batches, "text"):
            texts = batch.column("text")
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if model.languages:
                shares = model.shares(texts, rates)
                best, total = shares.argmax(1), shares.sum(1)
                score = np.where(total > 0, shares.max(1) / np.where(total > 0, total, 1), 1 / len(model.languages))
                named = np.array(model.languages, object)[best]
            else:
                named, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.where(lettered, named, UNDETERMINED), pa.string()),
                 pa.array(np.where(lettered, score, 0.0))], ["doc_id", "lang_pred", "score"])

    return rows


def predict_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Language of each whole text: ``doc_id``, ``lang_pred`` and ``score``, the winner's part of all shares.

    Texts that are null or without a letter are ``und`` with score 0.  Texts
    with letters but no known n-gram get the most frequent language.  Only
    ``doc_id`` and ``text`` are read; repeated rows give repeated results.
    """
    model = docs.sparkSession.sparkContext.broadcast(filters)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_predict(model), "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the fold that is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents")
    filters = learn_filters(docs.where(~held_out(F.col("doc_id"), 4, 2)))
    return predict_language(docs, filters).select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "lang_pred", "score")
