"""Benchmark items that occur in documents, with a few edits allowed.

An item may differ from its occurrence by a number of edits that depends on
its length.  Cut into one piece more than that number, at least one piece must
occur unchanged.  One automaton finds all pieces of all items in a document;
around each hit, the bit-parallel edit distance of Myers decides.  Short items
must occur unchanged and as whole words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce
from unicodedata import category

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm.common import keep_rows, read_table, slices

#: Edits allowed, as a part of an item's length.
ERROR_RATE = 0.06
#: Shorter items match without edits only, and not within a word.
LEAST_CHARS = 20
#: Characters of scripts without spaces between words: Thai, Lao, Burmese, Khmer, Chinese and Japanese.
UNSPACED = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\u312f\u3190-\u9fff\ua9e0-\ua9ff\uaa60-\uaa7f\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")
#: Items are matched in blocks of so many characters, each sent to all tasks.
BLOCK_CHARS = 8_000_000


def plain(text: str) -> str:
    """Lower case with single spaces; what items and documents are compared in."""
    return " ".join(text.lower().split())


def within_word(text: str, at: int) -> bool:
    """Whether the characters before and after a place belong to one word, in a script that parts words."""
    near = text[max(at - 1, 0) : at + 1]
    return 0 < at < len(text) and all(category(c)[0] in "LMN" for c in near) and not UNSPACED.search(near)


class Pattern:
    """One item: its text, its error budget and, once needed, the positions of each character as bits."""

    def __init__(self, text: str, rate: float):
        self.text, self.short = text, len(text) < LEAST_CHARS
        self.budget = 0 if self.short else int(rate * len(text))
        self.bits: dict[str, int] = {}

    def pieces(self) -> Iterator[tuple[int, str]]:
        n = self.budget + 1
        edges = [len(self.text) * i // n for i in range(n + 1)]
        return ((a, self.text[a:b]) for a, b in zip(edges, edges[1:]))

    def nearest(self, window: str) -> tuple[int, int]:
        """Fewest edits between the item and any part of the window, and where that part ends."""
        if not self.bits:
            for i, c in enumerate(self.text):
                self.bits[c] = self.bits.get(c, 0) | 1 << i
        size = len(self.text)
        full, high = (1 << size) - 1, 1 << (size - 1)
        plus, minus, distance = full, 0, size
        best = (size, 0)
        for at, c in enumerate(window, 1):
            equal = self.bits.get(c, 0)
            down = equal | minus
            across = (((equal & plus) + plus) ^ plus) | equal
            more = minus | (full & ~(across | plus))
            less = plus & across
            if more & high:
                distance += 1
            elif less & high:
                distance -= 1
                if distance < best[0]:
                    best = (distance, at)
            more, less = more << 1 & full, less << 1 & full
            plus = less | (full & ~(down | more))
            minus = more & down
        return best


class Matcher:
    """All items of one block, with an automaton over their pieces."""

    def __init__(self, items: list[tuple[int, str]], rate: float):
        self.items = [(i, Pattern(t, rate)) for i, t in items]
        self.automaton = ahocorasick.Automaton()
        places: dict[str, list[tuple[int, int]]] = {}
        for n, (_, pattern) in enumerate(self.items):
            for offset, piece in pattern.pieces():
                places.setdefault(piece, []).append((n, offset))
        for piece, found in places.items():
            self.automaton.add_word(piece, (len(piece), found))
        self.automaton.make_automaton()

    def find(self, text: str | None) -> dict[int, tuple[int, int]]:
        """Items in the text: the fewest edits and the end of that occurrence in the plain text, by item id."""
        found: dict[int, tuple[int, int]] = {}
        if not text or not self.items:
            return found
        text, tried = plain(text), set()
        for end, (size, places) in self.automaton.iter(text):
            for n, offset in places:
                item, pattern = self.items[n]
                start, budget = end + 1 - size - offset, pattern.budget
                if pattern.short and (within_word(text, start) or within_word(text, end + 1)):
                    continue
                if found.get(item, (budget + 1,))[0] == 0 or (n, start // (budget + 1)) in tried:
                    continue
                tried.add((n, start // (budget + 1)))
                if text.startswith(pattern.text, max(start, 0)):
                    found[item] = (0, max(start, 0) + len(pattern.text))
                    continue
                first = max(0, start - 2 * budget - 1)
                edits, at = pattern.nearest(text[first : start + len(pattern.text) + 2 * budget + 1])
                if edits <= budget and edits < found.get(item, (budget + 1,))[0]:
                    found[item] = (edits, first + at)
        return found


#: The items last matched in this worker, and their matcher.
_LAST: list = [None, None]


def _matcher(shared, rate: float) -> Matcher:
    if _LAST[0] is not shared.value:
        _LAST[:] = [shared.value, Matcher(shared.value, rate)]
    return _LAST[1]


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The plain items (``item_id``, ``text``), one bounded block after the other."""
    items = benchmark.where("item_id is not null and text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    for n in range(blocks):
        rows = items.where(F.pmod(F.hash("item_id", "text"), F.lit(blocks)) == n).select(F.col("item_id").cast("long"), "text").toArrow()
        texts = [(i, plain(t)) for i, t in zip(rows["item_id"].to_pylist(), rows["text"].to_pylist())]
        yield sorted({(i, t) for i, t in texts if t})


def _find_in(shared, rate: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _matcher(shared, rate)
        for batch in slices(batches, "text"):
            hits = [(d, i, e, at) for d, t in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                    for i, (e, at) in matcher.find(t).items()]
            columns = list(zip(*hits)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "edits", "found_end"])

    return rows


def find_items(docs: DataFrame, benchmark: DataFrame, rate: float = ERROR_RATE) -> DataFrame:
    """Benchmark items in documents: ``doc_id``, ``item_id``, ``edits`` and ``found_end``.

    One row per document and item, with the fewest edits seen and the end of
    that place in the plain text.  Null and empty texts and items match
    nothing; items under ``LEAST_CHARS`` match unchanged and as whole words.
    Only the ids and texts are read; repeated rows give repeated results.
    """
    context, rows = docs.sparkSession.sparkContext, docs.select(F.col("doc_id").cast("long"), "text")
    found = [rows.mapInArrow(_find_in(context.broadcast(items), rate), "doc_id long, item_id long, edits long, found_end long")
             for items in item_blocks(benchmark)]
    return reduce(DataFrame.union, found)


def without_items(docs: DataFrame, benchmark: DataFrame, rate: float = ERROR_RATE) -> DataFrame:
    """The documents in which no benchmark item occurs, with all their columns."""
    for items in item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def judge(shared=shared):
            matcher = _matcher(shared, rate)
            return lambda texts: np.array([not matcher.find(t) for t in texts.to_pylist()], bool)

        docs = keep_rows(docs, judge)
    return docs


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the number of edits."""
    return find_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
