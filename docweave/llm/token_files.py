"""Token ids of documents in ORC files, in the order of their ids.

Each row holds one document: ``doc_id``, ``part`` (its range of ids, one file
or more), ``part_start`` (ids before it in that range), ``n_tokens`` and
``ids``.  ORC stores the ids as run-length encoded integers in stripes that
are read in parallel; row indexes and Bloom filters on ``doc_id`` let a lookup
skip all stripes but those that may hold the document.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docweave.llm.common import read_table, slices
from docweave.session import work_dir

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(32 << 20),
}
FILE_SCHEMA = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"

#: Parts of words remembered per Python worker.
CACHED_PARTS = 200_000
#: Bytes of text encoded at once.
ENCODED = 1 << 20
#: Characters on whose class and case Python and the tokenizer agree: ASCII and most Latin letters.
PLAIN = "\\t-\\r -~¡-įĲ-ſ"
LETTERS, DIGITS = "a-zªµºß-öø-ſ", "0-9²³¹¼-¾"


class WordEncoder:
    """Encodes texts by parts of words, remembering these, with a tokenizer that never joins them.

    That holds for tokenizers that lower-case, drop white space and end each
    word with a suffix.  Other tokenizers, and texts with characters outside
    ``PLAIN`` or with a special token, go through the tokenizer whole.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        by_word = getattr(self.tokenizer.model, "end_of_word_suffix", None) and '"Lowercase"' in definition
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([f"[^{PLAIN}]", *special]) if by_word else "(?s)."
        self.pieces = rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{DIGITS}]|[^\s{LETTERS}{DIGITS}]+"
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.alphabet = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xA1, 0x180)}
        self.parts: dict[str, bytes] = {"": b""}

    def _part(self, part: str) -> bytes:
        known = self.parts.get(part)
        if known is None:
            spelled = part if part.isascii() else part.translate(self.alphabet)
            known = array("I", [t.id for t in self.tokenizer.model.tokenize(spelled)]).tobytes()
            if len(self.parts) < CACHED_PARTS:
                self.parts[part] = known
        return known

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as 32-bit integers in the machine's order (little-endian here); null is empty."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, self.whole)
        spaced = pc.replace_substring_regex(pc.utf8_lower(pc.if_else(whole, "", texts)), self.pieces, r"\0 ")
        words = pc.ascii_split_whitespace(spaced)
        coded = words.flatten().dictionary_encode()
        each = [self._part(w) for w in coded.dictionary.to_numpy(zero_copy_only=False)]
        ends = np.cumsum([0, *(len(x) // 4 for x in each)]).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(each), np.int32))).take(coded.indices)
        of_words = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        data = memoryview(np.ascontiguousarray(ids.flatten().to_numpy(zero_copy_only=False))).cast("B")
        at = (of_words[words.offsets.to_numpy() - words.offsets[0].as_py()].astype(np.int64) * 4).tolist()
        found = [bytes(data[a:b]) for a, b in zip(at[:-1], at[1:])]
        for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
            found[i] = array("I", self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids).tobytes()
        return found


_ENCODERS: dict[int, WordEncoder] = {}


def encoder(definition: str) -> WordEncoder:
    """The worker's encoder of this tokenizer; kept between tasks for its words."""
    key = zlib.crc32(definition.encode())
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(definition)
    return _ENCODERS[key]


def _encode_rows(definition, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = array("I", [end_id]).tobytes()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value).encode
        part, before = TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text", ENCODED):
            coded = [ids + end for ids in encode(batch.column("text"))]
            counts = np.array([len(c) // 4 for c in coded], np.int64)
            ends = np.cumsum(counts)
            ids = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(np.frombuffer(b"".join(coded), "<i4")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(coded), part, np.int32)), pa.array(before + ends - counts),
                 pa.array(counts), ids], ["doc_id", "part", "part_start", "n_tokens", "ids"])
            before += int(ends[-1])
            # Arrow keeps freed memory otherwise, next to what the executor itself needs.
            del coded, ids
            pa.default_memory_pool().release_unused()

    return rows


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Encode ``text`` of every row and write the ids to ORC files under ``path``.

    Documents are in ascending order of ``doc_id`` within and across the
    ranges (null ids first, equal ids by text).  A null text counts as empty;
    each document ends with ``end_id``, so none is without ids.  Columns other
    than ``doc_id`` and ``text`` are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_encode_rows(definition, end_id), FILE_SCHEMA).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows of token files, with ``start``: how many ids precede the document in the whole corpus."""
    rows = spark.read.schema(FILE_SCHEMA).orc(path)
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One short row per range of ids: as many as the job that wrote them had tasks.
    starts = F.broadcast(totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    return rows.join(starts, "part").select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        data = memoryview(np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), "<i4")).cast("B")
        at = ids.offsets.to_numpy().astype(np.int64) * 4
        sums = [zlib.crc32(data[a:b]) for a, b in zip(at[:-1], at[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(at) // 4), pa.array(sums, pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_summary(docs: DataFrame, tokenizer_file: str, end_id: int = 1) -> DataFrame:
    """Write the documents to token files, read these back and describe each document.

    Returns ``doc_id``, ``start``, ``n_tokens`` (with the end id) and
    ``ids_crc32``, the unsigned CRC-32 of its ids as little-endian unsigned
    32-bit integers.  An empty table gives no rows.
    """
    path = work_dir(docs.sparkSession, "token-ids")
    write_token_files(docs, path, tokenizer_file, end_id)
    return read_token_files(docs.sparkSession, path).mapInArrow(
        _checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of all documents with the word-level tokenizer in ``TOKENIZER_DIR``, by document."""
    return token_summary(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
