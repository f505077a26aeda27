"""Word files as Spark tables: scan, extract blocks, validate uploads.

Extraction runs :mod:`docweave.functions.docx` inside ``mapInArrow``: one
Arrow batch of files in, one row per file out, carrying the file's ordered
blocks as ``array<struct<block_no, kind, text>>``.  Keeping a document's
blocks in one row means assembling its text needs no shuffle; the exploded
one-row-per-block view (:func:`extract_blocks`) is derived from it.  A file
that cannot be read gives an ``error`` instead of failing the job.

Arrow batches of file bytes are bounded by
``spark.sql.execution.arrow.maxBytesPerBatch`` (set by
:func:`docweave.session.build_session`) so a batch of large files stays within
Python worker memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.functions import docx
from docweave.functions import text as tx

BLOCK_TYPE = T.StructType(
    [
        T.StructField("block_no", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

FILE_BLOCKS_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("blocks", T.ArrayType(BLOCK_TYPE)),
        T.StructField("error", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

#: Characters of extracted text after which a batch of rows is handed to Spark.
BATCH_CHARS = 1 << 20


def _block_lists(files: list[list[tuple[str, str]] | None]) -> pa.Array:
    """One list of blocks per file, built by column; null for files that cannot be read."""
    ends = [0]
    for blocks in files:
        ends.append(ends[-1] + len(blocks or ()))
    offsets = pa.array([None if blocks is None else at for blocks, at in zip(files, ends)] + [ends[-1]], pa.int32())
    every = [block for blocks in files for block in blocks or ()]
    numbers = [n for blocks in files for n in range(len(blocks or ()))]
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(
        [pa.array(numbers, pa.int32()), pa.array([k for k, _ in every], pa.string()), pa.array([t for _, t in every], pa.string())],
        ["block_no", "kind", "text"]))


def _extract_batches(batches: Iterator[pa.RecordBatch], keep: tuple[str, ...] = ()) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents, start, held = batch.column("content"), 0, 0
        files, errors, reasons = [], [], []
        for i in range(batch.num_rows):
            found = error = reason = None
            try:
                found = docx.docx_blocks(contents[i].as_py())
                held += sum(len(text) for _, text in found)
            except docx.DocxError as exc:
                error, reason = str(exc), exc.reason
            files.append(found)
            errors.append(error)
            reasons.append(reason)
            if held > BATCH_CHARS or i == batch.num_rows - 1:
                rows = batch.slice(start, len(files))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("path"), _block_lists(files), pa.array(errors, pa.string()),
                     pa.array(reasons, pa.string()), *(rows.column(c) for c in keep)],
                    names=["doc_id", "path", "blocks", "error", "reason", *keep])
                start, held = i + 1, 0
                files, errors, reasons = [], [], []
        # Python workers live on after a task.
        pa.default_memory_pool().release_unused()


def scan_word_directory(spark, root: str) -> DataFrame:
    """Word files under a directory: ``path, doc_id, modified, length, content``.

    Reads with Spark's ``binaryFile`` source (recursive, ``*.docx`` in any
    letter case).  ``path`` is relative to ``root`` so ``doc_id`` survives a
    move of the directory.  Word lock files (``~$``), hidden names and empty
    files are skipped.  Only the listing happens on the driver; executors read
    the bytes.
    """
    base = root.rstrip("/")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.[dD][oO][cC][xX]")
        .load(base)
    )
    # file URIs percent-encode names; decode them, keeping a literal "+"
    decoded = F.url_decode(F.regexp_replace(F.col("path"), r"\+", "%2B"))
    root_path = base.split(":", 1)[-1].lstrip("/") if "://" in base or base.startswith("file:") else base.lstrip("/")
    rel = F.regexp_extract(decoded, "^.*?" + _regex_escape(root_path) + "/(.*)$", 1)
    named = files.withColumn("rel", rel)
    return named.filter(tx.is_word_name("rel") & (F.col("length") > 0)).select(
        F.col("rel").alias("path"),
        tx.doc_id("rel").alias("doc_id"),
        F.col("modificationTime").alias("modified"),
        "length",
        "content",
    )


def _regex_escape(text: str) -> str:
    import re

    return re.escape(text)


def extract_file_blocks(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per file: ``doc_id, path, blocks, error, reason`` plus the ``keep`` columns.

    ``files`` needs ``doc_id, path, content``.  ``blocks`` is null and
    ``error``/``reason`` are set for an unreadable file.
    """
    keep = tuple(keep)
    schema = T.StructType(FILE_BLOCKS_SCHEMA.fields + [files.schema[c] for c in keep])
    return files.select("doc_id", "path", "content", *keep).mapInArrow(
        lambda batches: _extract_batches(batches, keep), schema
    )


def extract_blocks(file_blocks: DataFrame) -> DataFrame:
    """One row per block: ``doc_id, block_no, path, kind, text, error``.

    An unreadable file gives exactly one row: block 0, kind ``error``, null
    text and the message in ``error``.
    """
    ok = file_blocks.filter(F.col("error").isNull()).select(
        "doc_id", "path", F.explode("blocks").alias("b")
    ).select(
        "doc_id",
        F.col("b.block_no").alias("block_no"),
        "path",
        F.col("b.kind").alias("kind"),
        F.col("b.text").alias("text"),
        F.lit(None).cast("string").alias("error"),
    )
    bad = file_blocks.filter(F.col("error").isNotNull()).select(
        "doc_id",
        F.lit(0).alias("block_no"),
        "path",
        F.lit("error").alias("kind"),
        F.lit(None).cast("string").alias("text"),
        "error",
    )
    return ok.unionByName(bad)


def assemble_from_file_blocks(file_blocks: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, path, text, n_chars`` and the ``keep`` columns from per-file block arrays, with no shuffle.

    Blocks are cleaned (space runs collapsed, trimmed), empty ones dropped and
    the rest joined with newlines in block order.  Error files and documents
    left without text give no row.
    """
    cleaned = F.filter(
        F.transform(F.array_sort(F.col("blocks")), lambda b: tx.clean_block(b["text"])),
        lambda t: t != "",
    )
    docs = file_blocks.filter(F.col("error").isNull()).select(
        "doc_id", "path", F.array_join(cleaned, "\n").alias("text"), *keep
    )
    return docs.filter(F.col("text") != "").select(
        "doc_id", "path", "text", F.char_length("text").alias("n_chars"), *keep
    )


def assemble_documents(blocks: DataFrame) -> DataFrame:
    """``doc_id, path, text, n_chars`` from a block table in any order or partitioning.

    Groups blocks by document (one shuffle on ``doc_id``), orders them by
    ``block_no`` with ``array_sort`` of structs, then cleans and joins as
    :func:`assemble_from_file_blocks`.  A document with an error row gives no row.
    """
    grouped = blocks.groupBy("doc_id").agg(
        F.first("path", ignorenulls=True).alias("path"),
        F.max(F.col("error").isNotNull()).alias("has_error"),
        F.collect_list(F.struct("block_no", "kind", "text")).alias("blocks"),
    )
    as_files = grouped.filter(~F.col("has_error")).select(
        "doc_id", "path", "blocks", F.lit(None).cast("string").alias("error")
    )
    return assemble_from_file_blocks(as_files)


def upload_checks(uploads: DataFrame) -> DataFrame:
    """Name-and-size checks of every put, before looking at content.

    Columns: ``upload_id, path, event_time, reason`` where ``reason`` is the
    first failing of ``lock_file, hidden, not_docx, empty`` or null.
    """
    name = tx.file_name("path")
    reason = (
        F.when(name.startswith("~$"), "lock_file")
        .when(name.startswith(".") | name.startswith("_"), "hidden")
        .when(~F.lower(name).endswith(".docx"), "not_docx")
        .when(F.coalesce(F.col("length"), F.lit(0)) <= 0, "empty")
    )
    return uploads.filter(F.col("op") == "put").select("upload_id", "path", "event_time", reason.alias("reason"))


def _content_reasons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents = batch.column("content")
        reasons = [docx.content_problem(contents[i].as_py()) for i in range(batch.num_rows)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("upload_id"), batch.column("path"), batch.column("event_time"), pa.array(reasons, pa.string())],
            names=["upload_id", "path", "event_time", "reason"],
        )


def upload_quarantine(uploads: DataFrame) -> DataFrame:
    """Every put that cannot give Word text, with the first failing check.

    Name checks run as Spark expressions; only puts passing them have their
    bytes opened, map-side in the scan, so no file content is shuffled.
    """
    checked = upload_checks(uploads)
    by_name = checked.filter(F.col("reason").isNotNull())
    name = tx.file_name("path")
    passing = uploads.filter(
        (F.col("op") == "put")
        & ~name.startswith("~$")
        & ~name.startswith(".")
        & ~name.startswith("_")
        & F.lower(name).endswith(".docx")
        & (F.coalesce(F.col("length"), F.lit(0)) > 0)
    )
    by_content = passing.select("upload_id", "path", "event_time", "content").mapInArrow(
        _content_reasons, "upload_id bigint, path string, event_time timestamp, reason string"
    )
    return by_name.unionByName(by_content.filter(F.col("reason").isNotNull()))
