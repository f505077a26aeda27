"""Keeping the vector index current while uploads stream in.

Each micro-batch first goes into the logs of :mod:`docweave.streaming.ingest`,
which decide what is the current version of every path.  The index then takes the
paths whose current version came with this batch: new and changed chunks are
embedded, and the next index version holds the entries of changed files only.  A
replayed batch finds nothing left to change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.functions import text as tx
from docweave.operators import ivf
from docweave.operators.embed import Embedder
from docweave.operators.sync import sync_index
from docweave.sources.volume import UPLOAD_SCHEMA
from docweave.streaming import ingest
from docweave.streaming.common import read_batches, read_stream, run_available


def index_upload_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str, index: str, embedder: Embedder) -> None:
    """Apply one micro-batch of uploads to the logs under ``out`` and to ``index``, a name with its namespace."""
    ingest.process_upload_batch(spark, batch, batch_id, out)
    if ivf.latest_version(spark, index) is None:
        start_index(spark, out, index, embedder)
        return
    versions = read_batches(spark, f"{out}/versions", ingest.VERSION_SCHEMA).where(F.col("batch_id") == batch_id)
    documents = versions.select(tx.doc_id("path").alias("doc_id")).distinct()
    chunks = ingest.current_chunks(spark, out).join(documents, "doc_id", "left_semi")
    sync_index(spark, index, chunks, embedder, documents=documents)


def start_index(spark: SparkSession, out: str, index: str, embedder: Embedder) -> None:
    """Build the first version from all chunks that the logs under ``out`` hold."""
    ivf.build_index(embedder.embed(ingest.current_chunks(spark, out), "text"), index, embedder.name, embedder.dim)


def index_available(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    index: str,
    embedder: Embedder,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every upload file available now, resuming from ``checkpoint``, and return the newest entries."""
    stream = read_stream(spark, source, UPLOAD_SCHEMA, glob, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(
        lambda batch, batch_id: index_upload_batch(spark, batch, batch_id, out, index, embedder)).option("checkpointLocation", checkpoint))
    if ivf.latest_version(spark, index) is None:  # no upload so far, or a catalog that did not outlive its session
        start_index(spark, out, index, embedder)
    entries, _, _ = ivf.read_index(spark, index)
    return entries
