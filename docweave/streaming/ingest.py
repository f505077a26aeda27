"""Keeping the chunk table current while uploads stream in.

Each micro-batch of the upload log is reduced to one winning upload per path
(latest ``event_time``, ties to the larger ``upload_id``) and compared with
the versions already recorded for those paths.  Only uploads that become a
path's current version are opened, extracted and chunked.  Three Parquet
logs, partitioned by ``batch_id`` and replaced on replay, hold the state:

* ``chunks``: chunks of every effective Word version, tagged with its upload;
* ``quarantine``: effective Word versions that could not be read;
* ``versions``: the effective versions of the batch, written last.

The current chunk table is the semi-join of ``chunks`` with each path's
latest recorded version, so a late put with an older time changes nothing,
a delete or an unreadable current version leaves no chunks, a put after a
delete brings the path back and a shorter new version drops trailing chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.functions import text as tx
from docweave.operators.chunk import chunk_text
from docweave.sources import word
from docweave.sources.volume import UPLOAD_SCHEMA
from docweave.streaming.common import read_batches, read_stream, run_available, write_batch_partition

CHUNK_COLUMNS = ["doc_id", "chunk_no", "path", "start", "text", "content_hash"]

VERSION_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("upload_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("word", T.BooleanType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def _effective_versions(spark: SparkSession, batch: DataFrame, versions_dir: str, batch_id: int) -> DataFrame:
    winners = batch.groupBy("path").agg(F.max(F.struct("event_time", "upload_id", "op", "length")).alias("w"))
    prev = read_batches(spark, versions_dir, VERSION_SCHEMA, before=batch_id)
    if prev is not None:
        seen = (
            prev.join(winners.select("path"), "path", "left_semi")
            .groupBy("path")
            .agg(F.max(F.struct("event_time", "upload_id")).alias("p"))
        )
        winners = winners.join(seen, "path", "left").filter(
            F.col("p").isNull() | (F.struct("w.event_time", "w.upload_id") > F.col("p"))
        )
    return winners.select(
        "path",
        F.col("w.event_time").alias("event_time"),
        F.col("w.upload_id").alias("upload_id"),
        F.col("w.op").alias("op"),
        ((F.col("w.op") == "put") & tx.is_word_name("path") & (F.coalesce(F.col("w.length"), F.lit(0)) > 0)).alias("word"),
    )


def process_upload_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str) -> None:
    """Apply one micro-batch of uploads to the chunk, quarantine and version logs under ``out``."""
    versions_dir, chunks_dir, bad_dir = f"{out}/versions", f"{out}/chunks", f"{out}/quarantine"
    batch = batch.persist()
    eff = _effective_versions(spark, batch, versions_dir, batch_id).persist()
    word_versions = eff.filter(F.col("word")).select("upload_id", "path")
    files = batch.select("upload_id", "content").join(word_versions, "upload_id").withColumn("doc_id", tx.doc_id("path"))
    fb = word.extract_file_blocks(files).persist()
    docs = word.assemble_from_file_blocks(fb)
    chunks = chunk_text(docs, carry=["path"]).join(word_versions, "path").select(*CHUNK_COLUMNS, "upload_id")
    write_batch_partition(chunks, chunks_dir, batch_id)
    bad = fb.filter(F.col("error").isNotNull()).select("doc_id", "path", "reason", "error").join(word_versions, "path")
    write_batch_partition(bad, bad_dir, batch_id)
    write_batch_partition(eff, versions_dir, batch_id)
    fb.unpersist()
    eff.unpersist()
    batch.unpersist()


def current_chunks(spark: SparkSession, out: str) -> DataFrame:
    """The chunk table as of the last committed batch."""
    versions = read_batches(spark, f"{out}/versions", VERSION_SCHEMA)
    chunks = read_batches(spark, f"{out}/chunks")
    if versions is None or chunks is None:
        schema = "doc_id bigint, chunk_no int, path string, start int, text string, content_hash string"
        return spark.createDataFrame([], schema)
    cur = (
        versions.groupBy("path")
        .agg(F.max(F.struct("event_time", "upload_id", "op", "word")).alias("c"))
        .filter((F.col("c.op") == "put") & F.col("c.word"))
        .select("path", F.col("c.upload_id").alias("upload_id"))
    )
    return chunks.join(cur, ["path", "upload_id"], "left_semi").select(*CHUNK_COLUMNS)


def start_ingest_stream(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
):
    """A ``DataStreamWriter`` applying upload batches from ``source`` to the logs under ``out``."""
    stream = read_stream(spark, source, UPLOAD_SCHEMA, glob, max_files_per_trigger)
    return stream.writeStream.foreachBatch(lambda df, bid: process_upload_batch(spark, df, bid, out)).option(
        "checkpointLocation", checkpoint
    )


def ingest_available(spark: SparkSession, source: str, out: str, checkpoint: str, glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every upload file available now (resuming from ``checkpoint``) and return the current chunks."""
    run_available(start_ingest_stream(spark, source, out, checkpoint, glob, max_files_per_trigger))
    return current_chunks(spark, out)
