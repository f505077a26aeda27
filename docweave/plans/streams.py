"""Streaming jobs over the input folders, run until all available input is consumed.

Each job reads its table's Parquet files as a file stream, keeps its state
and output in the shared checkpoint folder, and returns the resulting table.
Started again with the same ``out`` and ``checkpoint``, a job resumes where
it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docweave.operators import ivf
from docweave.operators.embed import Embedder, HashedTokenEmbedder
from docweave.plans import workspace as ws
from docweave.plans.index_jobs import INDEX_NAME, ensure_volume_index
from docweave.session import ship_package, work_dir
from docweave.sources.catalog import write_keyed_table
from docweave.streaming import feedback_join, indexing, ingest, questions


def _dirs(spark: SparkSession, name: str, out: str | None, checkpoint: str | None) -> tuple[str, str]:
    ship_package(spark)
    out = out or work_dir(spark, name)
    return out, checkpoint or f"{out}/_checkpoint"


def ingest_word_stream(spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None,
                       max_files_per_trigger: int | None = None, schema: str | None = None) -> DataFrame:
    """Keep the chunk table current from the upload stream; returns table ``chunked_contents``."""
    out, checkpoint = _dirs(spark, "ingest-stream", out, checkpoint)
    current = ingest.ingest_available(spark, root, f"{out}/logs", checkpoint, "file_uploads.parquet", max_files_per_trigger)
    with ws.job_namespace(spark, root, "stream", schema):
        return write_keyed_table(current, "chunked_contents", ["doc_id", "chunk_no"])


def index_word_stream(spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None,
                      max_files_per_trigger: int | None = None, schema: str | None = None,
                      embedder: Embedder | None = None) -> DataFrame:
    """Keep a vector index in line with the volume from the upload stream; returns its newest entries.

    Every micro-batch that reaches the index adds a version with the entries of
    changed files only; earlier versions stay readable.  The index belongs to
    ``out``, so a stream that starts anew does so with an empty one.
    """
    out, checkpoint = _dirs(spark, "index-stream", out, checkpoint)
    with ws.job_namespace(spark, out, "stream", schema) as namespace:
        entries = indexing.index_available(
            spark, root, f"{out}/logs", checkpoint, f"{namespace}.{INDEX_NAME}", embedder or HashedTokenEmbedder(),
            "file_uploads.parquet", max_files_per_trigger)
        return entries.select("doc_id", "chunk_no", "path", "content_hash", "cell", "norm2", "embedding")


def answer_question_stream(spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None,
                           max_files_per_trigger: int | None = None, schema: str | None = None) -> DataFrame:
    """Answer inbox questions as they arrive, each exactly once, against the latest index."""
    out, checkpoint = _dirs(spark, "answer-stream", out, checkpoint)
    ensure_volume_index(spark, root, schema)

    def latest_index():
        with ws.job_namespace(spark, root, "volume", schema):
            return ivf.read_index(spark, INDEX_NAME)

    return questions.answer_stream(
        spark, root, out, checkpoint, latest_index, glob="questions_inbox.parquet",
        max_files_per_trigger=max_files_per_trigger,
    )


def inbox_stream_landing(spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Land each delivered question once into a clean Parquet table."""
    out, checkpoint = _dirs(spark, "inbox-landing", out, checkpoint)
    return questions.land_inbox(spark, root, f"{out}/landing", checkpoint, "questions_inbox.parquet",
                                max_files_per_trigger=max_files_per_trigger)


def questions_per_window(spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming count of questions and users per 15-minute window of asking time and channel."""
    out, checkpoint = _dirs(spark, "window-counts", out, checkpoint)
    return questions.window_counts_stream(spark, root, out, checkpoint, "questions_inbox.parquet",
                                          max_files_per_trigger=max_files_per_trigger)


def feedback_response_stream_join(spark: SparkSession, root: str, out: str | None = None,
                                  checkpoint: str | None = None) -> DataFrame:
    """Ratings joined to the responses they rate, both read as streams."""
    out, checkpoint = _dirs(spark, "feedback-join", out, checkpoint)
    return feedback_join.join_streams(
        spark, root, root, out, checkpoint, "feedback.parquet", "endpoint_log.parquet"
    )
