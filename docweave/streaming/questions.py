"""Streaming jobs over the question inbox: landing, windowed counts and answering.

Redelivered messages are identical rows, so all copies of a message have the
same time.  Each job files the messages it has seen by day; a micro-batch is
compared with the earlier messages of its own days only.  A copy is therefore
recognised however late it comes, no message is too late to count, and no
state is held in memory between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.functions import text as tx
from docweave.streaming.common import day_of, file_by_day, filed, read_batches, read_stream, run_available, write_batch_partition

INBOX_SCHEMA = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("asked_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("lang", T.StringType()),
        T.StructField("question", T.StringType()),
    ]
)


def file_new(batch: DataFrame, batch_id: int, log: str) -> DataFrame:
    """File the messages of a micro-batch that no earlier batch has delivered; returns them as filed."""
    spark = batch.sparkSession
    timed = landing_columns(batch.dropDuplicates(["query_id"]))
    earlier = filed(spark, log, timed.schema, timed.select(day_of("event_time")), before=batch_id).select(F.col("query_id").alias("known"))
    file_by_day(timed.join(earlier, F.col("query_id").eqNullSafe(F.col("known")), "left_anti"), "event_time", log, batch_id)
    return filed(spark, log, timed.schema).where(F.col("batch_id") == batch_id)


def landing_columns(df: DataFrame) -> DataFrame:
    normalized = tx.normalize_question("question")
    return df.select(
        "query_id",
        "user_id",
        F.lower("channel").alias("channel"),
        F.coalesce("asked_at", "received_at").alias("event_time"),
        "received_at",
        "lang",
        "question",
        normalized.alias("normalized"),
    ).withColumn("is_blank", F.col("normalized").isNull() | (F.col("normalized") == ""))


def land_inbox(spark: SparkSession, source: str, out: str, checkpoint: str, glob: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Add each question once to the Parquet table at ``out``, by day of asking; a replayed batch replaces its own rows."""
    stream = read_stream(spark, source, INBOX_SCHEMA, glob, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, bid: file_new(df, bid, out)).option("checkpointLocation", checkpoint)
    run_available(writer)
    landed = landing_columns(spark.createDataFrame([], INBOX_SCHEMA))
    return filed(spark, out, landed.schema).select(*landed.columns)


def window_counts_stream(spark: SparkSession, source: str, out: str, checkpoint: str, glob: str | None = None,
                         minutes: int = 15, max_files_per_trigger: int | None = None) -> DataFrame:
    """Questions and distinct users per tumbling window of asking time and channel.

    A micro-batch counts anew the windows that its new questions fall into,
    from the questions filed for those days.  The latest row per window and
    channel is the answer.
    """
    log = f"{out}/questions"
    start = F.window("event_time", f"{minutes} minutes").start.alias("window_start")

    def process(batch: DataFrame, batch_id: int) -> None:
        new = file_new(batch, batch_id, log)
        touched = new.select(start, F.col("channel").alias("in_channel")).distinct().withColumnRenamed("window_start", "touched")
        known = filed(batch.sparkSession, log, new.drop("day", "batch_id").schema, new.select("day"), before=batch_id + 1)
        same = (F.col("window_start") == F.col("touched")) & F.col("channel").eqNullSafe(F.col("in_channel"))
        counts = known.select(start, "channel", "user_id").join(touched, same, "left_semi").groupBy("window_start", "channel").agg(
            F.count("*").alias("questions"), F.count_distinct("user_id").alias("users"))
        write_batch_partition(counts, f"{out}/counts", batch_id)

    stream = read_stream(spark, source, INBOX_SCHEMA, glob, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint))
    return latest_window_counts(spark, f"{out}/counts")


def latest_window_counts(spark: SparkSession, out: str) -> DataFrame:
    rows = read_batches(spark, out)
    if rows is None:
        return spark.createDataFrame([], "window_start timestamp, channel string, questions bigint, users bigint")
    w = Window.partitionBy("window_start", "channel").orderBy(F.col("batch_id").desc())
    latest = rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    return latest.select("window_start", "channel", "questions", "users")


def answer_stream(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    index_reader,
    glob: str | None = None,
    embedder=None,
    model=None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Answer each new question once; each batch uses the index version current when it starts.

    ``index_reader()`` returns ``(entries, centroids, meta)`` of the latest
    index version.  Answers of batch N replace partition ``batch_id=N``
    of ``<out>/answers``.
    """
    from docweave.plans.answers import answer, distinct_questions

    stream = read_stream(spark, source, INBOX_SCHEMA, glob, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        entries, _, _ = index_reader()
        questions = distinct_questions(file_new(batch, batch_id, f"{out}/questions")).select("query_id", "question")
        answered = answer(questions, entries, embedder, model)
        write_batch_partition(answered, f"{out}/answers", batch_id)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    run_available(writer)
    done = read_batches(spark, f"{out}/answers")
    if done is None:
        return spark.createDataFrame(
            [],
            "query_id bigint, question string, prompt string, "
            "sources array<struct<doc_id:bigint,chunk_no:int>>, answer string, error string, batch_id bigint",
        )
    return done.select(
        "query_id", "question", "prompt", "sources", "answer", "error", F.col("batch_id").cast("bigint").alias("batch_id")
    )
