"""Joining ratings to the responses they rate, both arriving as streams.

A rating belongs to the response with its ``response_id`` if
``served_at - 5 minutes <= given_at <= served_at + 24 hours``.  Ratings and
responses are filed by day as they arrive.  A micro-batch joins its own rows
with each other and with the other side's earlier rows of the days that the
interval reaches, so either side may come first and by any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.streaming.common import day_of, file_by_day, filed, read_batches, read_stream, run_available, write_batch_partition

FEEDBACK_SCHEMA = T.StructType(
    [
        T.StructField("feedback_id", T.LongType()),
        T.StructField("query_id", T.LongType()),
        T.StructField("response_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("given_at", T.TimestampType()),
        T.StructField("rating", T.ByteType()),
        T.StructField("comment", T.StringType()),
    ]
)

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("query_id", T.LongType()),
        T.StructField("served_at", T.TimestampType()),
        T.StructField("model", T.StringType()),
        T.StructField("index_version", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("latency_ms", T.IntegerType()),
        T.StructField("prompt_tokens", T.IntegerType()),
        T.StructField("completion_tokens", T.IntegerType()),
    ]
)


def rating_response_join(feedback: DataFrame, responses: DataFrame) -> DataFrame:
    """The interval join of ratings and responses."""
    f = feedback.select("feedback_id", F.col("response_id").alias("f_response_id"), "given_at", "rating")
    r = responses.select("response_id", "query_id", "model", "status", "served_at")
    cond = (
        (F.col("f_response_id") == F.col("response_id"))
        & (F.col("given_at") >= F.col("served_at") - F.expr("INTERVAL 5 MINUTES"))
        & (F.col("given_at") <= F.col("served_at") + F.expr("INTERVAL 24 HOURS"))
    )
    return f.join(r, cond, "inner").select(
        "feedback_id", "response_id", "query_id", "model", "status", "served_at", "given_at", "rating"
    )


def _days_near(rows: DataFrame, time: str) -> DataFrame:
    """The days of ``rows`` with the day before and after each."""
    return rows.select(day_of(time).alias("day")).distinct().select(F.explode(F.array(*[F.date_add("day", n) for n in (-1, 0, 1)])))


def join_streams(spark: SparkSession, feedback_source: str, response_source: str, out: str, checkpoint: str,
                 feedback_glob: str | None = None, response_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Join both streams as they arrive and return all joined rows; a replayed batch replaces its own."""
    ratings_log, responses_log = f"{out}/ratings", f"{out}/responses"
    ratings = read_stream(spark, feedback_source, FEEDBACK_SCHEMA, feedback_glob, max_files_per_trigger)
    responses = read_stream(spark, response_source, RESPONSE_SCHEMA, response_glob, max_files_per_trigger)
    either = ratings.select(F.struct("*").alias("rating")).unionByName(responses.select(F.struct("*").alias("response")), allowMissingColumns=True)

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        file_by_day(batch.where("rating is not null").select("rating.*"), "given_at", ratings_log, batch_id)
        file_by_day(batch.where("response is not null").select("response.*"), "served_at", responses_log, batch_id)
        new_ratings = filed(session, ratings_log, FEEDBACK_SCHEMA).where(F.col("batch_id") == batch_id)
        new_responses = filed(session, responses_log, RESPONSE_SCHEMA).where(F.col("batch_id") == batch_id)
        reached = filed(session, responses_log, RESPONSE_SCHEMA, _days_near(new_ratings, "given_at"), before=batch_id + 1)
        waiting = filed(session, ratings_log, FEEDBACK_SCHEMA, _days_near(new_responses, "served_at"), before=batch_id)
        joined = rating_response_join(new_ratings, reached).unionByName(rating_response_join(waiting, new_responses))
        write_batch_partition(joined, f"{out}/joined", batch_id)

    run_available(either.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint))
    columns = rating_response_join(spark.createDataFrame([], FEEDBACK_SCHEMA), spark.createDataFrame([], RESPONSE_SCHEMA))
    joined = read_batches(spark, f"{out}/joined")
    return columns if joined is None else joined.select(*columns.columns)
