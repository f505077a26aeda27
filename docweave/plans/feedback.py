"""Jobs over answer ratings: final votes, votes per document, satisfaction, complaint terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docweave.functions import text as tx
from docweave.plans import workspace as ws


def final_ratings(feedback: DataFrame) -> DataFrame:
    """Each (query_id, user_id)'s latest rating (by given_at, then feedback_id); null users form one group."""
    rated = feedback.filter(F.col("rating").isNotNull())
    latest = rated.groupBy("query_id", "user_id").agg(
        F.max(F.struct("given_at", "feedback_id", "rating", "response_id")).alias("last"),
        F.count(F.lit(1)).alias("ratings"),
    )
    return latest.select(
        "query_id",
        "user_id",
        F.col("last.rating").alias("rating"),
        F.col("last.given_at").alias("given_at"),
        F.col("last.feedback_id").alias("feedback_id"),
        F.col("last.response_id").alias("response_id"),
        "ratings",
    )


def feedback_latest(spark: SparkSession, root: str) -> DataFrame:
    """Each user's final rating of each answered question, with how many ratings they gave."""
    return final_ratings(ws.table(spark, root, "feedback")).select(
        "query_id", "user_id", "rating", "given_at", "feedback_id", "ratings"
    )


def rated_responses(spark: SparkSession, root: str) -> DataFrame:
    """Final ratings joined to the response they rate.

    The rated response is ``response_id`` when given, else the question's
    latest ``ok`` response (by served_at, ties to the larger response_id);
    ratings with neither are dropped.
    """
    finals = final_ratings(ws.table(spark, root, "feedback"))
    log = ws.table(spark, root, "endpoint_log")
    latest_ok = (
        log.filter(F.col("status") == "ok")
        .groupBy("query_id")
        .agg(F.max(F.struct("served_at", "response_id")).alias("_ok"))
        .select("query_id", F.col("_ok.response_id").alias("_fallback"))
    )
    chosen = finals.join(latest_ok, "query_id", "left").withColumn(
        "rated_id", F.coalesce("response_id", "_fallback")
    ).filter(F.col("rated_id").isNotNull())
    responses = log.select(F.col("response_id").alias("rated_id"), "model", "sources", "status")
    return chosen.join(responses, "rated_id")


def feedback_by_document(spark: SparkSession, root: str) -> DataFrame:
    """Helpful and unhelpful final votes per file cited by the rated response."""
    rated = rated_responses(spark, root)
    per_path = rated.select(
        "query_id", "user_id", "rating", F.explode(F.array_distinct(F.transform("sources", lambda s: s["path"]))).alias("path")
    )
    return per_path.groupBy("path").agg(
        F.count(F.when(F.col("rating") == 1, True)).alias("up"),
        F.count(F.when(F.col("rating") == -1, True)).alias("down"),
    ).withColumn("net", F.col("up") - F.col("down"))


def satisfaction_daily(spark: SparkSession, root: str) -> DataFrame:
    """Final ratings per UTC day of rating and model, with the share that were helpful."""
    rated = rated_responses(spark, root)
    grouped = rated.groupBy(tx.utc_date("given_at").alias("day"), "model").agg(
        F.count(F.lit(1)).alias("ratings"), F.count(F.when(F.col("rating") == 1, True)).alias("helpful")
    )
    return grouped.withColumn("share", F.col("helpful") / F.col("ratings"))


def negative_feedback_terms(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The ``k`` tokens found in the most comments attached to unhelpful ratings."""
    fb = ws.table(spark, root, "feedback").filter((F.col("rating") == -1) & F.col("comment").isNotNull())
    toks = fb.select("feedback_id", F.explode(tx.tokens("comment")).alias("token"))
    per_comment = toks.groupBy("feedback_id", "token").agg(F.count(F.lit(1)).alias("n"))
    per_token = per_comment.groupBy("token").agg(
        F.count(F.lit(1)).alias("comments"), F.sum("n").alias("occurrences")
    )
    order = [F.col("comments").desc(), F.col("occurrences").desc(), F.col("token").asc()]
    top = per_token.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "token", "comments", "occurrences")
