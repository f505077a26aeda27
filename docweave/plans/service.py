"""Jobs over the endpoint log: latency, status, tokens, retries and citations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docweave.functions import text as tx
from docweave.functions.folders import assign_folder, folder_attributes
from docweave.operators.asof import upload_at
from docweave.operators.joins import broadcast_if_small
from docweave.plans import workspace as ws
from docweave.plans.inbox import clean_questions
from docweave.session import written
from docweave.sources import volume

# percentile_approx accuracy: rank error at most 1/ACCURACY of the group size.
PERCENTILE_ACCURACY = 10_000


def _log(spark: SparkSession, root: str) -> DataFrame:
    return ws.table(spark, root, "endpoint_log")


def endpoint_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50/p95/p99 latency of successful responses per UTC day and model."""
    ok = _log(spark, root).filter(F.col("status") == "ok")
    grouped = ok.groupBy(tx.utc_date("served_at").alias("day"), "model").agg(
        F.count(F.lit(1)).alias("responses"),
        F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY).alias("p"),
    )
    return grouped.select(
        "day",
        "model",
        "responses",
        F.col("p")[0].cast("int").alias("p50"),
        F.col("p")[1].cast("int").alias("p95"),
        F.col("p")[2].cast("int").alias("p99"),
    )


def end_to_end_latency(spark: SparkSession, root: str) -> DataFrame:
    """Approximate wait from arrival to first successful answer, per Monday week and channel."""
    first_ok = (
        _log(spark, root)
        .filter(F.col("status") == "ok")
        .groupBy("query_id")
        .agg(F.min(F.struct("served_at", "response_id")).alias("first"))
    )
    q = clean_questions(ws.table(spark, root, "questions_inbox")).select("query_id", "channel", "received_at")
    joined = q.join(first_ok, "query_id")
    wait = F.floor((F.unix_micros("first.served_at") - F.unix_micros("received_at")) / 1000).cast("bigint")
    rows = joined.select(tx.monday_of("received_at").alias("week"), "channel", wait.alias("wait_ms"))
    grouped = rows.groupBy("week", "channel").agg(
        F.count(F.lit(1)).alias("answered"),
        F.percentile_approx("wait_ms", [0.5, 0.95], PERCENTILE_ACCURACY).alias("p"),
    )
    return grouped.select(
        "week", "channel", "answered", F.col("p")[0].cast("bigint").alias("p50_ms"), F.col("p")[1].cast("bigint").alias("p95_ms")
    )


def endpoint_status_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Responses per UTC hour and status, with the status's share of the hour."""
    counts = _log(spark, root).groupBy(tx.utc_hour("served_at").alias("hour"), "status").agg(
        F.count(F.lit(1)).alias("responses")
    )
    hour = Window.partitionBy("hour")
    return counts.select("hour", "status", "responses", (F.col("responses") / F.sum("responses").over(hour)).alias("share"))


def token_usage_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Responses and prompt/completion tokens per user, UTC day and model."""
    users = ws.table(spark, root, "questions_inbox").dropDuplicates(["query_id"]).select("query_id", "user_id")
    rows = _log(spark, root).join(users, "query_id", "left")
    return rows.groupBy("user_id", tx.utc_date("served_at").alias("day"), "model").agg(
        F.count(F.lit(1)).alias("responses"),
        F.coalesce(F.sum("prompt_tokens"), F.lit(0)).cast("bigint").alias("prompt_tokens"),
        F.coalesce(F.sum("completion_tokens"), F.lit(0)).cast("bigint").alias("completion_tokens"),
    )


def _attempts(log: DataFrame) -> DataFrame:
    return log.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min(F.struct("served_at", "response_id", "status")).alias("first"),
        F.max(F.struct("served_at", "response_id", "status")).alias("last"),
        F.max((F.col("status") == "ok").cast("int")).alias("any_ok"),
        F.sum((F.col("status") != "ok").cast("int")).alias("not_ok"),
        F.sum("latency_ms").alias("total_latency_ms"),
    )


def unanswered_questions(spark: SparkSession, root: str) -> DataFrame:
    """Questions with no successful response: attempts and the status of the latest one."""
    q = ws.table(spark, root, "questions_inbox").dropDuplicates(["query_id"]).select("query_id", "user_id", "received_at")
    att = _attempts(_log(spark, root))
    joined = q.join(att, "query_id", "left").filter(F.coalesce(F.col("any_ok"), F.lit(0)) == 0)
    return joined.select(
        "query_id",
        "user_id",
        "received_at",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        F.col("last.status").alias("last_status"),
    )


def response_retries(spark: SparkSession, root: str) -> DataFrame:
    """Questions with two or more responses: how the attempts started and ended."""
    att = _attempts(_log(spark, root)).filter(F.col("attempts") >= 2)
    final_ok = F.col("last.status") == "ok"
    return att.select(
        "query_id",
        "attempts",
        F.col("first.status").alias("first_status"),
        F.col("last.status").alias("final_status"),
        F.col("total_latency_ms").cast("bigint").alias("total_latency_ms"),
        (final_ok & (F.col("not_ok") > 0)).alias("recovered"),
    )


def citations(log: DataFrame, ok_only: bool = True) -> DataFrame:
    """One row per element of ``sources``: ``response_id, query_id, served_at, model, pos, path, chunk_no, score``."""
    rows = log.filter(F.col("status") == "ok") if ok_only else log
    return rows.select(
        "response_id", "query_id", "served_at", "model", F.posexplode("sources").alias("pos", "src")
    ).select(
        "response_id", "query_id", "served_at", "model", "pos",
        F.col("src.path").alias("path"), F.col("src.chunk_no").alias("chunk_no"), F.col("src.score").alias("score"),
    )


def source_citation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Citations, citing answers, first-place citations and mean score per file and month."""
    c = citations(_log(spark, root))
    return c.groupBy(tx.utc_month("served_at").alias("month"), "path").agg(
        F.count(F.lit(1)).alias("citations"),
        F.count_distinct("response_id").alias("answers"),
        F.count(F.when(F.col("pos") == 0, True)).alias("top_citations"),
        F.avg("score").alias("mean_score"),
    )


def never_cited_documents(spark: SparkSession, root: str) -> DataFrame:
    """Current Word files that no response has ever cited, with their folder."""
    files = volume.word_scan(ws.uploads(spark, root))
    cited = citations(_log(spark, root), ok_only=False).select("path").distinct()
    never = files.join(cited, "path", "left_anti")
    with_folder = assign_folder(never, ws.table(spark, root, "folders"))
    return with_folder.select("path", "doc_id", "modified", "folder")


def stale_citations(spark: SparkSession, root: str) -> DataFrame:
    """Citations whose file was missing when served, or has since been deleted or changed."""
    up = ws.uploads(spark, root)
    cited = citations(_log(spark, root)).select("response_id", "path", "served_at").dropDuplicates(["response_id", "path"])
    then = upload_at(cited, up.select("path", "event_time", "upload_id", "op"), "served_at")
    now = volume.volume_snapshot(up).select("path", F.col("upload_id").alias("now_upload_id"))
    joined = written(then.join(now, "path", "left"), "citations")
    present_then = F.col("at_op") == "put"
    present_now = F.col("now_upload_id").isNotNull()
    same_upload = F.col("at_upload_id") == F.col("now_upload_id")
    need = joined.filter(F.coalesce(present_then, F.lit(False)) & present_now & ~same_upload)
    ids = need.select(F.explode(F.array("at_upload_id", "now_upload_id")).alias("upload_id")).distinct()
    small, _ = broadcast_if_small(ids)
    digests = volume.content_sha256(up).join(small, "upload_id", "left_semi")
    d_then = digests.select(F.col("upload_id").alias("at_upload_id"), F.col("sha256").alias("then_sha"))
    d_now = digests.select(F.col("upload_id").alias("now_upload_id"), F.col("sha256").alias("now_sha"))
    full = joined.join(d_then, "at_upload_id", "left").join(d_now, "now_upload_id", "left")
    state = (
        F.when(~F.coalesce(present_then, F.lit(False)), "missing")
        .when(~present_now, "deleted")
        .when(same_upload, None)
        .when(F.col("then_sha") != F.col("now_sha"), "changed")
    )
    return full.select("response_id", "path", "served_at", state.alias("state")).filter(F.col("state").isNotNull())


def confidential_citations(spark: SparkSession, root: str) -> DataFrame:
    """Served answers that cited a confidential file whose owner group their asker is not in.

    An asker who is unknown is in no group.  Whether the file still exists does not matter.
    """
    folders = ws.table(spark, root, "folders").select("folder", "owner_group", "confidential")
    cited = citations(_log(spark, root)).where("path IS NOT NULL").select("response_id", "query_id", "path", "served_at").distinct()
    secret = folder_attributes(assign_folder(cited, folders), folders).where("confidential")
    askers = ws.table(spark, root, "questions_inbox").select("query_id", "user_id").dropDuplicates(["query_id"])
    members = ws.table(spark, root, "user_groups").select("user_id", F.col("group").alias("owner_group"))
    return secret.join(askers, "query_id", "left").join(members, ["user_id", "owner_group"], "left_anti").select(
        "response_id", "path", "user_id", "folder", "owner_group", "served_at")
