"""Streaming jobs equal their batch counterparts, across a stop and a restart."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from docweave.operators import ivf
from docweave.plans import answers, corpus, index_jobs
from docweave.sources.catalog import in_namespace
from docweave.streaming import feedback_join, ingest, questions


def _split(spark, src_file, order_col, parts, out_dir):
    """Write a table as ``parts`` files in arrival order; returns the file names in that order."""
    df = spark.read.parquet(src_file).withColumn("_row", F.monotonically_increasing_id())
    df = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col, "_row")))
    names = []
    for p in range(1, parts + 1):
        df.filter(F.col("_part") == p).drop("_part", "_row").coalesce(1).write.mode("append").parquet(out_dir)
        new = sorted(f for f in os.listdir(out_dir) if f.endswith(".parquet") and f not in names)
        names.extend(new)
    return names


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _same(a, b):
    assert a.columns == b.columns
    assert _rows(a) == _rows(b)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="docweave-stream-test-")


def test_ingest_stream_equals_batch_after_restart(spark, sf01, scratch):
    staged = os.path.join(scratch, "staged")
    src = os.path.join(scratch, "src")
    files = _split(spark, f"{sf01}/file_uploads.parquet", "upload_id", 4, staged)
    os.makedirs(src)
    for f in files[:2]:
        os.link(os.path.join(staged, f), os.path.join(src, f))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    ingest.ingest_available(spark, src, out, ck, max_files_per_trigger=1)
    for f in files[2:]:
        os.link(os.path.join(staged, f), os.path.join(src, f))
    streamed = ingest.ingest_available(spark, src, out, ck, max_files_per_trigger=1)
    batch = corpus.volume_chunks(corpus.ws.uploads(spark, sf01))
    _same(streamed, batch)
    assert streamed.groupBy("doc_id", "chunk_no").count().filter("count > 1").count() == 0


def test_replayed_batch_replaces_its_own_output(spark, sf001, scratch):
    up = spark.read.parquet(f"{sf001}/file_uploads.parquet")
    out = os.path.join(scratch, "out")
    ingest.process_upload_batch(spark, up, 0, out)
    first = ingest.current_chunks(spark, out).collect()
    ingest.process_upload_batch(spark, up, 0, out)
    again = ingest.current_chunks(spark, out).collect()
    assert sorted(first) == sorted(again)


def test_window_counts_equal_batch(spark, sf01, scratch):
    staged = os.path.join(scratch, "src")
    _split(spark, f"{sf01}/questions_inbox.parquet", "received_at", 3, staged)
    got = questions.window_counts_stream(spark, staged, os.path.join(scratch, "out"), os.path.join(scratch, "ck"),
                                         max_files_per_trigger=1)
    q = spark.read.parquet(f"{sf01}/questions_inbox.parquet").dropDuplicates(["query_id"])
    q = q.withColumn("t", F.coalesce("asked_at", "received_at"))
    want = q.groupBy(F.window("t", "15 minutes").start.alias("window_start"), F.lower("channel").alias("channel")).agg(
        F.count(F.lit(1)).alias("questions"), F.count_distinct("user_id").alias("users")
    )
    _same(got, want)


def test_feedback_join_equals_batch(spark, sf01, scratch):
    got = feedback_join.join_streams(
        spark, sf01, sf01, os.path.join(scratch, "out"), os.path.join(scratch, "ck"), "feedback.parquet", "endpoint_log.parquet"
    )
    want = feedback_join.rating_response_join(
        spark.read.parquet(f"{sf01}/feedback.parquet"), spark.read.parquet(f"{sf01}/endpoint_log.parquet")
    )
    _same(got, want)
    assert got.count() > 0


def test_answer_stream_equals_batch(spark, sf001, scratch):
    staged, src = os.path.join(scratch, "staged"), os.path.join(scratch, "src")
    files = _split(spark, f"{sf001}/questions_inbox.parquet", "received_at", 3, staged)
    os.makedirs(src)
    os.link(os.path.join(staged, files[0]), os.path.join(src, files[0]))
    index_jobs.build_vector_index(spark, sf001, schema="t_stream_index")

    def latest():
        with in_namespace(spark, "t_stream_index"):
            return ivf.read_index(spark, index_jobs.INDEX_NAME)

    out, ck = os.path.join(scratch, "answers"), os.path.join(scratch, "ck")
    questions.answer_stream(spark, src, out, ck, latest, max_files_per_trigger=1)
    for f in files[1:]:
        os.link(os.path.join(staged, f), os.path.join(src, f))
    streamed = questions.answer_stream(spark, src, out, ck, latest, max_files_per_trigger=1)
    assert streamed.count() == streamed.select("query_id").distinct().count()
    entries, _, _ = latest()
    qs = answers.distinct_questions(spark.read.parquet(f"{sf001}/questions_inbox.parquet")).select("query_id", "question")
    batch = answers.answer(qs, entries)
    cols = ["query_id", "prompt", "answer"]
    _same(streamed.select(*cols), batch.select(*cols))


def _in_two_runs(spark, source, scratch, name, run):
    """``source`` cut into three files whatever its times, of which the first arrives before a restart."""
    staged, src = os.path.join(scratch, f"staged-{name}"), os.path.join(scratch, name)
    os.makedirs(src)
    spark.read.parquet(source).repartition(3).write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    os.link(os.path.join(staged, files[0]), os.path.join(src, files[0]))
    run(src)
    for f in files[1:]:
        os.link(os.path.join(staged, f), os.path.join(src, f))
    return run(src)


def test_ratings_join_responses_in_any_order(spark, odd, scratch):
    responses = os.path.join(scratch, "responses")
    os.makedirs(responses)
    table = spark.read.parquet(f"{odd}/endpoint_log.parquet")
    table.repartition(2).write.mode("append").parquet(responses)
    got = _in_two_runs(spark, f"{odd}/feedback.parquet", scratch, "ratings", lambda src: feedback_join.join_streams(
        spark, src, responses, f"{scratch}/joined", f"{scratch}/ck-join", max_files_per_trigger=1))
    want = feedback_join.rating_response_join(spark.read.parquet(f"{odd}/feedback.parquet"), table)
    assert want.count() > 0
    _same(got, want)
