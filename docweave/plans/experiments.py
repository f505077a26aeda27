"""Experiments on the corpus, each recorded with its settings and scores."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.operators.chunk import chunk_text
from docweave.operators.embed import Embedder, HashedTokenEmbedder
from docweave.operators.grid import LANE
from docweave.operators.search import vector_search
from docweave.plans import workspace as ws
from docweave.plans.corpus import documents, file_blocks
from docweave.session import written

#: Chunk sizes and overlaps to compare, in characters.
CHUNKINGS = ((250, 50), (500, 100), (1000, 200), (2000, 400))


def chunking_experiment(
    spark: SparkSession,
    root: str,
    settings: Sequence[tuple[int, int]] = CHUNKINGS,
    k: int = 5,
    schema: str | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Retrieval scores on the evaluation set for several chunk sizes and overlaps.

    Files are parsed once and all settings share one search, in which a question
    meets the chunks of each setting apart.  Only questions that name a relevant
    file are scored; without any the means are null.  Every run adds its rows to
    table ``chunking_runs``, with its time and embedder.
    """
    embedder = embedder or HashedTokenEmbedder()
    texts = written(documents(file_blocks(ws.uploads(spark, root))).select("doc_id", "path", "text"), "texts")
    cut = [chunk_text(texts, size, overlap, carry=["path"]).withColumn(LANE, F.lit(i)) for i, (size, overlap) in enumerate(settings)]
    chunks = embedder.embed(reduce(DataFrame.unionByName, cut), "text")
    chunks = written(chunks.select(LANE, "doc_id", "chunk_no", "path", F.char_length("text").alias("chars"), "embedding", "norm2"), "chunks")

    evals = ws.table(spark, root, "eval_set").where("relevant_path IS NOT NULL").select("eval_id", "question", "relevant_path")
    asked = embedder.embed(evals, "question").select("eval_id", "embedding", "norm2", F.explode(F.sequence(F.lit(0), F.lit(len(settings) - 1))).alias(LANE))
    found = vector_search(chunks, asked.withColumn("query_id", F.struct(LANE, "eval_id")), k=k, min_score=0.0)
    found = found.select(f"query_id.{LANE}", "query_id.eval_id", "rank", "doc_id", "chunk_no").join(
        chunks.select(LANE, "doc_id", "chunk_no", "path", "chars"), [LANE, "doc_id", "chunk_no"]).join(evals.drop("question"), "eval_id")
    each = found.groupBy(LANE, "eval_id").agg(
        F.min(F.when(F.col("path") == F.col("relevant_path"), F.col("rank"))).alias("rank"), F.sum("chars").alias("chars"))
    scores = each.groupBy(LANE).agg(F.count("rank").alias("hits"), F.sum(1 / F.col("rank")).alias("reciprocal"), F.sum("chars").alias("chars"))

    questions = evals.count()

    def mean(total: str) -> F.Column:
        return F.coalesce(F.col(total).cast("double"), F.lit(0.0)) / questions if questions else F.lit(None).cast("double")

    runs = spark.createDataFrame([(i, *s) for i, s in enumerate(settings)], f"{LANE} int, size int, overlap int")
    result = written(runs.join(chunks.groupBy(LANE).agg(F.count("*").alias("chunks")), LANE, "left").join(scores, LANE, "left").select(
        "size", "overlap", F.coalesce("chunks", F.lit(0)).cast("long").alias("chunks"), F.lit(questions).cast("long").alias("questions"),
        F.coalesce("hits", F.lit(0)).cast("long").alias("hits"), mean("reciprocal").alias("mean_reciprocal_rank"),
        mean("chars").alias("mean_context_chars")), "chunking-scores")
    with ws.job_namespace(spark, root, "experiments", schema):
        result.withColumn("embedder", F.lit(embedder.name)).withColumn("run_at", F.current_timestamp()).write.mode("append").format(
            "parquet").saveAsTable("chunking_runs")
    return result
