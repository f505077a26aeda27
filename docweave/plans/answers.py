"""Retrieval and answering jobs: questions in, ranked passages, prompts and answers out."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.functions import text as tx
from docweave.functions.folders import assign_folder, folder_attributes
from docweave.operators.chain import ChatModel, build_prompts, generate, pack_prompts, stand_in_model
from docweave.operators.chunk import chunk_text
from docweave.operators.embed import Embedder, HashedTokenEmbedder
from docweave.operators.ivf import build_index, index_search, read_index
from docweave.operators.joins import broadcast_if_small, spread
from docweave.operators.keyword import fused_ranks, keyword_search, token_counts
from docweave.operators.search import vector_search
from docweave.operators.sync import sync_index
from docweave.plans import workspace as ws
from docweave.plans.corpus import volume_chunks
from docweave.plans.index_jobs import ensure_volume_index
from docweave.session import checkpoint_root, written

KEY = ["doc_id", "chunk_no"]


def distinct_questions(inbox: DataFrame) -> DataFrame:
    """One row per ``query_id`` (redeliveries are identical copies); a null question reads as ''."""
    return inbox.dropDuplicates(["query_id"]).withColumn("question", F.coalesce(F.col("question"), F.lit("")))


def attach_text(hits: DataFrame, chunks: DataFrame, cols=("text",)) -> DataFrame:
    """Join chunk columns onto hits; the hit set (``queries x k``) is broadcast when small."""
    small, _ = broadcast_if_small(hits)
    return chunks.select(*KEY, *cols).join(small, KEY, "inner")


def retrieve(
    questions: DataFrame,
    entries: DataFrame,
    embedder: Embedder | None = None,
    k: int = 5,
    n_probe: int | None = None,
    centroids: DataFrame | None = None,
    where=None,
) -> DataFrame:
    """Top-k passages (score > 0) per question: ``query_id, rank, doc_id, chunk_no, score``."""
    embedder = embedder or HashedTokenEmbedder()
    groups = ["groups"] if "groups" in questions.columns else []
    q = embedder.embed(questions.select("query_id", F.coalesce(F.col("question"), F.lit("")).alias("question"), *groups), "question")
    if n_probe is None:
        return vector_search(entries, q, k=k, min_score=0.0, where=where)
    return index_search(entries, centroids, q, k=k, n_probe=n_probe, min_score=0.0, where=where)


def once_each(questions: DataFrame, search: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Hits that ``search`` finds for ``questions``, with one search for all that ask the same.

    These agree in every column but ``query_id``, which is distinct; the smallest one is searched.
    """
    same = F.sha2(F.to_json(F.struct(*[c for c in questions.columns if c != "query_id"])), 256)
    asked = written(questions.withColumn("_same", same), "questions")
    first = asked.groupBy("_same").agg(F.min("query_id").alias("_first"))
    known = written(asked.select("query_id", "_same").join(first, "_same").select("query_id", "_first"), "same-questions")
    searched = known.where(F.col("query_id").eqNullSafe(F.col("_first"))).select("_first")
    hits = search(asked.join(searched, F.col("query_id").eqNullSafe(F.col("_first")), "left_semi").drop("_same"))
    found = hits.withColumnRenamed("query_id", "_hit").join(known, F.col("_hit").eqNullSafe(F.col("_first")))
    return found.select(*hits.columns)


def _benchmark_questions(spark: SparkSession, root: str) -> DataFrame:
    return ws.table(spark, root, "benchmark").select(F.col("item_id").alias("query_id"), F.col("text").alias("question"))


def _document_passages(spark: SparkSession, root: str) -> DataFrame:
    docs = spread(ws.table(spark, root, "documents"))
    checkpoint_root(spark)
    return HashedTokenEmbedder().embed(chunk_text(docs), "text").checkpoint(eager=True)


def retrieve_passages(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` best passages of ``documents`` for each ``benchmark`` question."""
    return retrieve(_benchmark_questions(spark, root), _document_passages(spark, root), k=k)


def rag_prompts(spark: SparkSession, root: str, max_chars: int = 2000) -> DataFrame:
    """One prompt per benchmark question from its ranked passages under a character budget."""
    questions = _benchmark_questions(spark, root)
    passages = _document_passages(spark, root)
    hits = attach_text(retrieve(questions, passages), passages)
    return build_prompts(questions, hits, max_chars=max_chars)


def rag_generate(spark: SparkSession, root: str, model: ChatModel | None = None) -> DataFrame:
    """The chat model (default: the offline stand-in) run over every benchmark prompt."""
    prompts = rag_prompts(spark, root)
    return generate(prompts.select("query_id", "prompt"), model or stand_in_model())


def answer(
    questions: DataFrame,
    entries: DataFrame,
    embedder: Embedder | None = None,
    model: ChatModel | None = None,
    k: int = 5,
    n_probe: int | None = None,
    centroids: DataFrame | None = None,
    max_chars: int = 2000,
) -> DataFrame:
    """Retrieve, pack and generate: ``query_id, question, prompt, sources, answer, error``."""
    asked = questions.select("query_id", "question", *[c for c in questions.columns if c == "groups"])
    hits = written(once_each(asked, lambda q: retrieve(q, entries, embedder, k, n_probe, centroids)), "hits")
    return generate(pack_prompts(questions, hits, entries, max_chars=max_chars), model or stand_in_model())


def stored_answers(answers: DataFrame, name: str) -> DataFrame:
    """``answers`` written once as a table of the current namespace; prompts repeat passages, which zstd packs well."""
    answers.write.mode("overwrite").format("parquet").option("compression", "zstd").saveAsTable(name)
    return answers.sparkSession.table(name)


def answer_questions(
    spark: SparkSession,
    root: str,
    schema: str | None = None,
    embedder: Embedder | None = None,
    model: ChatModel | None = None,
    n_probe: int | None = None,
) -> DataFrame:
    """Answer every distinct inbox question from the latest index and persist the answers.

    The answers are written once as table ``answers``; the returned frame
    reads that table, so reusing it never calls the model again.
    """
    entries, centroids, _ = ensure_volume_index(spark, root, schema, embedder)
    inbox = ws.table(spark, root, "questions_inbox")
    questions = distinct_questions(inbox).select("query_id", "question")
    answered = answer(questions, entries, embedder, model, n_probe=n_probe, centroids=centroids)
    with ws.job_namespace(spark, root, "volume", schema):
        return stored_answers(answered, "answers")


def refresh_and_answer(
    spark: SparkSession,
    root: str,
    n_probe: int = 4,
    schema: str | None = None,
    embedder: Embedder | None = None,
    model: ChatModel | None = None,
) -> DataFrame:
    """Bring the served index in line with the volume, then answer every distinct question through it.

    The served index is that of the highest ``index_version`` in the endpoint
    log, as the volume was at its first answer.  Only chunks that are new or
    changed since are embedded.  A question searches its ``n_probe`` best cells,
    whose partitions alone are read.  The answers are written once as table
    ``refreshed_answers``, with the number of the new version.
    """
    embedder = embedder or HashedTokenEmbedder()
    served = ws.table(spark, root, "endpoint_log").groupBy("index_version").agg(F.min("served_at").alias("at")).orderBy(F.desc("index_version")).first()
    uploads = ws.uploads(spark, root)
    before = volume_chunks(uploads, served["at"]) if served else volume_chunks(uploads.limit(0))
    questions = distinct_questions(ws.table(spark, root, "questions_inbox")).select("query_id", "question")
    with ws.job_namespace(spark, root, "service", schema):
        build_index(embedder.embed(before, "text"), "served_index", embedder.name, embedder.dim)
        _, meta = sync_index(spark, "served_index", volume_chunks(uploads), embedder)
        entries, centroids, _ = read_index(spark, "served_index", meta["version"])
        answered = answer(questions, entries, embedder, model, n_probe=n_probe, centroids=centroids)
        number = served["index_version"] + 1 if served else 1
        return stored_answers(answered.withColumn("index_version", F.lit(number).cast("int")), "refreshed_answers")


def readers(entries: DataFrame, folders: DataFrame) -> DataFrame:
    """Entries that someone may read, with ``reader_group``: the folder's owner group if it is confidential, else null."""
    placed = folder_attributes(assign_folder(entries, folders), folders.select("folder", "owner_group", "confidential"))
    return placed.where(F.col("folder").isNotNull()).withColumn("reader_group", F.when(F.col("confidential"), F.col("owner_group"))).drop(
        "folder", "owner_group", "confidential")


def filtered_answer_questions(
    spark: SparkSession, root: str, schema: str | None = None, embedder: Embedder | None = None, model: ChatModel | None = None
) -> DataFrame:
    """Answer every distinct inbox question from passages that its asker may read.

    Passages of a confidential folder only compete for the ranks of questions
    whose asker is in the folder's owner group; passages outside all folders for
    none.  The answers are written once as table ``filtered_answers``.
    """
    entries, _, _ = ensure_volume_index(spark, root, schema, embedder)
    open_to = readers(entries, ws.table(spark, root, "folders"))
    members = ws.table(spark, root, "user_groups").groupBy("user_id").agg(F.array_sort(F.collect_set("group")).alias("groups"))
    questions = distinct_questions(ws.table(spark, root, "questions_inbox")).select("query_id", "question", "user_id").join(members, "user_id", "left")
    answered = answer(questions, open_to, embedder, model)
    with ws.job_namespace(spark, root, "volume", schema):
        return stored_answers(answered, "filtered_answers")


def hybrid_search(spark: SparkSession, root: str, k: int = 5, depth: int = 50, schema: str | None = None) -> DataFrame:
    """Passages of every distinct inbox question by keywords and vectors together.

    The ``depth`` best passages by cosine and by BM25 are fused by their ranks,
    so that exact names and codes count as well as overall likeness.
    """
    entries, _, _ = ensure_volume_index(spark, root, schema)
    questions = distinct_questions(ws.table(spark, root, "questions_inbox")).select("query_id", "question")
    words = written(token_counts(entries, KEY), "keyword-index")
    return once_each(questions, lambda q: fused_ranks(retrieve(q, entries, k=depth), keyword_search(words, q, depth), k))


def filtered_search(
    spark: SparkSession,
    root: str,
    department: str | None = None,
    include_confidential: bool = False,
    k: int = 5,
    schema: str | None = None,
) -> DataFrame:
    """Top-k passages per inbox question drawn only from allowed folders (filter before ranking).

    The vectors come from the volume's latest index (built once if missing);
    folder rules are applied to the entries before scoring, so disallowed
    passages never compete for a rank.
    """
    entries, _, _ = ensure_volume_index(spark, root, schema)
    folders = ws.table(spark, root, "folders")
    placed = folder_attributes(
        assign_folder(entries.select("doc_id", "chunk_no", "path", "embedding", "norm2"), folders),
        folders.select("folder", "department", "confidential"),
    )
    allowed = F.col("folder").isNotNull()
    if department is not None:
        allowed = allowed & (F.col("department") == department)
    if not include_confidential:
        allowed = allowed & ~F.col("confidential")
    questions = distinct_questions(ws.table(spark, root, "questions_inbox")).select("query_id", "question")
    hits = once_each(questions, lambda q: retrieve(q, placed, k=k, where=allowed))
    with_path = attach_text(hits, entries, cols=("path",))
    return with_path.select("query_id", "rank", "doc_id", "chunk_no", "path", "score")


def questions_without_hits(spark: SparkSession, root: str) -> DataFrame:
    """Inbox questions that are blank, or that no passage matches with a positive score."""
    entries, _, _ = ensure_volume_index(spark, root)
    questions = ws.table(spark, root, "questions_inbox").dropDuplicates(["query_id"]).select("query_id", "question")
    hit_ids = retrieve(questions, entries, k=1).select("query_id")
    blank = tx.is_blank("question")
    missing = questions.join(hit_ids, "query_id", "left_anti")
    return missing.select(
        "query_id", "question", F.when(blank, "empty").otherwise("no_match").alias("reason")
    )


def evaluate_retrieval(spark: SparkSession, root: str, k: int = 5, embedder: Embedder | None = None, entries: DataFrame | None = None) -> DataFrame:
    """Rank of the first retrieved chunk from the relevant file for each evaluation question."""
    if entries is None:
        entries, _, _ = ensure_volume_index(spark, root, embedder=embedder)
    evals = ws.table(spark, root, "eval_set")
    questions = evals.select(F.col("eval_id").alias("query_id"), "question")
    hits = attach_text(retrieve(questions, entries, embedder, k=k), entries, cols=("path",))
    relevant = evals.select(F.col("eval_id").alias("query_id"), "relevant_path")
    firsts = (
        hits.join(relevant, "query_id")
        .filter(F.col("path") == F.col("relevant_path"))
        .groupBy("query_id")
        .agg(F.min("rank").alias("hit_rank"))
    )
    scored = relevant.join(firsts, "query_id", "left")
    has_target = F.col("relevant_path").isNotNull()
    return scored.select(
        F.col("query_id").alias("eval_id"),
        F.when(has_target, F.col("hit_rank")).cast("int").alias("hit_rank"),
        F.when(has_target, F.coalesce(1.0 / F.col("hit_rank"), F.lit(0.0))).alias("reciprocal_rank"),
    )


def learned_embedder_eval(spark: SparkSession, root: str, k: int = 5, dim: int = 64, seed: int = 11) -> DataFrame:
    """Mean reciprocal rank and recall@k of each embedder on the evaluation set, side by side.

    The hashed token embedder needs no fitting; the learned one (randomized
    LSA, :mod:`docweave.operators.lsa`) is fitted on the current chunks. Both
    rank the same chunk table, so the rows compare the embedders alone. Only
    questions that name a relevant file are scored.
    """
    from docweave.operators.lsa import fit_lsa

    checkpoint_root(spark)
    chunks = volume_chunks(ws.uploads(spark, root)).select("doc_id", "chunk_no", "path", "text").checkpoint(eager=True)
    embedders = [HashedTokenEmbedder(), fit_lsa(chunks, dim=dim, seed=seed, group="doc_id")]
    rows = []
    for emb in embedders:
        # Written, as both the search and the paths of its hits read them.
        entries = written(emb.embed(chunks, "text").drop("text"), "embedded-chunks")
        ev = evaluate_retrieval(spark, root, k=k, embedder=emb, entries=entries)
        rows.append(
            ev.filter(F.col("reciprocal_rank").isNotNull()).agg(
                F.count(F.lit(1)).alias("questions"),
                F.avg("reciprocal_rank").alias("mrr"),
                F.avg(F.col("hit_rank").isNotNull().cast("double")).alias(f"recall_at_{k}"),
            ).select(F.lit(emb.name).alias("embedder"), F.lit(emb.dim).alias("dim"), "*")
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
