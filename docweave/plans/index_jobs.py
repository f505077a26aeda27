"""Vector index jobs: building, assigning cells, searching, syncing, tuning."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.operators import ivf
from docweave.operators.embed import Embedder, HashedTokenEmbedder, ensure_norm2
from docweave.operators.kmeans import spherical_kmeans
from docweave.operators.search import vector_search as exact_search
from docweave.operators.sync import sync_index
from docweave.plans import workspace as ws
from docweave.plans.corpus import volume_chunks
from docweave.plans.volume_log import DEFAULT_T1
from docweave.session import checkpoint_root, written

INDEX_NAME = "chunk_index"
N_CELLS = 16
CHUNK_KEY = ["doc_id", "chunk_no"]


def _embedding_split(spark: SparkSession, root: str, n_queries: int = 20) -> tuple[DataFrame, DataFrame]:
    """``embeddings`` rows with ``vec_id < n_queries`` are queries; the rest is the corpus."""
    emb = ensure_norm2(ws.table(spark, root, "embeddings"))
    queries = emb.filter(F.col("vec_id") < n_queries).select(F.col("vec_id").alias("query_id"), "embedding", "norm2")
    corpus = emb.filter(F.col("vec_id") >= n_queries)
    return queries, corpus


def index_assign_cells(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """Cell of every ``embeddings`` vector among 16 fixed centroids, written as an index."""
    emb = ws.table(spark, root, "embeddings")
    with ws.job_namespace(spark, root, "embeddings", schema):
        written, _ = ivf.build_index(emb, "embedding_index", "given-vectors", 0, N_CELLS, key=["vec_id"])
        return written.select("vec_id", "cell", "norm2", "label")


def vector_search(spark: SparkSession, root: str, k: int = 5, where=None, min_score=None) -> DataFrame:
    """Exact cosine top-k of the held-out ``embeddings`` queries over the rest."""
    queries, corpus = _embedding_split(spark, root)
    return exact_search(corpus, queries, k=k, where=where, min_score=min_score, key=["vec_id"])


def _embedding_cells(spark: SparkSession, root: str):
    queries, corpus = _embedding_split(spark, root)
    emb = ensure_norm2(ws.table(spark, root, "embeddings"))
    centroids = written(ivf.default_centroids(emb, N_CELLS, ["vec_id"]), "centroids")
    entries = ivf.assign_cells(corpus, centroids)
    return queries, entries, centroids


def index_search(spark: SparkSession, root: str, k: int = 5, n_probe: int = 4, where=None, min_score=None) -> DataFrame:
    """Top-k of the held-out queries scanning only each query's ``n_probe`` best cells."""
    queries, entries, centroids = _embedding_cells(spark, root)
    return ivf.index_search(entries, centroids, queries, k, n_probe, where, min_score, key=["vec_id"])


def index_recall_at_k(spark: SparkSession, root: str, k: int = 5, probes=(1, 2, 4, 8, 16)) -> DataFrame:
    """Recall of index search against exact search for several probe counts."""
    queries, entries, centroids = _embedding_cells(spark, root)
    checkpoint_root(spark)
    entries = entries.checkpoint(eager=True)
    exact = written(exact_search(entries, queries, k=k, key=["vec_id"]).select("query_id", "vec_id"), "exact-hits")
    parts = []
    for n_probe in probes:
        approx = ivf.index_search(entries, centroids, queries, k, n_probe, key=["vec_id"]).select("query_id", "vec_id")
        found = exact.join(approx, ["query_id", "vec_id"], "left_semi").agg(F.count(F.lit(1)).alias("found"))
        parts.append(found.select(F.lit(n_probe).alias("n_probe"), "found"))
    totals = exact.agg(F.count(F.lit(1)).alias("total"), F.count_distinct("query_id").alias("queries")).first()
    found_all = parts[0]
    for p in parts[1:]:
        found_all = found_all.unionByName(p)
    total = float(totals["total"])
    return found_all.select(
        F.col("n_probe").cast("int").alias("n_probe"),
        (F.col("found") / F.lit(total)).alias("recall") if total else F.lit(None).cast("double").alias("recall"),
        F.lit(int(totals["queries"])).cast("bigint").alias("queries"),
    )


def embed_chunks(chunks: DataFrame, embedder: Embedder | None = None) -> DataFrame:
    return (embedder or HashedTokenEmbedder()).embed(chunks, "text")


def build_vector_index(
    spark: SparkSession,
    root: str,
    schema: str | None = None,
    embedder: Embedder | None = None,
    centroids: DataFrame | None = None,
    as_of=None,
) -> DataFrame:
    """Embed every chunk of the current volume and write a new index version."""
    embedder = embedder or HashedTokenEmbedder()
    # Read first: an upload that arrives while the index is built makes it out of date.
    state = log_state(spark, root) if as_of is None else (None, None)
    entries = embed_chunks(volume_chunks(ws.uploads(spark, root), as_of), embedder)
    with ws.job_namespace(spark, root, "volume", schema):
        index, _ = ivf.build_index(entries, INDEX_NAME, embedder.name, embedder.dim, N_CELLS, centroids)
        _record_state(spark, state)
        return index.select("doc_id", "chunk_no", "cell", "norm2", "embedding")


def log_state(spark: SparkSession, root: str) -> tuple[int | None, int]:
    """Latest ``upload_id`` and row count of the upload log; they change whenever the volume does."""
    return tuple(ws.uploads(spark, root).agg(F.max("upload_id"), F.count("*")).first())


def _record_state(spark: SparkSession, state: tuple[int | None, int | None]) -> None:
    source = spark.createDataFrame([state], "last_upload long, uploads long").coalesce(1)
    source.write.mode("overwrite").saveAsTable(f"{INDEX_NAME}_source")


def ensure_volume_index(spark: SparkSession, root: str, schema: str | None = None, embedder: Embedder | None = None):
    """The latest index of the volume: ``(entries, centroids, meta)``.

    It is built first when none exists, and synced when the log has changed since,
    which embeds changed chunks only.
    """
    embedder = embedder or HashedTokenEmbedder()
    with ws.job_namespace(spark, root, "volume", schema):
        source = f"{INDEX_NAME}_source"
        known = tuple(spark.table(source).first()) if spark.catalog.tableExists(source) else None
        state = log_state(spark, root)
        if ivf.latest_version(spark, INDEX_NAME) is None:
            build_vector_index(spark, root, schema, embedder)
        elif known != state:
            sync_index(spark, INDEX_NAME, volume_chunks(ws.uploads(spark, root)), embedder)
            _record_state(spark, state)
        entries, centroids, meta = ivf.read_index(spark, INDEX_NAME)
    if meta["embedder"] != embedder.name or int(meta["dim"]) != embedder.dim:
        raise ValueError(
            f"index was built with {meta['embedder']} (dim {meta['dim']}), not {embedder.name} (dim {embedder.dim})"
        )
    return entries, centroids, meta


def index_cell_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Entries, documents, share and mean cosine to the centroid for every occupied cell."""
    entries = embed_chunks(volume_chunks(ws.uploads(spark, root)))
    checkpoint_root(spark)
    entries = entries.checkpoint(eager=True)
    centroids = written(ivf.default_centroids(entries, N_CELLS), "centroids")
    placed = ivf.assign_cells(entries, centroids)
    cent = ivf.centroid_matrix(centroids)
    cent_norm2 = np.einsum("ij,ij->i", cent, cent)
    cos_rows = [
        (i, [float(x) for x in cent[i]], float(cent_norm2[i])) for i in range(len(cent))
    ]
    cdf = spark.createDataFrame(cos_rows, "cell int, centroid array<double>, c_norm2 double")
    with_cos = placed.join(F.broadcast(cdf), "cell", "left").withColumn(
        "cos",
        F.when(
            F.col("cell") >= 0,
            F.aggregate(
                F.zip_with("embedding", "centroid", lambda a, b: a.cast("double") * b),
                F.lit(0.0).cast("double"),
                lambda acc, x: acc + x,
            )
            / F.sqrt(F.col("norm2") * F.col("c_norm2")),
        ),
    )
    per_cell = with_cos.groupBy("cell").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("doc_id").alias("documents"),
        F.avg("cos").alias("mean_cosine"),
    )
    total = entries.count()
    return per_cell.select(
        "cell", "entries", "documents", (F.col("entries") / F.lit(float(total))).alias("share"), "mean_cosine"
    )


def kmeans_index_centroids(spark: SparkSession, root: str, schema: str | None = None, max_rounds: int = 20) -> DataFrame:
    """Learn 16 index centroids by spherical k-means from the default ones; write them as a table."""
    entries = embed_chunks(volume_chunks(ws.uploads(spark, root)))
    checkpoint_root(spark)
    entries = entries.checkpoint(eager=True)
    start = ivf.default_centroids(entries, N_CELLS)
    result = spherical_kmeans(entries, start, max_rounds=max_rounds)
    with ws.job_namespace(spark, root, "volume", schema):
        result.select("cell", "centroid").write.mode("overwrite").format("parquet").saveAsTable("learned_centroids")
        result.write.mode("overwrite").format("parquet").saveAsTable("learned_centroids_stats")
        return spark.table("learned_centroids_stats")


def sync_vector_index(
    spark: SparkSession,
    root: str,
    t1=DEFAULT_T1,
    t2=None,
    schema: str | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Build the index as of ``t1``, then bring it to ``t2`` re-embedding only changed chunks."""
    embedder = embedder or HashedTokenEmbedder()
    up = ws.uploads(spark, root)
    with ws.job_namespace(spark, root, "sync", schema):
        old = embed_chunks(volume_chunks(up, t1), embedder)
        ivf.build_index(old, INDEX_NAME, embedder.name, embedder.dim, N_CELLS)
        new_chunks = volume_chunks(up, t2)
        labels, _ = sync_index(spark, INDEX_NAME, new_chunks, embedder)
        return labels


def learned_chunk_embedder(spark: SparkSession, root: str, schema: str | None = None, dim: int = 64,
                           seed: int = 11) -> DataFrame:
    """Fit a dense embedder on the current chunks and embed every chunk with it.

    The model (randomized LSA, :mod:`docweave.operators.lsa`) is fitted on
    chunk texts only, with principal directions taken over per-document means
    so that they separate documents, and saved as table ``learned_embedder``
    with its name and dimension, ready to be recorded in index metadata.
    """
    from docweave.operators.lsa import fit_lsa

    checkpoint_root(spark)
    chunks = volume_chunks(ws.uploads(spark, root)).select("doc_id", "chunk_no", "text").checkpoint(eager=True)
    model = fit_lsa(chunks, dim=dim, seed=seed, group="doc_id")
    with ws.job_namespace(spark, root, "volume", schema):
        model.save(spark, "learned_embedder")
    return model.embed(chunks, "text").select("doc_id", "chunk_no", "embedding")
