"""Jobs over the current Word corpus of the volume.

The corpus is derived from the upload log: current Word files
(:func:`docweave.sources.volume.word_scan`), their blocks
(:mod:`docweave.sources.word`), one assembled text per document and
overlapping chunks (:mod:`docweave.operators.chunk`).  Extraction is the only
Python stage; its per-file result is checkpointed to the shared folder before
it is reused, so it runs once per job and survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docweave.functions import text as tx
from docweave.functions.folders import assign_folder
from docweave.operators.chunk import chunk_text as chunk_op
from docweave.operators.embed import sparse_weights
from docweave.operators.joins import spread
from docweave.plans import workspace as ws
from docweave.session import checkpoint_root, written
from docweave.sources import volume, word
from docweave.sources.catalog import write_keyed_table

CHUNK_COLUMNS = ["doc_id", "chunk_no", "path", "start", "text", "content_hash"]
CHUNK_KEY = ["doc_id", "chunk_no"]


# Bump when extraction rules change, so cached results of older rules are not reused.


def file_blocks(uploads: DataFrame, as_of=None) -> DataFrame:
    """Per current Word file: ``doc_id, path, blocks, error, reason``.

    Every call parses the files current at ``as_of`` and writes the result
    once, so that the stages after it do not parse them again.
    """
    current = volume.word_scan(uploads, as_of).select("upload_id")
    files = spread(volume.attach_content(current, uploads))
    return written(word.extract_file_blocks(files), "word-blocks").select("doc_id", "path", "blocks", "error", "reason")


def documents(fb: DataFrame) -> DataFrame:
    return word.assemble_from_file_blocks(fb)


def chunks(fb: DataFrame) -> DataFrame:
    return chunk_op(documents(fb), carry=["path"]).select(*CHUNK_COLUMNS)


def volume_chunks(uploads: DataFrame, as_of=None) -> DataFrame:
    """Chunks of the volume as of ``as_of``: ``doc_id, chunk_no, path, start, text, content_hash``."""
    return chunks(file_blocks(uploads, as_of))


# ------------------------------------------------------------------ jobs


def word_scan(spark: SparkSession, root: str) -> DataFrame:
    """Current Word files of the volume with stable document ids."""
    return volume.word_scan(ws.uploads(spark, root))


def word_extract(spark: SparkSession, root: str) -> DataFrame:
    """Ordered paragraph and table-row blocks per current Word file; one error row per unreadable file."""
    return word.extract_blocks(file_blocks(ws.uploads(spark, root)))


def word_assemble(spark: SparkSession, root: str) -> DataFrame:
    """One cleaned text per readable current Word document, assembled from its block table."""
    blocks = word.extract_blocks(file_blocks(ws.uploads(spark, root)))
    docs = word.assemble_documents(blocks)
    return docs.select("doc_id", "path", "text", F.col("n_chars").cast("int").alias("n_chars"))


def ingest_word_volume(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """Extract, clean and chunk the current volume into table ``chunked_contents``.

    Unreadable Word files go to table ``word_quarantine`` (path, reason,
    error).  Keys are validated before the chunk table is replaced, so a
    rerun gives the same table and a bad key leaves the old one in place.
    """
    up = ws.uploads(spark, root)
    fb = file_blocks(up)
    with ws.job_namespace(spark, root, "volume", schema):
        bad = fb.filter(F.col("error").isNotNull()).select("doc_id", "path", "reason", "error")
        bad.write.mode("overwrite").format("parquet").saveAsTable("word_quarantine")
        return write_keyed_table(chunks(fb), "chunked_contents", CHUNK_KEY)


def ingest_word_directory(spark: SparkSession, directory: str, schema: str = "docweave_directory") -> DataFrame:
    """Chunk the Word files found under a directory into table ``chunked_contents``.

    The same extraction, cleaning and chunking as the volume ingest, for
    files on a file system or object store instead of an upload log.
    """
    checkpoint_root(spark)
    files = spread(word.scan_word_directory(spark, directory))
    fb = word.extract_file_blocks(files).checkpoint(eager=True)
    with ws.job_namespace(spark, directory, "directory", schema):
        bad = fb.filter(F.col("error").isNotNull()).select("doc_id", "path", "reason", "error")
        bad.write.mode("overwrite").format("parquet").saveAsTable("word_quarantine")
        return write_keyed_table(chunks(fb), "chunked_contents", CHUNK_KEY)


def chunk_text(spark: SparkSession, root: str) -> DataFrame:
    """Overlapping 500-code-point chunks (step 400) of every text of ``documents``."""
    docs = spread(ws.table(spark, root, "documents"))
    return chunk_op(docs)


def chunk_table_write(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """Chunks of ``documents`` (with lang and source) written as ``chunked_contents`` and read back."""
    docs = spread(ws.table(spark, root, "documents"))
    rows = chunk_op(docs, carry=["lang", "source"])
    with ws.job_namespace(spark, root, "documents", schema):
        return write_keyed_table(rows, "chunked_contents", CHUNK_KEY)


def embed_text(spark: SparkSession, root: str) -> DataFrame:
    """Signed hashed token weights of each document text, as non-zero ``(doc_id, bucket, weight)`` rows."""
    docs = spread(ws.table(spark, root, "documents"))
    return sparse_weights(docs, ["doc_id"], "text")


def chunk_stats_by_folder(spark: SparkSession, root: str) -> DataFrame:
    """Documents, chunks and characters per department folder of the current corpus."""
    up = ws.uploads(spark, root)
    fb = file_blocks(up)
    folders = ws.table(spark, root, "folders")
    docs = assign_folder(documents(fb), folders)
    per_doc = chunk_op(docs, carry=["folder", "n_chars"]).groupBy("doc_id", "folder", "n_chars").agg(
        F.count(F.lit(1)).alias("chunks"), F.sum(F.char_length("text")).alias("chars")
    )
    return per_doc.groupBy("folder").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum("chunks").alias("chunks"),
        F.sum("chars").alias("chars"),
        F.max("n_chars").cast("bigint").alias("max_doc_chars"),
    )


def duplicate_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Chunk texts held by two or more chunks, with the copy to keep (smallest key)."""
    ch = volume_chunks(ws.uploads(spark, root))
    grouped = ch.groupBy("content_hash").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("doc_id").alias("documents"),
        F.min(F.struct("doc_id", "chunk_no")).alias("keep"),
    )
    return grouped.filter(F.col("occurrences") >= 2).select(
        "content_hash",
        "occurrences",
        "documents",
        F.col("keep.doc_id").alias("keep_doc_id"),
        F.col("keep.chunk_no").alias("keep_chunk_no"),
    )


def _doc_token_counts(docs: DataFrame, carry: list[str]) -> DataFrame:
    """``doc_id, carry..., token, n``: occurrences per document (combined map-side)."""
    exploded = docs.select("doc_id", *carry, F.explode(tx.tokens("text")).alias("token"))
    return exploded.groupBy("doc_id", *carry, "token").agg(F.count(F.lit(1)).alias("n"))


def _term_frequencies(docs: DataFrame) -> tuple[DataFrame, int]:
    docs = written(docs, "documents")
    n_docs = docs.count()
    counts = _doc_token_counts(docs, [])
    tdf = counts.groupBy("token").agg(F.count(F.lit(1)).alias("df"), F.sum("n").alias("cf"))
    return tdf.withColumn("idf", F.log(F.lit(float(max(n_docs, 1))) / F.col("df"))), n_docs


def term_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per token of the current corpus: document frequency, collection frequency and idf."""
    docs = documents(file_blocks(ws.uploads(spark, root)))
    tdf, _ = _term_frequencies(docs)
    return tdf.select("token", "df", "cf", "idf")


def top_terms_by_folder(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` tokens of highest tf-idf per folder (ties by token in code point order)."""
    docs = documents(file_blocks(ws.uploads(spark, root)))
    folders = ws.table(spark, root, "folders")
    tdf, _ = _term_frequencies(docs)
    with_folder = assign_folder(docs, folders).filter(F.col("folder").isNotNull())
    tf = _doc_token_counts(with_folder, ["folder"]).groupBy("folder", "token").agg(F.sum("n").alias("tf"))
    weighted = tf.join(tdf.select("token", "idf"), "token").select(
        "folder", "token", (F.col("tf") * F.col("idf")).alias("weight")
    ).filter(F.col("weight") > 0)
    # Binary collation orders UTF-8 bytes, which is code point order.
    w = Window.partitionBy("folder").orderBy(F.col("weight").desc(), F.col("token").asc())
    ranked = weighted.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("folder", F.col("rank").cast("int").alias("rank"), "token", "weight")


def near_duplicate_documents(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of current Word documents whose 5-shingle Jaccard similarity is at least ``threshold``."""
    from docweave.operators.minhash import near_duplicates

    docs = documents(file_blocks(ws.uploads(spark, root)))
    pairs = near_duplicates(docs, threshold)
    return pairs.select("doc_id_a", "doc_id_b", "path_a", "path_b", "similarity")


def document_neighbors(spark: SparkSession, root: str, k: int = 5, n_probe: int | None = None,
                       n_cells: int = 64) -> DataFrame:
    """For each current document, the ``k`` most similar other documents by hashed-token cosine.

    Exact by default (every document against every other, in broadcast query
    blocks).  For very large corpora ``n_probe`` switches to the cell index:
    documents are placed in ``n_cells`` cells and each one only scans its
    ``n_probe`` best cells, which trades some recall for a scan that no
    longer grows with the square of the corpus.
    """
    from docweave.operators import ivf
    from docweave.operators.embed import HashedTokenEmbedder
    from docweave.operators.search import vector_search

    docs = documents(file_blocks(ws.uploads(spark, root))).select("doc_id", "text")
    vec = HashedTokenEmbedder().embed(docs, "text").select("doc_id", "embedding", "norm2")
    vec = vec.checkpoint(eager=True)
    queries = vec.select(F.col("doc_id").alias("query_id"), "embedding", "norm2")
    if n_probe is None:
        hits = vector_search(vec, queries, k=k + 1, min_score=0.0, key=["doc_id"])
    else:
        centroids = written(ivf.default_centroids(vec, n_cells, ["doc_id"]), "centroids")
        placed = ivf.assign_cells(vec, centroids).checkpoint(eager=True)
        hits = ivf.index_search(placed, centroids, queries, k=k + 1, n_probe=n_probe, min_score=0.0, key=["doc_id"])
    others = hits.filter(F.col("query_id") != F.col("doc_id"))
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("doc_id").asc())
    ranked = others.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k)
    return ranked.select(
        F.col("query_id").alias("doc_id"),
        F.col("_r").cast("int").alias("rank"),
        F.col("doc_id").alias("neighbor_id"),
        "score",
    )
