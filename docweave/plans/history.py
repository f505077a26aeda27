"""The chunk table through time: what each index version held, and what has become of cited passages.

An upload is current from its event time until the path's next one, so the files
of any past index version follow from the log.  Every upload that some version
held is parsed once, however many versions held it, and its chunks are joined to
the versions by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.functions import text as tx
from docweave.operators.asof import upload_at
from docweave.operators.chunk import chunk_text
from docweave.operators.embed import Embedder, HashedTokenEmbedder
from docweave.operators.grid import LANE
from docweave.operators.joins import bounded_rows, broadcast_if_small, spread
from docweave.operators.search import vector_search
from docweave.plans import workspace as ws
from docweave.session import written
from docweave.sources import volume, word

#: Index versions compared in one run; each is one build of the index.
MAX_VERSIONS = 10_000
ROW = ["doc_id", "chunk_no", "content_hash"]


def upload_chunks(uploads: DataFrame, ids: DataFrame) -> DataFrame:
    """Chunks of the given Word uploads: ``upload_id, doc_id, path, chunk_no, text, content_hash``."""
    files = spread(volume.attach_content(ids, uploads))
    texts = word.assemble_from_file_blocks(word.extract_file_blocks(files, ("upload_id",)), ("upload_id",))
    chunks = chunk_text(texts, key="upload_id", carry=["doc_id", "path"])
    return written(chunks.select("upload_id", "path", "text", *ROW), "upload-chunks")


class IndexVersions:
    """Index versions by the time of their first answer, and the uploads that each held.

    ``held`` has ``upload_id, versions`` (their places in order of time) of the Word
    uploads that were current in some version; ``now`` those current at the end.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.uploads = ws.uploads(spark, root)
        first = ws.table(spark, root, "endpoint_log").groupBy("index_version").agg(F.min("served_at").alias("built_at"))
        rows = bounded_rows(first.select("index_version", F.unix_micros("built_at").alias("at")), MAX_VERSIONS, "index versions")
        self.rows = sorted(rows, key=lambda r: (r["at"], r["index_version"]))
        times = F.array(*[F.lit(r["at"]) for r in self.rows]).cast("array<bigint>")

        def earlier(time: str) -> F.Column:
            return F.size(F.filter(times, lambda t: t < F.unix_micros(time)))

        spans = volume.current_until(self.uploads).where((F.col("op") == "put") & volume.is_word_file()).select(
            "upload_id", earlier("event_time").alias("low"), F.when(F.col("until").isNull(), len(rows)).otherwise(earlier("until")).alias("high"))
        self.held = written(spans.where("low < high").select("upload_id", F.expr("sequence(low, high - 1)").alias("versions")), "held-uploads")
        self.now = written(volume.word_scan(self.uploads).select("upload_id"), "current-uploads")
        self.places = spark.createDataFrame(
            [(i, r["index_version"], r["at"]) for i, r in enumerate(self.rows)], "place int, index_version int, at long").select(
            "place", "index_version", F.timestamp_micros("at").alias("built_at"))

    def chunks(self) -> DataFrame:
        """Chunks of all uploads in ``held`` or ``now``, each parsed once."""
        return upload_chunks(self.uploads, self.held.select("upload_id").union(self.now).distinct())


def index_version_audit(spark: SparkSession, root: str, schema: str | None = None, embedder: Embedder | None = None) -> DataFrame:
    """Entries of every index version, and how many rows it lacks or has too many against the current chunk table.

    The rows themselves are written as table ``index_version_differences``
    (``index_version, kind, doc_id, chunk_no, content_hash``).
    """
    embedder = embedder or HashedTokenEmbedder()
    versions = IndexVersions(spark, root)
    chunks = versions.chunks().select("upload_id", *ROW)
    current = chunks.join(versions.now, "upload_id").select(*ROW)
    held = written(chunks.join(versions.held, "upload_id").groupBy(*ROW).agg(F.flatten(F.collect_list("versions")).alias("versions")), "held-chunks")
    both = written(current.withColumn("current", F.lit(True)).join(held, ROW, "full_outer").select(
        *ROW, "current", F.coalesce("versions", F.array().cast("array<int>")).alias("versions")), "chunk-versions")
    every = F.sequence(F.lit(0), F.lit(len(versions.rows) - 1)) if versions.rows else F.array().cast("array<int>")
    wrong = F.when(F.col("current"), F.array_except(every, "versions")).otherwise(F.col("versions"))
    kind = F.when(F.col("current"), "missing").otherwise("extra")
    places = F.broadcast(versions.places.select("place", "index_version"))
    found = both.select(kind.alias("kind"), *ROW, F.explode(wrong).alias("place")).join(places, "place").select("index_version", "kind", *ROW)
    with ws.job_namespace(spark, root, "volume", schema):
        found.write.mode("overwrite").format("parquet").saveAsTable("index_version_differences")
        stored = spark.table("index_version_differences")
    entries = both.select(F.explode("versions").alias("place")).groupBy("place").agg(F.count("*").alias("entries"))
    counts = stored.groupBy("index_version").agg(
        F.count(F.when(F.col("kind") == "missing", 1)).alias("missing"), F.count(F.when(F.col("kind") == "extra", 1)).alias("extra"))
    return places.join(entries, "place", "left").join(counts, "index_version", "left").select(
        "index_version", F.lit(embedder.name).alias("embedder"), F.lit(embedder.dim).alias("dim"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("entries", "missing", "extra")])


def evaluate_index_versions(
    spark: SparkSession, root: str, k: int = 5, schema: str | None = None, embedder: Embedder | None = None
) -> DataFrame:
    """How well each index version finds the files that answer the evaluation questions.

    Scores are kept in table ``index_version_scores``; a rerun replaces those of
    the versions that it computes.
    """
    embedder = embedder or HashedTokenEmbedder()
    versions = IndexVersions(spark, root)
    entries = written(embedder.embed(versions.chunks(), "text").join(versions.held, "upload_id").select(
        "doc_id", "chunk_no", "embedding", "norm2", "versions"), "versioned-entries")
    evals = ws.table(spark, root, "eval_set").where("relevant_path IS NOT NULL")
    every = F.explode(F.sequence(F.lit(0), F.lit(len(versions.rows) - 1)) if versions.rows else F.array().cast("array<int>"))
    asked = embedder.embed(evals.select("eval_id", "question"), "question").select("eval_id", "embedding", "norm2", every.alias(LANE)).withColumn(
        "query_id", F.struct(F.col(LANE).alias("place"), "eval_id"))
    # A version is a lane: its questions meet its own entries only.
    hits = vector_search(entries.withColumn(LANE, F.explode("versions")), asked, k=k, min_score=0.0)
    found = hits.select("query_id.place", "query_id.eval_id", "doc_id", "rank").join(
        evals.select("eval_id", tx.doc_id("relevant_path").alias("doc_id")), ["eval_id", "doc_id"]).groupBy("place", "eval_id").agg(F.min("rank").alias("rank"))
    scores = found.groupBy("place").agg(F.count("*").alias("hits"), F.sum(1 / F.col("rank")).alias("sum"))
    sizes = entries.select(F.explode("versions").alias("place")).groupBy("place").agg(F.count("*").alias("entries"))
    n = evals.count()
    mean = F.coalesce("sum", F.lit(0.0)) / n if n else F.lit(None).cast("double")
    result = versions.places.join(scores, "place", "left").join(sizes, "place", "left").select(
        "built_at", F.coalesce("entries", F.lit(0)).alias("entries"), F.lit(n).cast("long").alias("questions"), F.coalesce("hits", F.lit(0)).alias("hits"),
        mean.alias("mean_reciprocal_rank"), "index_version")
    with ws.job_namespace(spark, root, "volume", schema):
        name = "index_version_scores"
        if spark.catalog.tableExists(name):
            result.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").insertInto(name)
        else:
            result.write.partitionBy("index_version").format("parquet").saveAsTable(name)
        kept = spark.table(name)
    return kept.join(F.broadcast(versions.places.select("index_version")), "index_version", "left_semi").select(
        "index_version", "built_at", "entries", "questions", "hits", "mean_reciprocal_rank")


def citation_drift(spark: SparkSession, root: str) -> DataFrame:
    """How many passages that each served answer cited are still in the current chunk table.

    A passage is the chunk that the path had when the answer was served.  It is
    unchanged if the path still has a chunk of the same text, whatever its number.
    """
    uploads = ws.uploads(spark, root)
    served = ws.table(spark, root, "endpoint_log").where("status = 'ok'").select("response_id", "served_at", "sources")
    cited = served.select("response_id", "served_at", F.explode("sources").alias("s")).select(
        "response_id", "served_at", "s.path", "s.chunk_no").dropna().distinct()
    # Answers of the same moment share their lookup.
    times = upload_at(cited.select("path", "served_at").distinct(), uploads.select(*volume.META_COLUMNS), "served_at")
    times = written(times.where("at_op = 'put'").select("path", "served_at", F.col("at_upload_id").alias("upload_id")), "cited-uploads")
    now = written(volume.word_scan(uploads).select("upload_id"), "current-uploads")
    old = uploads.select(*volume.META_COLUMNS).where(volume.is_word_file()).join(times.select("upload_id").distinct(), "upload_id", "left_semi")
    chunks = upload_chunks(uploads, old.select("upload_id").union(now).distinct()).select("upload_id", *ROW)
    alive = chunks.join(now, "upload_id", "left_semi").select("doc_id", "content_hash").distinct().withColumn("alive", F.lit(True))
    known, _ = broadcast_if_small(chunks.join(alive, ["doc_id", "content_hash"], "left").select("upload_id", "chunk_no", F.coalesce("alive", F.lit(False)).alias("alive")))
    found = cited.join(times, ["path", "served_at"], "left").join(known, ["upload_id", "chunk_no"], "left")
    counts = found.groupBy("response_id").agg(
        F.count("*").alias("cited"), F.count(F.when(F.col("alive"), 1)).alias("unchanged"), F.count(F.when(~F.col("alive"), 1)).alias("drifted"),
        F.count(F.when(F.col("alive").isNull(), 1)).alias("unknown"))
    return served.select("response_id").join(counts, "response_id", "left").na.fill(0)


def document_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Paragraphs and table rows that each new version of a Word file brought or removed.

    A version is a readable upload of the path; it is compared with the one before
    by how often each cleaned text occurs, so moving a paragraph changes nothing.
    """
    uploads = ws.uploads(spark, root)
    saved = uploads.select(*volume.META_COLUMNS).where((F.col("op") == "put") & volume.is_word_file())
    files = spread(volume.attach_content(saved.select("upload_id"), uploads))
    parsed = written(word.extract_file_blocks(files, ("upload_id",)).where("error IS NULL").select(
        "upload_id", F.transform("blocks", lambda b: tx.clean_block(b["text"])).alias("texts")), "parsed-uploads")
    versions = written(volume.with_previous(saved.join(parsed.select("upload_id"), "upload_id")).where(
        "previous_upload_id IS NOT NULL").select("upload_id", "path", "previous_upload_id"), "versions")
    texts = parsed.select("upload_id", F.explode("texts").alias("text")).where("text != ''").groupBy("upload_id", "text").count()
    texts = written(texts, "version-texts")
    new = texts.join(versions.select("upload_id"), "upload_id").select("upload_id", "text", F.lit(0).alias("before"), F.col("count").alias("after"))
    old = texts.withColumnRenamed("upload_id", "previous_upload_id").join(versions, "previous_upload_id").select(
        "upload_id", "text", F.col("count").alias("before"), F.lit(0).alias("after"))
    counts = new.unionByName(old).groupBy("upload_id", "text").agg(*[F.sum(c).cast("int").alias(c) for c in ("before", "after")])
    return counts.where("before != after").join(versions, "upload_id").select("upload_id", "text", "path", "previous_upload_id", "before", "after")
