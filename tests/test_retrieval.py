"""Embedding, exact search, the cell index and its maintenance."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from docweave.operators import grid, ivf, search, starts
from docweave.operators.embed import HashedTokenEmbedder, sparse_weights
from docweave.operators.search import similar_pairs, vector_search
from docweave.plans import index_jobs
from docweave.sources.catalog import in_namespace
from tests import brute


def test_hashed_buckets_of_known_words(spark):
    df = spark.createDataFrame([(1, "spark"), (2, "table"), (3, "休暇"), (4, "!!!"), (5, None)], "doc_id long, text string")
    rows = {(r.doc_id, r.bucket, r.weight) for r in sparse_weights(df, ["doc_id"]).collect()}
    assert rows == {(1, 122, -1), (2, 222, -1), (3, 36, -1)}


def test_japanese_tokens():
    assert sorted(brute.tokens("有給休暇は年20日です。Word")) == sorted(
        ["20", "word", "有給", "給休", "休暇", "暇は", "は年", "日で", "です"]
    )


def test_embedding_matches_model_and_ignores_case_and_order(spark):
    texts = ["有給休暇は年20日です。Word", "Word 20 です 有給休暇は年 日", "WORD word Spark", "spark WORD", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = {r.id: r for r in HashedTokenEmbedder().embed(df).collect()}
    for i, t in enumerate(texts):
        if t is None:
            assert got[i].embedding is None
            continue
        want = brute.hashed_vector(t)
        assert np.array_equal(np.asarray(got[i].embedding), want)
        assert got[i].norm2 == float(want @ want)
    assert got[2].embedding == got[3].embedding


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def test_exact_search_matches_brute_force(spark, sf001):
    emb = spark.read.parquet(f"{sf001}/embeddings.parquet")
    got = [(r.query_id, r.rank, r.vec_id, r.score) for r in index_jobs.vector_search(spark, sf001).collect()]
    rows = emb.collect()
    queries = {r.vec_id: np.asarray(r.embedding, dtype=np.float64) for r in rows if r.vec_id < 20}
    corpus = {r.vec_id: np.asarray(r.embedding, dtype=np.float64) for r in rows if r.vec_id >= 20}
    want = brute.cosine_topk(queries, corpus, 5)
    assert len(got) == len(want)
    for g, w in zip(sorted(got), sorted(want)):
        assert g[:3] == w[:3] and abs(g[3] - w[3]) < 1e-9


def test_ties_go_to_lowest_key_across_partitions(spark):
    rows = [(i, [1.0, 0.0], 0) for i in (50, 7, 30, 12, 99)] + [(1, [0.0, 0.0], 0), (2, None, 0)]
    corpus = _vectors(spark, rows).repartition(5)
    q = spark.createDataFrame([(0, [2.0, 0.0]), (1, [0.0, 0.0])], "query_id long, embedding array<float>")
    got = [(r.query_id, r.rank, r.vec_id) for r in vector_search(corpus, q, k=3, key=["vec_id"]).orderBy("rank").collect()]
    assert got == [(0, 1, 7), (0, 2, 12), (0, 3, 30)]


def test_k_larger_than_filtered_corpus_and_filter_before_rank(spark):
    rows = [(i, [1.0, float(i)], i % 2) for i in range(1, 9)]
    corpus = _vectors(spark, rows)
    q = spark.createDataFrame([(0, [1.0, 100.0])], "query_id long, embedding array<float>")
    got = vector_search(corpus, q, k=10, where=F.col("label") == 1, key=["vec_id"]).collect()
    assert sorted(r.vec_id for r in got) == [1, 3, 5, 7]
    assert [r.rank for r in sorted(got, key=lambda r: r.rank)] == [1, 2, 3, 4]


def test_min_score_is_exclusive(spark):
    corpus = _vectors(spark, [(1, [1.0, 0.0], 0), (2, [0.0, 1.0], 0), (3, [-1.0, 0.0], 0)])
    q = spark.createDataFrame([(0, [1.0, 0.0])], "query_id long, embedding array<float>")
    got = [r.vec_id for r in vector_search(corpus, q, k=5, min_score=0.0, key=["vec_id"]).collect()]
    assert got == [1]


def test_many_blocks_equal_one_block(spark, sf001, monkeypatch):
    emb = spark.read.parquet(f"{sf001}/embeddings.parquet")
    q = emb.select(F.col("vec_id").alias("query_id"), "embedding")
    one = vector_search(emb, q, k=3, key=["vec_id"])
    monkeypatch.setattr(grid, "QUERY_ROWS", 16)
    monkeypatch.setattr(grid, "ENTRY_ROWS", 50)
    monkeypatch.setattr(grid, "BROADCAST_BYTES", 0)
    many = vector_search(emb, q, k=3, key=["vec_id"])
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_full_probe_equals_exact_and_recall_rises(spark, sf001):
    exact = index_jobs.vector_search(spark, sf001)
    full = index_jobs.index_search(spark, sf001, n_probe=16)
    assert exact.exceptAll(full).count() == 0 and full.exceptAll(exact).count() == 0
    recall = [r.recall for r in index_jobs.index_recall_at_k(spark, sf001).orderBy("n_probe").collect()]
    assert recall == sorted(recall) and recall[-1] == 1.0


def test_index_tables_and_metadata(spark, sf001):
    cells = index_jobs.index_assign_cells(spark, sf001, schema="t_index_cells")
    assert cells.filter(F.col("cell").isNull()).count() == 0
    assert cells.select("cell").distinct().count() <= 17
    with in_namespace(spark, "t_index_cells"):
        meta = ivf.latest_version(spark, "embedding_index")
        assert meta["n_cells"] == 16
        assert spark.table("embedding_index_v1_centroids").count() == 16


def _chunks(spark, texts):
    return spark.createDataFrame(
        [(d, c, f"f{d}.docx", 0, t, brute.sha256(t)) for (d, c), t in texts.items()],
        "doc_id long, chunk_no int, path string, start int, text string, content_hash string",
    )


def test_entries_of_a_group_only_compete_for_its_members(spark):
    entries = spark.createDataFrame([(1, [1.0, 0.0], "a"), (2, [1.0, 0.1], "b"), (3, [1.0, 0.2], None), (4, [1.0, 0.3], "a"), (5, [1.0, 0.4], "A")],
                                    "vec_id long, embedding array<float>, reader_group string")
    asked = spark.createDataFrame([(i, [1.0, 0.0], g) for i, g in enumerate([["a"], ["b", "a", "b"], [], None, ["c", None]])],
                                  "query_id long, embedding array<float>, groups array<string>")
    got = {}
    for row in vector_search(entries, asked, k=2, key=["vec_id"]).orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append(row.vec_id)
    assert got == {0: [1, 3], 1: [1, 2], 2: [3], 3: [3], 4: [3]}


def test_similar_pairs_match_brute_force(spark):
    texts = ["how do i reset my password", "how do i reset my password please", "expense report deadline",
             "when is the expense report deadline", "vacation days per year", "reset password how do i"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "item_id long, text string")
    items = HashedTokenEmbedder().embed(df)
    got = {(r.id_a, r.id_b) for r in similar_pairs(items, 0.6).collect()}
    vecs = {i: brute.hashed_vector(t) for i, t in enumerate(texts)}
    want = set()
    for a in vecs:
        for b in vecs:
            if a != b:
                s = vecs[a] @ vecs[b] / np.sqrt((vecs[a] @ vecs[a]) * (vecs[b] @ vecs[b]))
                if s >= 0.6:
                    want.add((a, b))
    assert got == want


def test_few_vectors_meet_and_all_similar_ones_do():
    rng = np.random.default_rng(5)
    mat = rng.integers(-1, 2, (1_500, 256)) * (rng.random((1_500, 256)) < 0.08)
    mat[500:1_000] = mat[:500]
    mat[np.arange(500, 1_000), rng.integers(0, 256, 500)] = 1
    norms = np.maximum((mat**2).sum(1), 1)
    squares = np.concatenate([mat > 0, mat < 0], axis=1) / norms[:, None]
    row, start = starts.shared_starts(squares, 0.9)
    under = {}
    for r, s in zip(row.tolist(), start.tolist()):
        under.setdefault(s, []).append(r)
    met = {pair for rows in under.values() for pair in itertools.combinations(rows, 2)}
    similar = set(zip(*np.nonzero(np.triu(mat @ mat.T / np.sqrt(np.outer(norms, norms)) > 0.9 + 1e-6, 1))))
    assert len(similar) > 200 and similar <= met
    assert len(met) < 5 * len(similar)


def test_similar_pairs_of_long_vectors_and_frequent_starts(spark, monkeypatch):
    monkeypatch.setattr(search, "PART_ROWS", 20)
    rng = np.random.default_rng(6)
    mat = np.repeat(rng.integers(-1, 2, (40, 128)), 5, axis=0) * np.repeat(rng.random((200, 1)) < 0.9, 128, axis=1)
    mat[:100] *= np.arange(128) < 12
    mat[100:] += rng.random((100, 128)) < 0.04
    mat[:60, :] = mat[0]
    mat[np.arange(60), 12 + np.arange(60)] = 1
    mat[0, :12] = 1
    unit = mat / np.maximum(np.sqrt((mat**2).sum(1)), 1)[:, None]
    cosines = unit @ unit.T
    np.fill_diagonal(cosines, 0)
    want, maybe = (set(zip(*np.nonzero(cosines > 0.85 + d))) for d in (1e-6, -1e-6))
    items = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(mat)], "item_id long, embedding array<float>")
    got = [(r.id_a, r.id_b) for r in similar_pairs(items, 0.85).collect()]
    assert len(got) == len(set(got)) and any(a > 100 for a, _ in got)
    assert want <= set(got) <= maybe


def test_learned_embedder_is_deterministic_and_beats_hashed_mrr(spark, sf01):
    from docweave.operators.lsa import LsaEmbedder, fit_lsa
    from docweave.plans import answers
    from docweave.plans.corpus import volume_chunks, ws

    chunks = volume_chunks(ws.uploads(spark, sf01)).persist()
    a = fit_lsa(chunks, group="doc_id")
    b = fit_lsa(chunks, group="doc_id")
    assert np.array_equal(a.matrix, b.matrix) and a.dim == 64
    twins = spark.createDataFrame([(1, "同じ文です same text"), (2, "同じ文です same text"), (3, "!!!")], "id long, text string")
    vecs = {r.id: r.embedding for r in a.embed(twins).collect()}
    assert vecs[1] == vecs[2] and not any(vecs[3]) and any(vecs[1])
    with in_namespace(spark, "t_lsa"):
        a.save(spark, "model")
        loaded = LsaEmbedder.load(spark, "model")
    assert np.allclose(loaded.matrix, a.matrix) and loaded.name == a.name

    def mrr(emb):
        entries = emb.embed(chunks, "text")
        ev = answers.evaluate_retrieval(spark, sf01, embedder=emb, entries=entries)
        return ev.filter(F.col("reciprocal_rank").isNotNull()).agg(F.avg("reciprocal_rank")).first()[0]

    assert mrr(a) >= mrr(HashedTokenEmbedder())


def test_learned_embedder_eval_matches_models(spark, sf001):
    import pyarrow.parquet as pq

    from docweave.operators.lsa import fit_lsa
    from docweave.plans import answers
    from docweave.plans.corpus import volume_chunks, ws

    out = {r.embedder: r for r in answers.learned_embedder_eval(spark, sf001).collect()}
    hashed = HashedTokenEmbedder()
    learned = fit_lsa(volume_chunks(ws.uploads(spark, sf001)).select("doc_id", "chunk_no", "path", "text"), dim=64, seed=11, group="doc_id")
    assert set(out) == {hashed.name, learned.name}
    assert out[learned.name].dim == 64

    corpus, path_of = {}, {}
    for did, (path, text) in brute.documents(sf001).items():
        path_of[did] = path
        for no, _, piece in brute.chunks_of(text):
            corpus[(did, no)] = brute.hashed_vector(piece)
    evals = [r for r in pq.read_table(f"{sf001}/eval_set.parquet").to_pylist() if r["relevant_path"] is not None]
    want_rr = {r["eval_id"]: 0.0 for r in evals}
    queries = {r["eval_id"]: brute.hashed_vector(r["question"] or "") for r in evals}
    relevant = {r["eval_id"]: r["relevant_path"] for r in evals}
    for qid, rank, key, _ in brute.cosine_topk(queries, corpus, 5):
        if path_of[key[0]] == relevant[qid] and want_rr[qid] == 0.0:
            want_rr[qid] = 1.0 / rank
    row = out[hashed.name]
    assert row.questions == len(evals)
    assert abs(row.mrr - sum(want_rr.values()) / len(evals)) < 1e-12
    assert abs(row.recall_at_5 - sum(v > 0 for v in want_rr.values()) / len(evals)) < 1e-12

    per_q = answers.evaluate_retrieval(spark, sf001, embedder=learned, entries=learned.embed(
        volume_chunks(ws.uploads(spark, sf001)), "text")).filter(F.col("reciprocal_rank").isNotNull()).collect()
    lrow = out[learned.name]
    assert lrow.questions == len(per_q)
    assert abs(lrow.mrr - sum(r.reciprocal_rank for r in per_q) / len(per_q)) < 1e-12
    assert abs(lrow.recall_at_5 - sum(r.hit_rank is not None for r in per_q) / len(per_q)) < 1e-12
