"""k-means based jobs and similar-question pairs against single-process models."""

import hashlib

import numpy as np

from docweave.plans import corpus, index_jobs
from tests import brute
from tests.test_analytics import inbox_rows, normalize


def _items(root):
    counts = {}
    for r in inbox_rows(root):
        n = normalize(r["question"])
        if n:
            counts[n] = counts.get(n, 0) + 1
    vecs = {n: brute.hashed_vector(n) for n in counts}
    return {n: v for n, v in vecs.items() if v @ v > 0}, counts


def test_kmeans_index_centroids_match_model(spark, sf01):
    rows = index_jobs.kmeans_index_centroids(spark, sf01, schema="t_kmeans").collect()
    docs = brute.documents(sf01)
    chunks = {}
    for did, (_, text) in docs.items():
        for no, _, piece in brute.chunks_of(text):
            v = brute.hashed_vector(piece)
            if v @ v > 0:
                chunks[(did, no)] = v
    keys = sorted(chunks, key=lambda key: (hashlib.md5(f"{key[0]}:{key[1]}".encode()).hexdigest(), key))
    mat = np.asarray([chunks[key] for key in keys])
    cent, assign, rounds = brute.spherical_kmeans(mat, mat[:16])
    got = {r.cell: r for r in rows}
    assert {r.rounds for r in rows} == {rounds}
    sizes = np.bincount(assign, minlength=16)
    assert [got[c].size for c in range(16)] == list(sizes)
    for c in range(16):
        assert np.allclose(got[c].centroid, cent[c], atol=1e-9)


def test_neighbors_exclude_self(spark, sf001):
    assert corpus.document_neighbors(spark, sf001).filter("doc_id = neighbor_id").count() == 0
