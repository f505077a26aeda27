"""Folder statistics, duplicate chunks, tf-idf terms and the table namespace."""

import collections
import math

import pyarrow.parquet as pq
import pytest

from docweave.plans import corpus, index_jobs
from docweave.sources.catalog import ensure_namespace, in_namespace
from tests import brute


def _folder_of(path, folders):
    best = None
    for f in folders:
        if path.startswith(f + "/") and (best is None or len(f) > len(best)):
            best = f
    return best


@pytest.fixture(scope="module")
def model(sf01):
    folders = [r["folder"] for r in pq.read_table(f"{sf01}/folders.parquet").to_pylist()]
    docs = brute.documents(sf01)
    return folders, docs


def test_chunk_stats_by_folder(spark, sf01, model):
    folders, docs = model
    want = collections.defaultdict(lambda: [0, 0, 0, 0])
    for did, (path, text) in docs.items():
        f = _folder_of(path, folders)
        pieces = brute.chunks_of(text)
        w = want[f]
        w[0] += 1
        w[1] += len(pieces)
        w[2] += sum(len(p) for _, _, p in pieces)
        w[3] = max(w[3], len(text))
    got = {r.folder: [r.documents, r.chunks, r.chars, r.max_doc_chars] for r in corpus.chunk_stats_by_folder(spark, sf01).collect()}
    assert got == dict(want)


def test_duplicate_chunks(spark, sf01, model):
    _, docs = model
    by_hash = collections.defaultdict(list)
    for did, (_, text) in docs.items():
        for no, _, piece in brute.chunks_of(text):
            by_hash[brute.sha256(piece)].append((did, no))
    want = {
        h: (len(keys), len({d for d, _ in keys}), min(keys)) for h, keys in by_hash.items() if len(keys) >= 2
    }
    got = {
        r.content_hash: (r.occurrences, r.documents, (r.keep_doc_id, r.keep_chunk_no))
        for r in corpus.duplicate_chunks(spark, sf01).collect()
    }
    assert got == want


def test_top_terms_by_folder(spark, sf01, model):
    folders, docs = model
    n = len(docs)
    df_count = collections.Counter()
    tf = collections.defaultdict(collections.Counter)
    for _, (path, text) in docs.items():
        toks = brute.tokens(text)
        df_count.update(set(toks))
        f = _folder_of(path, folders)
        if f is not None:
            tf[f].update(toks)
    want = {}
    for f, counts in tf.items():
        scored = [(-(c * math.log(n / df_count[t])), t.encode("utf-8"), t) for t, c in counts.items()]
        scored = [s for s in scored if -s[0] > 0]
        scored.sort()
        for rank, (w, _, t) in enumerate(scored[:10], start=1):
            want[(f, rank)] = (t, -w)
    got = {(r.folder, r.rank): (r.token, r.weight) for r in corpus.top_terms_by_folder(spark, sf01).collect()}
    assert set(got) == set(want)
    for k, (t, w) in want.items():
        assert got[k][0] == t and math.isclose(got[k][1], w, rel_tol=1e-9)


def test_cell_sizes_add_up(spark, sf001):
    rows = index_jobs.index_cell_sizes(spark, sf001).collect()
    assert math.isclose(sum(r.share for r in rows), 1.0, rel_tol=1e-9)
    assert all((r.mean_cosine is None) == (r.cell == -1) for r in rows)


def test_namespace_is_idempotent_and_unknown_catalog_raises(spark):
    before = spark.catalog.currentDatabase()
    with in_namespace(spark, "t_ns") as ns:
        assert ns == "spark_catalog.t_ns" and spark.catalog.currentDatabase() == "t_ns"
    assert spark.catalog.currentDatabase() == before
    ensure_namespace(spark, "t_ns")
    ensure_namespace(spark, "t_ns")
    spark.catalog.setCurrentDatabase(before)
    with pytest.raises(Exception):
        ensure_namespace(spark, "t_ns", catalog="no_such_catalog")
