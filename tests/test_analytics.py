"""Corpus, inbox and endpoint analytics against brute-force models and error bounds."""

import collections
import datetime as dt
import itertools
import math
import unicodedata

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex
from docweave.operators.minhash import near_duplicates
from docweave.plans import corpus, service
from tests import brute

WS = regex.compile(r"[\s\u3000]+")


def normalize(q):
    if q is None:
        return None
    return WS.sub(" ", unicodedata.normalize("NFKC", q)).strip(" ").lower()


def inbox_rows(root):
    seen = {}
    for r in pq.read_table(f"{root}/questions_inbox.parquet").to_pylist():
        seen.setdefault(r["query_id"], r)
    return list(seen.values())


def _rank_ok(values, q, reported):
    values = sorted(values)
    n = len(values)
    target = q * n
    ranks = [i + 1 for i, v in enumerate(values) if v == reported]
    return ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)


def test_latency_percentiles_within_rank_error(spark, sf01):
    groups = collections.defaultdict(list)
    for r in pq.read_table(f"{sf01}/endpoint_log.parquet").to_pylist():
        if r["status"] == "ok":
            groups[(r["served_at"].astimezone(dt.timezone.utc).date(), r["model"])].append(r["latency_ms"])
    got = service.endpoint_latency_percentiles(spark, sf01).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.day, r.model)]
        assert r.responses == len(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(vals, q, v)


def test_near_duplicates_match_exact_jaccard(spark):
    base = "the quick brown fox jumps over the lazy dog near the river bank " * 4
    texts = {
        1: base,
        2: base,  # copy
        3: base.replace("lazy", "sleepy", 1),
        4: "completely different words about spreadsheets and quarterly budgets " * 3,
        5: base[:40],
        6: "ab",
        7: "ab",
    }
    docs = spark.createDataFrame([(k, f"p{k}", v) for k, v in texts.items()], "doc_id long, path string, text string")
    got = {(r.doc_id_a, r.doc_id_b): r.similarity for r in near_duplicates(docs, 0.8).collect()}

    def shingles(t):
        return {t} if len(t) < 5 else {t[i: i + 5] for i in range(len(t) - 4)}

    want = {}
    for a, b in itertools.combinations(sorted(texts), 2):
        sa, sb = shingles(texts[a]), shingles(texts[b])
        j = len(sa & sb) / len(sa | sb)
        if j >= 0.8:
            want[(a, b)] = j
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-9


def test_document_neighbors_match_brute_force(spark, sf01):
    docs = brute.documents(sf01)
    vecs = {d: brute.hashed_vector(t) for d, (_, t) in docs.items()}
    got = {(r.doc_id, r.rank): (r.neighbor_id, r.score) for r in corpus.document_neighbors(spark, sf01).collect()}
    for d, v in list(vecs.items())[:30]:
        others = {k: u for k, u in vecs.items() if k != d}
        want = brute.cosine_topk({d: v}, others, 5, min_score=0.0)
        for _, rank, key, score in want:
            assert got[(d, rank)][0] == key and abs(got[(d, rank)][1] - score) < 1e-12


def test_term_frequencies_match_model(spark, sf01):
    docs = brute.documents(sf01)
    df_count, cf = collections.Counter(), collections.Counter()
    for _, text in docs.values():
        toks = brute.tokens(text)
        cf.update(toks)
        df_count.update(set(toks))
    got = {r.token: (r.df, r.cf, r.idf) for r in corpus.term_document_frequency(spark, sf01).collect()}
    assert set(got) == set(df_count)
    n = len(docs)
    for t, (d, c, idf) in got.items():
        assert d == df_count[t] and c == cf[t] and math.isclose(idf, math.log(n / d), rel_tol=1e-12)


def test_end_to_end_latency_within_rank_error(spark, sf01):
    first_ok = {}
    for r in pq.read_table(f"{sf01}/endpoint_log.parquet").to_pylist():
        if r["status"] == "ok":
            key = (r["served_at"], r["response_id"])
            if r["query_id"] not in first_ok or key < first_ok[r["query_id"]]:
                first_ok[r["query_id"]] = key
    groups = collections.defaultdict(list)
    for r in inbox_rows(sf01):
        if r["query_id"] not in first_ok:
            continue
        day = r["received_at"].astimezone(dt.timezone.utc).date()
        week = day - dt.timedelta(days=day.weekday())
        channel = r["channel"].lower() if r["channel"] is not None else None
        wait = (first_ok[r["query_id"]][0] - r["received_at"]) // dt.timedelta(milliseconds=1)
        groups[(week, channel)].append(wait)
    got = service.end_to_end_latency(spark, sf01).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.week, r.channel)]
        assert r.answered == len(vals)
        assert _rank_ok(vals, 0.5, r.p50_ms) and _rank_ok(vals, 0.95, r.p95_ms)


def test_document_neighbors_full_probe_equals_exact(spark, sf001):
    exact = corpus.document_neighbors(spark, sf001)
    probed = corpus.document_neighbors(spark, sf001, n_probe=8, n_cells=8)
    assert sorted(exact.collect()) == sorted(probed.collect())
