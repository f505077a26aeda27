"""Hybrid search and answers by reader, against plain models.  Files, folders and questions are made up for the tests."""

import datetime as dt
import hashlib
import math
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from docweave.operators import ivf
from docweave.plans import answers
from docweave.sources.catalog import in_namespace
from tests import brute
from tests.docx_fixtures import paragraphs_docx

UPLOADS = "upload_id long, path string, op string, event_time timestamp, length long, content binary"


def volume(spark, root, files, questions, folders=(), members=()):
    """Input tables under ``root``: one upload for each path of ``files`` (path -> paragraphs)."""
    day = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    made = {p: paragraphs_docx(paragraphs) for p, paragraphs in files.items()}
    tables = {
        "file_uploads": ([(i, p, "put", day, len(c), c) for i, (p, c) in enumerate(made.items())], UPLOADS),
        "questions_inbox": ([(i, u, q) for i, (u, q) in enumerate(questions)] * 2, "query_id long, user_id string, question string"),
        "folders": (list(folders), "folder string, owner_group string, confidential boolean"),
        "user_groups": (list(members), "user_id string, `group` string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def plain_hybrid(chunks, questions, k=5, depth=50):
    counts = {c: brute.tokens(t) for c, t in chunks.items()}
    mean = sum(map(len, counts.values())) / len(counts)
    df = {}
    for tokens in counts.values():
        for t in set(tokens):
            df[t] = df.get(t, 0) + 1
    vectors = {c: brute.hashed_vector(t) for c, t in chunks.items()}
    near = {}
    for q, rank, c, _ in brute.cosine_topk({q: brute.hashed_vector(t) for q, t in questions.items()}, vectors, depth, 0.0):
        near[q, c] = rank
    out = {}
    for q, text in questions.items():
        scores = {}
        for c, tokens in counts.items():
            s = 0.0
            for t in set(brute.tokens(text)):
                tf = tokens.count(t)
                if tf:
                    s += math.log(1 + (len(chunks) - df[t] + 0.5) / (df[t] + 0.5)) * 2.2 * tf / (tf + 0.3 + 0.9 * len(tokens) / mean)
            if round(s, 9) > 0:
                scores[c] = round(s, 9)
        words = {c: i for i, c in enumerate(sorted(scores, key=lambda c: (-scores[c], c))[:depth], 1)}
        fused = {c: (1 / (60 + near[q, c]) if (q, c) in near else 0.0) + (1 / (60 + words[c]) if c in words else 0.0) for c in chunks if (q, c) in near or c in words}
        for rank, c in enumerate(sorted(fused, key=lambda c: (-fused[c], c))[:k], 1):
            out[q, rank] = (*c, near.get((q, c)), words.get(c), round(fused[c], 12))
    return out


def test_answers_come_from_the_refreshed_index(spark, sf001):
    got = {r.query_id: r for r in answers.refresh_and_answer(spark, sf001, schema="t_refresh").collect()}
    log = pq.read_table(f"{sf001}/endpoint_log.parquet").to_pylist()
    newest = max(r["index_version"] for r in log)
    at = min(r["served_at"] for r in log if r["index_version"] == newest)

    def vectors(time):
        return {(d, i): brute.hashed_vector(t) for d, (_, text) in brute.documents(sf001, time).items() for i, _, t in brute.chunks_of(text)}

    old, now = vectors(at), vectors(None)
    chosen = sorted((k for k in old if old[k].any()), key=lambda k: hashlib.md5(f"{k[0]}:{k[1]}".encode()).hexdigest())[:16]
    cells = np.array([old[k] for k in chosen])

    def nearest(v, n):
        cosines = cells @ v / np.sqrt((cells**2).sum(1) * (v @ v))
        return set(np.argsort(-np.round(cosines, 12), kind="stable")[:n])

    cell_of = {k: min(nearest(v, 1)) for k, v in now.items() if v.any()}
    for r in spark.read.parquet(f"{sf001}/questions_inbox.parquet").collect():
        asked, row = brute.hashed_vector(r.question), got[r.query_id]
        probed = nearest(asked, 4) if asked.any() else set()
        hits = brute.cosine_topk({0: asked}, {k: now[k] for k, c in cell_of.items() if c in probed}, 5, 0.0)
        assert [tuple(s) for s in row.sources] == [h[2] for h in hits][: len(row.sources)] and bool(row.sources) == bool(hits)
        assert row.index_version == newest + 1 and row.error is None


def test_only_the_partitions_of_probed_cells_are_read(spark):
    vectors = spark.createDataFrame([(i, 0, [float(i == j) for j in range(4)]) for i in range(4)], "doc_id long, chunk_no int, embedding array<float>")
    with in_namespace(spark, "t_partitions"):
        ivf.build_index(vectors, "ix", "given", 4, n_cells=4)
        entries, centroids, _ = ivf.read_index(spark, "ix")
        found = ivf.index_search(entries, centroids, vectors.where("doc_id = 2").withColumnRenamed("doc_id", "query_id"), n_probe=1)
        plan = found._jdf.queryExecution().toString()
        assert [r.doc_id for r in found.collect()] == [2]
    filters = re.search(r"PartitionFilters: \[([^\]]*)\]", plan)
    assert filters and "cell" in filters[1]


def test_only_readers_see_confidential_passages(spark, tmp_path):
    folders = [("hr", "people", False), ("hr/pay", "payroll", True), ("law", "legal", True)]
    members = [("ann", "payroll"), ("ann", "payroll"), ("bob", "people"), ("eve", "legal"), ("eve", "other")]
    users = ["ann", "bob", "eve", None, "nobody", "Ann"]
    questions = [(u, q) for u in users for q in ("salary table of the year", "holiday rules", "", None)]
    files = {"hr/rules.docx": ["holiday rules of the year"], "hr/pay/table.docx": ["salary table of the year"], "law/case.docx": ["salary case"],
             "hrx/other.docx": ["salary table holiday rules"], "top.docx": ["salary table"]}

    def answered(name, changed):
        root = volume(spark, tmp_path / name, files | changed, questions, folders, members)
        return {r.query_id: r for r in answers.filtered_answer_questions(spark, root).collect()}

    before = answered("before", {})
    assert set(before) == set(range(len(questions)))
    reads = {(questions[i][0], questions[i][1]): r.answer for i, r in before.items()}
    assert reads["ann", "salary table of the year"] == "salary table of the year"
    assert all(reads[u, "salary table of the year"] == "holiday rules of the year" for u in ("bob", None, "nobody", "Ann"))
    assert "salary case" in next(r.prompt for i, r in before.items() if questions[i] == ("eve", "salary table of the year"))
    assert all(r.answer == "" and r.sources == [] and r.error is None for i, r in before.items() if not questions[i][1])
    after = answered("after", {"hr/pay/table.docx": ["holiday rules and salary table of everybody"]})
    changed = {questions[i][0] for i in before if before[i] != after[i]}
    assert changed == {"ann"}
