"""Index versions and cited passages through time, against snapshots of the volume taken one by one."""

import functools

import pyarrow.parquet as pq
import pytest

from docweave.plans import history
from docweave.sources.catalog import in_namespace
from tests import brute


@pytest.fixture
def chunks_at(sf001, monkeypatch):
    """Rows of the chunk table at a time, as ``(doc_id, chunk_no) -> (path, hash, text)``."""
    monkeypatch.setattr(brute, "word_blocks", functools.lru_cache(None)(brute.word_blocks))

    @functools.lru_cache(None)
    def at(time):
        return {(d, i): (path, brute.sha256(t), t) for d, (path, text) in brute.documents(sf001, time).items() for i, _, t in brute.chunks_of(text)}

    return at


def version_times(log):
    times = {}
    for r in log:
        times[r["index_version"]] = min(r["served_at"], times.get(r["index_version"], r["served_at"]))
    return times


def test_versions_differ_from_the_current_chunks_as_snapshots_do(spark, sf001, chunks_at):
    got = {r.index_version: tuple(r)[1:] for r in history.index_version_audit(spark, sf001, schema="t_versions").collect()}
    with in_namespace(spark, "t_versions"):
        rows = {tuple(r) for r in spark.table("index_version_differences").collect()}
    now, wanted, differences = {(*k, v[1]) for k, v in chunks_at(None).items()}, {}, set()
    for version, time in version_times(pq.read_table(f"{sf001}/endpoint_log.parquet").to_pylist()).items():
        held = {(*k, v[1]) for k, v in chunks_at(time).items()}
        wanted[version] = ("hashed-tokens-md5-256", 256, len(held), len(now - held), len(held - now))
        differences |= {(version, "missing", *r) for r in now - held} | {(version, "extra", *r) for r in held - now}
    assert got == wanted and rows == differences


def test_versions_are_scored_on_what_they_held_and_a_rerun_replaces_scores(spark, sf001, chunks_at):
    evals = [r for r in pq.read_table(f"{sf001}/eval_set.parquet").to_pylist() if r["relevant_path"]]
    asked = {r["eval_id"]: brute.hashed_vector(r["question"]) for r in evals}
    wanted = {}
    for version, time in version_times(pq.read_table(f"{sf001}/endpoint_log.parquet").to_pylist()).items():
        held, ranks = chunks_at(time), {}
        for eval_id, rank, key, _ in brute.cosine_topk(asked, {k: brute.hashed_vector(v[2]) for k, v in held.items()}, 5, 0.0):
            if any(r["eval_id"] == eval_id and r["relevant_path"] == held[key][0] for r in evals):
                ranks.setdefault(eval_id, rank)
        wanted[version] = (len(held), len(evals), len(ranks), round(sum(1 / r for r in ranks.values()) / len(evals), 12) if evals else None)
    for _ in range(2):
        rows = history.evaluate_index_versions(spark, sf001, schema="t_scores").collect()
        assert len(rows) == len(wanted)
        assert {r.index_version: (r.entries, r.questions, r.hits, r.mean_reciprocal_rank and round(r.mean_reciprocal_rank, 12)) for r in rows} == {
            v: (*w[:3], w[3] or w[3]) for v, w in wanted.items()}


def test_cited_passages_are_compared_with_those_of_the_time(spark, sf001, chunks_at):
    alive, wanted = {(v[0], v[1]) for v in chunks_at(None).values()}, {}
    for r in pq.read_table(f"{sf001}/endpoint_log.parquet").to_pylist():
        if r["status"] == "ok":
            then = {(v[0], k[1]): v[1] for k, v in chunks_at(r["served_at"]).items()}
            cited = {(s["path"], s["chunk_no"]) for s in r["sources"] or [] if s and s["path"] is not None and s["chunk_no"] is not None}
            known = [(p, then[p, i]) for p, i in cited if (p, i) in then]
            same = sum(c in alive for c in known)
            wanted[r["response_id"]] = (len(cited), same, len(known) - same, len(cited) - len(known))
    assert {r.response_id: tuple(r)[1:] for r in history.citation_drift(spark, sf001).collect()} == wanted
    assert any(w[1] for w in wanted.values()) and any(w[2] or w[3] for w in wanted.values())
