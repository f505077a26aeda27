"""Scores of chunk settings against a plain search over the same texts."""

import numpy as np
import pytest

from docweave.plans import corpus, experiments, workspace
from docweave.sources.catalog import in_namespace
from tests import brute


def _plain_scores(texts, evals, size, overlap, k=5):
    chunks = []
    for doc, path, text in texts:
        start = 0
        while True:
            chunks.append((doc, start, path, text[start : start + size]))
            if start + size >= len(text):
                break
            start += size - overlap
    vectors = np.array([brute.hashed_vector(c[3]) for c in chunks])
    norms = (vectors * vectors).sum(axis=1)
    ranks, chars = [], 0
    for question, wanted in evals:
        asked = brute.hashed_vector(question)
        score = vectors @ asked / np.sqrt(np.maximum(norms, 1) * max(asked @ asked, 1))
        best = sorted((-s, c[0], c[1], i) for i, (s, c) in enumerate(zip(score, chunks)) if s > 0)[:k]
        chars += sum(len(chunks[b[3]][3]) for b in best)
        ranks += [next((r for r, b in enumerate(best, 1) if chunks[b[3]][2] == wanted), None)]
    hits = [r for r in ranks if r]
    return len(chunks), len(evals), len(hits), sum(1 / r for r in hits) / len(evals), chars / len(evals)


def test_chunk_settings_score_as_a_plain_search_does(spark, sf001):
    texts = [(r.doc_id, r.path, r.text) for r in corpus.documents(corpus.file_blocks(workspace.uploads(spark, sf001))).collect()]
    evals = [(r.question, r.relevant_path) for r in workspace.table(spark, sf001, "eval_set").where("relevant_path IS NOT NULL").collect()]
    assert texts and evals
    for _ in range(2):
        got = {(r.size, r.overlap): tuple(r)[2:] for r in experiments.chunking_experiment(spark, sf001, schema="t_chunking").collect()}
    assert set(got) == set(experiments.CHUNKINGS)
    for setting, row in got.items():
        assert row == pytest.approx(_plain_scores(texts, evals, *setting))
    with in_namespace(spark, "t_chunking"):
        assert spark.table("chunking_runs").count() == 2 * len(got)
