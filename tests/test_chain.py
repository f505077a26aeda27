"""Prompt packing, model runs with failures, and the whole answering chain."""

import pytest
from pyspark.sql import functions as F
from docweave.plans import answers
from tests import brute

HITS_SCHEMA = "query_id long, rank int, doc_id long, chunk_no int, text string"


def _flaky_factory():
    # made-up failure for the test: the model refuses any prompt mentioning "boom"
    def run(prompts):
        if any("boom" in p for p in prompts):
            raise RuntimeError("model failed")
        return [p.upper() for p in prompts]

    return run


def test_rag_generate_one_row_per_question(spark, sf001):
    out = answers.rag_generate(spark, sf001)
    n_questions = spark.read.parquet(f"{sf001}/benchmark.parquet").count()
    assert out.count() == n_questions == out.select("query_id").distinct().count()
    assert out.filter(F.col("error").isNotNull()).count() == 0


def test_answer_questions_one_row_per_distinct_question(spark, sf001):
    out = answers.answer_questions(spark, sf001, schema="t_answers")
    inbox = spark.read.parquet(f"{sf001}/questions_inbox.parquet")
    assert out.count() == inbox.select("query_id").distinct().count() == out.select("query_id").distinct().count()
    for r in out.filter(F.size("sources") > 0).limit(5).collect():
        assert r.answer == r.prompt.split("[1] ", 1)[1].split("\n", 1)[0]
    empty = out.filter(F.size("sources") == 0).collect()
    assert all(r.answer == "" for r in empty)


def test_retrieval_finds_verbatim_questions(spark, sf001):
    hits = answers.retrieve_passages(spark, sf001)
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    questions = {r.item_id: r.text for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()}
    top = {}
    for r in hits.collect():
        top.setdefault(r.query_id, set()).add(r.doc_id)
    verbatim = {q: {d for d, t in docs.items() if text and text in t} for q, text in questions.items()}
    found = [q for q, ds in verbatim.items() if ds and ds & top.get(q, set())]
    assert len(found) == len([q for q, ds in verbatim.items() if ds])


def test_evaluate_retrieval_shape(spark, sf001):
    out = answers.evaluate_retrieval(spark, sf001)
    evals = spark.read.parquet(f"{sf001}/eval_set.parquet")
    assert out.count() == evals.count()
    bad = out.filter((F.col("hit_rank").isNotNull()) & (F.col("reciprocal_rank") != 1.0 / F.col("hit_rank")))
    assert bad.count() == 0


@pytest.mark.parametrize("text, tokens", [("!!!", []), ("A b", ["a", "b"])])
def test_tokens_model(text, tokens):
    assert brute.tokens(text) == tokens


def test_filtered_search_matches_model(spark, sf01):
    import pyarrow.parquet as pq

    folders = pq.read_table(f"{sf01}/folders.parquet").to_pylist()

    def folder_of(path):
        best = None
        for f in folders:
            if path.startswith(f["folder"] + "/") and (best is None or len(f["folder"]) > len(best["folder"])):
                best = f
        return best

    corpus = {}
    for did, (path, text) in brute.documents(sf01).items():
        f = folder_of(path)
        if f is None or f["confidential"]:
            continue
        for no, _, piece in brute.chunks_of(text):
            corpus[(did, no)] = brute.hashed_vector(piece)
    questions = {}
    for r in pq.read_table(f"{sf01}/questions_inbox.parquet").to_pylist():
        questions.setdefault(r["query_id"], brute.hashed_vector(r["question"] or ""))
    sample = dict(sorted(questions.items())[:150])
    want = brute.cosine_topk(sample, corpus, 5, min_score=0.0)
    got = {(r.query_id, r.rank): ((r.doc_id, r.chunk_no), r.score) for r in answers.filtered_search(spark, sf01).collect()}
    for qid, rank, key, score in want:
        assert got[(qid, rank)][0] == key and abs(got[(qid, rank)][1] - score) < 1e-12
    assert {q for q, _ in got if q in sample} == {w[0] for w in want}


def test_equal_questions_are_searched_once_and_all_get_the_hits(spark):
    questions = spark.createDataFrame(
        [(7, "a", ["x"]), (3, "a", ["x"]), (4, "a", None), (5, "b", ["x"]), (None, "c", [])], "query_id long, question string, groups array<string>")
    searched = []

    def search(asked):
        searched.extend(asked.collect())
        return asked.selectExpr("query_id", "1 AS rank", "concat(question, coalesce(size(groups), -1)) AS found")

    got = answers.once_each(questions, search)
    assert sorted(r.query_id for r in searched if r.query_id) == [3, 4, 5]
    assert {r.query_id: r.found for r in got.collect()} == {None: "c0", 3: "a1", 7: "a1", 4: "a-1", 5: "b1"}
