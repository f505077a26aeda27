"""Peak memory of the stages that work on whole Arrow batches, whatever the size of a batch."""

import tracemalloc

import numpy as np
import pyarrow as pa

from docweave.operators.grid import _blocks, _groups, _unpacked
from docweave.operators.lsa import _project, random_columns
from docweave.operators.search import _nearest, similar_pairs
from docweave.sources import word
from tests.docx_fixtures import docx_bytes, para, run as text_run


def peak_mb(run):
    tracemalloc.start()
    try:
        result = run()
        return result, tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_projection_gathers_a_bounded_part_of_the_matrix():
    rng = np.random.default_rng(1)
    ids = pa.array([[], *rng.integers(0, 1_000, (1_500, 120)).tolist(), [7]], pa.list_(pa.int32()))
    idf, matrix = rng.random(1_000) + 1, rng.random((1_000, 512))
    (vectors, has), peak = peak_mb(lambda: _project(ids, idf, matrix))
    assert peak < 100
    assert has.tolist() == [False] + [True] * 1_501
    for i in (0, 1, 700, 1_500, 1_501):
        assert (vectors[i] == _project(ids.slice(i, 1), idf, matrix)[0][0]).all()


def test_a_task_draws_its_columns_of_the_random_matrix_only():
    whole = np.random.default_rng(11).standard_normal((30_000, 256)) / np.sqrt(256)
    part, peak = peak_mb(lambda: random_columns(30_000, 256, 11, slice(64, 96)))
    assert (part == whole[:, 64:96]).all()
    assert peak < whole.nbytes / 1e6 / 2


def vectors(mat):
    mat = mat.astype(np.float32)
    return pa.RecordBatch.from_arrays([pa.array(list(mat), pa.list_(pa.float32())), pa.array((mat.astype(float) ** 2).sum(1))], ["embedding", "norm2"])


def test_two_blocks_are_compared_in_small_tiles():
    rng = np.random.default_rng(2)
    asked, rows = rng.integers(-2, 3, (4_096, 64)), rng.integers(-2, 3, (8_192, 64))
    blocks = vectors(asked), vectors(rows)
    floor = np.full(len(asked), -np.inf)
    found, peak = peak_mb(lambda: [np.concatenate(c) for c in zip(*_nearest(3, None)(*blocks, floor))])
    assert peak < 150
    cosines = (asked[:50] @ rows.T) / np.sqrt((asked[:50] ** 2).sum(1)[:, None] * (rows**2).sum(1))
    for i, want in enumerate(cosines):
        assert np.allclose(np.sort(found[2][found[0] == i])[-3:], np.sort(want)[-3:], atol=1e-12)


def test_groups_of_a_search_follow_the_cores_and_not_the_queries(spark):
    cores = spark.sparkContext.defaultParallelism
    for blocks in ({0: 100_000}, {0: 90_000, 1: 10_000, 2: 1}):
        groups = _groups(spark, blocks).collect()
        assert {r["lane"] for r in groups} == set(blocks)
        assert sum(r["down"] * r["across"] for r in groups) <= 4 * cores + len(blocks)


def test_the_larger_side_of_a_search_is_copied_less_often(spark):
    cores = spark.sparkContext.defaultParallelism
    for cost in (0.01, 0.3, 1, 4, 100):
        (r,) = _groups(spark, {0: 10**12}, {0: cost}).collect()
        assert r["down"] * r["across"] > 2 * cores
        assert cost * r["across"] + r["down"] <= 1.5 * min(cost * a + 4 * cores / a for a in range(1, 4 * cores + 1))


def test_rows_of_mixed_lanes_are_packed_without_sorting(spark):
    rows = spark.range(0, 5_000, 1, 2).selectExpr("id", "cast(pmod(hash(id), 9) as int) lane")
    packed = _blocks(rows, 100)
    assert "Sort" not in packed._jdf.queryExecution().executedPlan().toString()
    blocks = packed.collect()
    assert len({b["block"] for b in blocks}) == len(blocks)
    found = [(i, b["lane"]) for b in blocks for i in _unpacked(pa.scalar(bytes(b["data"]), pa.binary())).column("id").to_pylist()]
    assert sorted(found) == sorted((r["id"], r["lane"]) for r in rows.collect())
    assert all(0 < b["n"] <= 100 for b in blocks) and len(blocks) < 150


def test_pairs_that_meet_in_lanes_are_all_pairs(spark):
    rng = np.random.default_rng(3)
    mat = np.repeat(rng.integers(-1, 2, (700, 24)) * (rng.random((700, 24)) < 0.5), 4, axis=0) + (rng.random((2_800, 24)) < 0.03)
    norms = np.sqrt((mat**2).sum(1))
    unit = mat / np.where(norms > 0, norms, 1)[:, None]
    for threshold in (0.6, 0.9):
        cosines = unit @ unit.T
        np.fill_diagonal(cosines, 0)
        # Rounding decides where a cosine equals the threshold.
        want, maybe = (set(zip(*np.nonzero(cosines > threshold + d))) for d in (1e-6, -1e-6))
        items = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(mat)], "item_id long, embedding array<float>")
        got = [(r.id_a, r.id_b) for r in similar_pairs(items, threshold).collect()]
        assert len(got) == len(set(got))
        assert want <= set(got) <= maybe


def test_text_of_many_files_is_handed_on_in_parts():
    content = docx_bytes(para(text_run("word " * 2_000)) * 10)
    files = pa.RecordBatch.from_pydict({"doc_id": list(range(60)), "path": ["a.docx"] * 60, "content": [content] * 60})
    parts = list(word._extract_batches(iter([files])))
    assert [d for p in parts for d in p.column("doc_id").to_pylist()] == list(range(60))
    assert max(p.num_rows for p in parts) <= 11


def test_comparing_two_blocks_widens_only_the_vectors_of_likely_pairs():
    rng = np.random.default_rng(3)

    def block(rows, key):
        mat = rng.integers(-2, 3, (rows, 256)).astype(np.float32)
        vectors = pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * 256), pa.array(mat.ravel()))
        return mat.astype(float), pa.RecordBatch.from_arrays([pa.array(range(rows)), vectors, pa.array((mat.astype(float) ** 2).sum(1))], [key, "embedding", "norm2"])

    (a, asked), (b, rows) = block(4_096, "query_id"), block(8_192, "doc_id")
    found, peak = peak_mb(lambda: list(_nearest(5, 0.0)(asked, rows, np.full(4_096, -np.inf))))
    assert peak < 55
    of_first = {int(j): s for qi, ej, scores in found for i, j, s in zip(qi, ej, scores) if i == 0}
    wanted = b @ a[0] / np.sqrt((b * b).sum(1) * (a[0] @ a[0]))
    assert set(np.argsort(-wanted)[:5].tolist()) <= set(of_first)
    assert all(abs(wanted[j] - s) < 1e-12 for j, s in of_first.items())
