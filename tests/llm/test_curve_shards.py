"""Shards along a Hilbert curve.  Rows are made up for the tests."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from docweave.llm.curve_shards import hilbert_index, shard_rows, write_shards

SCHEMA = "doc_id long, text string, lang string, source string, slot string, value long"


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_the_curve_visits_every_cell_and_only_moves_to_neighbours(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    index = hilbert_index(list(cells.T), bits)
    assert sorted(index) == list(range(len(cells)))
    path = cells[np.argsort(index)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def some_rows(n):
    r = random.Random(5)
    return [(i % (n - 20), r.choice([None, "", "a text"]), r.choice(["x", "y", None]), f"s{min(r.randint(0, 30), 20)}", "own", r.randint(0, 500)) for i in range(n)]


def test_shards_differ_by_one_row_at_most_and_slots_have_no_gaps(spark):
    rows = some_rows(1_003)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = shard_rows(docs, ["lang", "source", "value"], ["doc_id"], shards=24)
    assert got.columns == ["doc_id", "text", "lang", "source", "value", "shard", "slot"]
    found = got.collect()
    assert Counter(r[:5] for r in found) == Counter((*r[:4], r[5]) for r in rows)
    slots = {}
    for row in found:
        slots.setdefault(row.shard, []).append(row.slot)
    assert sorted(slots) == list(range(24)) and {len(s) for s in slots.values()} == {41, 42}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    few = shard_rows(spark.createDataFrame(rows[:5], SCHEMA), ["source"], ["doc_id"], shards=24).collect()
    assert len({r.shard for r in few}) == 5 and {r.slot for r in few} == {0}
    assert shard_rows(docs.limit(0), ["lang", "source"], ["doc_id"]).count() == 0


def test_every_column_prunes_shards(spark, tmp_path):
    docs = spark.createDataFrame(some_rows(4_000), SCHEMA)
    write_shards(docs, str(tmp_path / "shards"), ["lang", "source", "value"], ["doc_id"], shards=64)
    bounds = spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").agg(*[
        f(c).alias(f"{n}_{c}") for c in ("lang", "source", "value") for n, f in (("low", F.min), ("high", F.max))]).collect()
    for column, value in (("source", "s13"), ("value", 250), ("lang", "x")):
        open_to = [b for b in bounds if b[f"low_{column}"] is not None and b[f"low_{column}"] <= value <= b[f"high_{column}"]]
        assert 0 < len(open_to) < 0.6 * len(bounds)

