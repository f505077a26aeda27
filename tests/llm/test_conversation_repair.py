"""Conversation repair against a search of all edits.  Turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from docweave.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
WHITE = " \t\n\x0b\x0c\r"


def plain_report(rows):
    """Faults of one conversation's sorted ``(turn, role, text)``, and its cheapest edits by Dijkstra over whole paths."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    seen, faults = set(), []
    for _, role, text in rows:
        words = text.strip(WHITE)
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    numbers = {t for t, *_ in rows if t is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, roles, kept = heapq.heappop(heap)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            lines = "\n".join(f"{r}:{x}" for r, x in kept)
            gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
            return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256(lines.encode()).hexdigest())
        # Only the last role and whether there is any matter for what may follow.
        if (i, roles[-1:]) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((i, roles[-1:]))
        for r in ("user", "assistant"):
            heapq.heappush(heap, (cost + 5, audit + "I", i, roles + r[0], (*kept, (r, ""))))
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, roles, kept))
            if faults[i] in ("", "truncated"):
                extra = 5 if faults[i] else 0
                heapq.heappush(heap, (cost + extra, audit + "K", i + 1, roles + (role[:1] or "?"), (*kept, (role, text))))
                for r in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 1 + extra, audit + "R", i + 1, roles + r[0], (*kept, (r, text))))


def some_turns(r, n):
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None, ""]
    texts = ["Yes.", "No!", "cut off", "", " \n", None, "What? ", "日本。"]
    return [(r.choice([None, *range(n)]), r.choice(roles), r.choice(texts) if r.random() < 0.5 else f"text {r.random()}.") for _ in range(n)]


def rows_of(report):
    return {r[0]: tuple(r)[1:] for r in report.collect()}


@pytest.mark.parametrize("segment", [64, 3])
def test_edits_equal_those_of_an_exhaustive_search(spark, monkeypatch, segment):
    r = random.Random(segment)
    convs = {i: some_turns(r, r.randint(1, 12)) for i in range(150)}
    convs[150] = [(i // 2, "user", "again.") for i in range(40)]
    convs[151] = [(None, None, None)]
    convs[152] = [(5, "user", "A long question " * 30_000 + "?"), (9, "assistant", "Yes.")]
    monkeypatch.setattr(repair, "SEGMENT", segment)
    turns = spark.createDataFrame([(c, *t, "own") for c, rows in convs.items() for t in rows], SCHEMA).repartition(6)
    assert rows_of(repair.repair_report(turns)) == {c: plain_report(rows) for c, rows in convs.items()}


def test_repaired_turns_alternate_and_a_long_conversation_is_cut(spark):
    r = random.Random(1)
    turns = [(1, i, r.choice(["user", "assistant"]), f"text {i}.", None) for i in range(700)] + [(2, 0, "system", "Be kind.", None), (2, 1, "user", "Hello!", None), (2, 2, "assistant", "Good day.", None)]
    got = repair.repaired_turns(spark.createDataFrame(turns, SCHEMA)).orderBy("conv_id", "turn").collect()
    roles = [t.role for t in got if t.conv_id == 1]
    assert roles == ["user", "assistant"] * (len(roles) // 2) and [t.turn for t in got if t.conv_id == 1] == list(range(len(roles)))
    assert [tuple(t) for t in got if t.conv_id == 2] == [(2, 0, "system", "Be kind."), (2, 1, "user", "Hello!"), (2, 2, "assistant", "Good day.")]
    report = rows_of(repair.repair_report(spark.createDataFrame(turns, SCHEMA)))
    assert report[1] == plain_report([t[1:4] for t in turns if t[0] == 1])


def test_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair.repair_report(empty).count() == 0 and repair.repaired_turns(empty).count() == 0
