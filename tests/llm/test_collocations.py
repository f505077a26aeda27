"""Collocations against a plain count of every phrase.  Texts are made up for the tests."""

import random
import re
from collections import Counter

from docweave.llm.collocations import collocations, phrase_counts

SCHEMA = "doc_id long, text string, lang string, phrase string, score string"


def plain_counts(rows, longest):
    found, totals = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                found.update((lang, *words[i : i + size]) for i in range(len(words) - size + 1))
    return found, totals


def plain_collocations(rows, least, longest, top, inside):
    found, totals = plain_counts(rows, longest)
    frequent = {p: f for p, f in found.items() if f >= least and len(p) > 2}
    ranked = {}
    for (lang, *words), a in frequent.items():
        def held(longer):
            return longer[0] == lang and len(longer) > len(words) + 1 and any(
                list(longer[i : i + len(words)]) == words for i in range(1, len(longer) - len(words) + 1))
        if any(held(p) and 100 * f >= inside * a for p, f in frequent.items()):
            continue
        cuts = [(1000 * a * totals[lang] // (found[(lang, *words[:k])] * found[(lang, *words[k:])]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        ranked.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), found[(lang, *words[:k])], found[(lang, *words[k:])]))
    return {(lang, rank, p.decode(), -a, l, r, totals[lang], -score) for lang, each in ranked.items()
            for rank, (score, a, p, l, r) in enumerate(sorted(each)[:top], 1)}


def some_rows():
    r = random.Random(3)
    words = ["the", "of", "New", "york", "city", "a\x0bb", "ähre", "日本", "rare"]
    rows = []
    for i in range(400):
        text = "".join(r.choice(words) + r.choice(["", "", " ", "  ", "\t"]) * 1 + r.choice([" ", " ", " ", ", ", ".\n", "\r"]) for _ in range(r.randint(0, 60)))
        rows.append((i % 350, text + " machine learning model" * r.randint(0, 2), r.choice(["x", "y", None]), "own", None))
    return rows + [(1, None, "x", None, None), (2, "", None, None, None), (3, "again " * 3000, "x", None, None), (4, "one two three four five six " * 800, "y", None, None)]


def test_counts_and_scores_equal_a_plain_count(spark):
    rows = some_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for least, top, inside in ((20, 40, 100), (5, 1000, 80)):
        got = {tuple(r) for r in collocations(docs, least, top=top, inside=inside).collect()}
        assert got == plain_collocations(rows, least, 5, top, inside)
    counts, totals = phrase_counts(docs, 30, longest=3)
    found, sums = plain_counts(rows, 3)
    assert {(r.lang, *r.phrase.split(" ")): r.f for r in counts.collect()} == {p: f for p, f in found.items() if f >= 30}
    assert {r.lang: r.n for r in totals.collect()} == sums


def test_without_rows_or_frequent_phrases(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert collocations(docs).count() == 0
    assert collocations(spark.createDataFrame(some_rows()[:3], SCHEMA)).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
