"""Property checks of chunking and hashing on generated Unicode text."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from docweave.operators.chunk import chunk_text
from docweave.operators.embed import HashedTokenEmbedder
from tests import brute

# Latin letters and digits, kana, kanji, emoji, spaces, tabs, newlines and U+3000.
ALPHABET = st.sampled_from(list("abcXYZ019 \t\n\u3000") + ["あ", "カ", "一", "漢", "\U0001f600", "é"])
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=1200), min_size=1, max_size=12)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=TEXTS, size=st.integers(2, 600), overlap_frac=st.floats(0, 0.9))
def test_chunks_match_model_and_rebuild_text(spark, texts, size, overlap_frac):
    overlap = min(size - 1, int(size * overlap_frac))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {}
    for r in chunk_text(df, size=size, overlap=overlap).collect():
        got.setdefault(r.doc_id, []).append((r.chunk_no, r.start, r.text))
    for i, t in enumerate(texts):
        want = brute.chunks_of(t, size, overlap)
        assert sorted(got.get(i, [])) == want
        if want:
            pieces = [p for _, _, p in want]
            assert pieces[0] + "".join(p[overlap:] for p in pieces[1:]) == t


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=TEXTS)
def test_hashed_vectors_match_model_and_ignore_case(spark, texts):
    rows = [(i, t) for i, t in enumerate(texts)] + [(1000 + i, t.upper()) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id long, text string")
    got = {r.id: np.asarray(r.embedding) for r in HashedTokenEmbedder().embed(df).collect()}
    for i, t in enumerate(texts):
        assert np.array_equal(got[i], brute.hashed_vector(t))
        if t.upper().lower() == t.lower():
            assert np.array_equal(got[i], got[1000 + i])
