"""Near-duplicate texts by banded MinHash (Broder, 1997) with exact verification.

Similarity is the Jaccard similarity of the sets of distinct ``n``-code-point
shingles of two texts (the whole text when shorter).  Steps, all Spark
expressions:

1. identical texts are merged first (one representative per SHA-256), so
   copies never multiply the candidate search; their pairs are added back at
   the end with similarity 1;
2. shingles are hashed (``xxhash64``) and ``bands x rows`` MinHash values are
   computed as minima of universal hashes ``(a*x + b) mod (2^31 - 1)`` in one
   grouped aggregate;
3. texts sharing any band signature become candidates (an equi-join on
   ``(band, signature)``); with 16 bands of 4 rows a pair of similarity 0.9 is
   missed with probability about 4e-8, and one of 0.8 about 2e-4;
4. every candidate's exact Jaccard similarity is computed from the two
   shingle sets and filtered by the threshold, so reported values are exact.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.session import written

PRIME = 2_147_483_647


def shingle_hashes(text: Column, n: int = 5) -> Column:
    """Sorted distinct ``xxhash64`` of the ``n``-code-point shingles (whole text when shorter).

    One regex pass: at every code point a lookahead captures the next ``n``
    code points and ``.`` then consumes exactly one code point, so the scan
    is linear and never splits a surrogate pair.
    """
    windows = F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))."), 1)
    shingles = F.when(F.char_length(text) < n, F.array(text)).otherwise(windows)
    return F.array_sort(F.array_distinct(F.transform(shingles, lambda s: F.xxhash64(s))))


def minhash_candidates(items: DataFrame, key: str, sets: str, bands: int = 16, rows: int = 4, seed: int = 17) -> DataFrame:
    """Candidate pairs ``key_a < key_b`` that share at least one band signature.

    ``bands * rows`` stays below Spark's code-generation field limit (100), so
    the signature aggregate runs inside whole-stage code generation.
    """
    rng = random.Random(seed)
    coeffs = [(rng.randrange(1, PRIME), rng.randrange(0, PRIME)) for _ in range(bands * rows)]
    exploded = items.select(key, F.explode(sets).alias("_x")).select(key, F.pmod(F.col("_x"), F.lit(PRIME)).alias("_x"))
    mins = exploded.groupBy(key).agg(
        *[F.min(F.pmod(F.col("_x") * F.lit(a) + F.lit(b), F.lit(PRIME))).alias(f"_m{i}") for i, (a, b) in enumerate(coeffs)]
    )
    band_sigs = F.array(
        *[
            F.struct(F.lit(j).alias("band"), F.xxhash64(*[F.col(f"_m{j * rows + r}") for r in range(rows)]).alias("sig"))
            for j in range(bands)
        ]
    )
    sigs = mins.select(key, F.explode(band_sigs).alias("_b")).select(key, "_b.band", "_b.sig")
    a = sigs.withColumnRenamed(key, "key_a")
    b = sigs.withColumnRenamed(key, "key_b")
    pairs = a.join(b, ["band", "sig"]).filter(F.col("key_a") < F.col("key_b"))
    return pairs.select("key_a", "key_b").distinct()


def jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    n: int = 5,
    key: str = "doc_id",
    text: str = "text",
    carry: tuple[str, ...] = ("path",),
) -> DataFrame:
    """Pairs ``key_a < key_b`` of texts with shingle Jaccard >= ``threshold``.

    Columns: ``<key>_a, <key>_b, <carry>_a, <carry>_b..., similarity``.
    """
    base = docs.select(key, *carry, text, F.sha2(F.col(text), 256).alias("_th")).filter(F.col(text).isNotNull())
    base = written(base, "texts")
    reps = base.groupBy("_th").agg(F.first(text).alias(text)).select("_th", shingle_hashes(F.col(text), n).alias("_sh"))
    reps = written(reps, "shingles")
    cands = minhash_candidates(reps, "_th", "_sh")
    sa = reps.select(F.col("_th").alias("key_a"), F.col("_sh").alias("_sa"))
    sb = reps.select(F.col("_th").alias("key_b"), F.col("_sh").alias("_sb"))
    scored = cands.join(sa, "key_a").join(sb, "key_b").select(
        "key_a", "key_b", jaccard(F.col("_sa"), F.col("_sb")).alias("similarity")
    ).filter(F.col("similarity") >= threshold)
    text_pairs = scored.unionByName(
        base.select(F.col("_th").alias("key_a"), F.col("_th").alias("key_b"), F.lit(1.0).alias("similarity")).distinct()
    )
    left = base.select(*[F.col(c).alias(f"{c}_a") for c in (key, *carry)], F.col("_th").alias("key_a"))
    right = base.select(*[F.col(c).alias(f"{c}_b") for c in (key, *carry)], F.col("_th").alias("key_b"))
    # pairs of texts come in one orientation; documents are then ordered by key
    both = text_pairs.join(left, "key_a").join(right, "key_b")
    swapped = F.col(f"{key}_a") > F.col(f"{key}_b")
    cols = []
    for c in (key, *carry):
        cols.append(F.when(swapped, F.col(f"{c}_b")).otherwise(F.col(f"{c}_a")).alias(f"{c}_a"))
        cols.append(F.when(swapped, F.col(f"{c}_a")).otherwise(F.col(f"{c}_b")).alias(f"{c}_b"))
    out = both.filter(F.col(f"{key}_a") != F.col(f"{key}_b")).select(*cols, "similarity")
    return out.dropDuplicates([f"{key}_a", f"{key}_b"])
