"""Fixed-size overlapping chunks of document text.

Lengths are Unicode code points (Spark's string functions count code points).
With ``step = size - overlap``, text of length ``L > 0`` gives
``1 + max(0, ceil((L - size) / step))`` chunks; chunk ``i`` starts at
``i * step`` and holds at most ``size`` code points.  Dropping the first
``overlap`` code points of every chunk but the first and concatenating gives
the text back.

The text is cut once, in one linear regex pass, into pieces of
``g = gcd(size, step)`` code points; chunk ``i`` joins ``size / g`` pieces
starting at piece ``i * step / g``.  (``substring`` at a code-point offset
rescans the UTF-8 bytes from the start, which would make long documents
quadratic.)  The chunk array is exploded with the text projected away, so a
long document is never copied into every chunk row; the whole stage is a
narrow map with no shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SIZE = 500
DEFAULT_OVERLAP = 100


def chunk_count(length, size: int, overlap: int):
    step = size - overlap
    return F.when(length <= 0, F.lit(0)).otherwise(
        1 + F.greatest(F.lit(0), F.floor((length - size + step - 1) / step).cast("int"))
    )


def chunk_text(
    docs: DataFrame,
    size: int = DEFAULT_SIZE,
    overlap: int = DEFAULT_OVERLAP,
    key: str = "doc_id",
    text: str = "text",
    carry: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """``key, chunk_no, start, text, content_hash`` plus ``carry`` columns.

    Null or empty text gives no chunk.  ``content_hash`` is the lower-case hex
    SHA-256 of the chunk's UTF-8 bytes.
    """
    if not 0 <= overlap < size:
        raise ValueError("chunking needs 0 <= overlap < size")
    step = size - overlap
    g = math.gcd(size, step)
    t = F.col(text)
    n = chunk_count(F.char_length(t), size, overlap)
    parts = F.regexp_extract_all(t, F.lit(f"(?s).{{1,{g}}}"), 0)
    pieces = F.transform(
        F.sequence(F.lit(0), n - 1), lambda i: F.array_join(F.slice(parts, i * (step // g) + 1, size // g), "")
    )
    exploded = docs.filter(t.isNotNull() & (F.char_length(t) > 0)).select(
        key, *carry, F.posexplode(pieces).alias("chunk_no", "chunk")
    )
    return exploded.select(
        key,
        F.col("chunk_no").cast("int").alias("chunk_no"),
        (F.col("chunk_no") * step).cast("int").alias("start"),
        F.col("chunk").alias("text"),
        F.sha2(F.col("chunk"), 256).alias("content_hash"),
        *carry,
    )
