"""Column expressions shared by the jobs.

Everything here is a plain Spark expression (JVM side, inside whole-stage
code generation where Spark allows it), except :func:`nfkc`, which needs
Unicode normalisation that Spark SQL lacks and runs as an Arrow UDF.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Kana (U+3040-U+30FF) and CJK ideographs (U+3400-U+9FFF): runs of these are
# cut into overlapping character pairs, because Japanese has no spaces.
CJK_RUN = r"[\x{3040}-\x{30FF}\x{3400}-\x{9FFF}]+"
# Anything else: maximal runs of letters and digits.
WORD_RUN = r"[\p{L}\p{N}]+"
# Unicode White_Space characters, U+3000 included (Java's \s covers ASCII only).
WHITE_SPACE = r"[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
# Horizontal white space collapsed by block cleaning: space, tab, NBSP, ideographic space.
BLOCK_SPACE = r"[ \t\x{00A0}\x{3000}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def doc_id(path: Column | str) -> Column:
    """First 15 hex digits of md5(UTF-8 path) as a bigint: stable across volume moves."""
    return F.conv(F.substring(F.md5(_col(path)), 1, 15), 16, 10).cast("bigint")


def file_name(path: Column | str) -> Column:
    """Last ``/``-separated segment of a path."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def is_word_name(path: Column | str) -> Column:
    """A .docx name (any case) that is not a lock file or a hidden name."""
    name = file_name(path)
    return (
        F.lower(name).endswith(F.lit(".docx"))
        & ~name.startswith("~$")
        & ~name.startswith(".")
        & ~name.startswith("_")
    )


def clean_block(text: Column | str) -> Column:
    """Collapse runs of space/tab/NBSP/U+3000 to one space and trim spaces; newlines stay."""
    return F.trim(F.regexp_replace(_col(text), BLOCK_SPACE, " "))


def tokens(text: Column | str) -> Column:
    """Lower-cased tokens: character pairs of kana/kanji runs, then letter/digit runs.

    A kana/kanji run of one character is itself a token.  Null text gives an
    empty array.  Repeats are kept (callers that need sets apply
    ``array_distinct``).
    """
    low = F.lower(F.coalesce(_col(text), F.lit("")))
    runs = F.regexp_extract_all(low, F.lit(CJK_RUN), 0)
    pairs = F.flatten(
        F.transform(
            runs,
            lambda r: F.when(F.char_length(r) == 1, F.array(r)).otherwise(
                F.transform(F.sequence(F.lit(1), F.char_length(r) - 1), lambda i: F.substring(r, i, 2))
            ),
        )
    )
    words = F.regexp_extract_all(F.regexp_replace(low, CJK_RUN, " "), F.lit(WORD_RUN), 0)
    return F.concat(words, pairs)


def token_hash(token: Column) -> Column:
    """First 8 hex digits of md5(UTF-8 token) as a non-negative bigint."""
    return F.conv(F.substring(F.md5(token), 1, 8), 16, 10).cast("bigint")


def token_codes(text: Column | str, dim: int = 256) -> Column:
    """Signed bucket of each distinct token as ``bucket * 2 + sign_bit``.

    ``bucket = h % dim`` and ``sign_bit = (h div dim) % 2`` for the token's
    hash ``h``; a compact int16 form of what a hashed embedding needs.
    """
    def code(t):
        h = token_hash(t)
        return (F.pmod(h, F.lit(dim)) * 2 + F.pmod(F.floor(h / dim), F.lit(2))).cast("short")

    return F.transform(F.array_distinct(tokens(text)), code)


def normalize_spaces_lower(text: Column | str) -> Column:
    """White-space runs (U+3000 included) to one space, trimmed, lower-cased."""
    collapsed = F.regexp_replace(_col(text), WHITE_SPACE, " ")
    return F.lower(F.trim(collapsed))


@F.arrow_udf(T.StringType())
def nfkc(values: pa.Array) -> pa.Array:
    """Unicode NFKC normalisation (Spark SQL has no built-in for it)."""
    out = [None if v is None else unicodedata.normalize("NFKC", v) for v in values.to_pylist()]
    return pa.array(out, type=pa.string())


def normalize_question(text: Column | str) -> Column:
    """NFKC, white-space runs to one space, trimmed, lower-cased; null stays null."""
    return normalize_spaces_lower(nfkc(_col(text)))


def is_blank(text: Column | str) -> Column:
    """Null, or only white space (U+3000 included)."""
    c = _col(text)
    return c.isNull() | (F.regexp_replace(c, WHITE_SPACE, "") == "")


_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def monday_of(ts: Column | str) -> Column:
    """The Monday on or before the UTC date of a timestamp."""
    d = utc_date(ts)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))
