"""Verdicts on URLs from a list of host and path rules.

A rule names a host and the start of a path.  It fits a URL when the URL's
host is that host or one below it and the URL's path starts with the rule's;
the longest fitting rule decides.  Every key under which a URL could be listed
is tested against a blocked Bloom filter first, so that only possible hits are
joined with the list; the join then removes the filter's false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm.common import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: 64-bit blocks for each listed key (16 bits a key), and the most blocks (8 MB);
#: a longer list only lets more false positives through to the join.
BLOCKS_PER_KEY, MOST_BLOCKS = 0.25, 1 << 20

RULES = """
SELECT * FROM VALUES
  ('org', '/', 'allow'),
  ('example.org', '/es/', 'block'),
  ('example.org', '/en/1', 'block'),
  ('com', '/fr/', 'allow'),
  ('com', '/de/', 'block')
AS rules(host, path, verdict)
"""


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(key: str, blocks: int) -> Column:
    return F.expr(f"cast(pmod(xxhash64({key}), {blocks}) as int)")


def _bits(key: str) -> Column:
    """Four bits of a 64-bit word, from a second hash of the key."""
    bit = "shiftleft(1L, cast(shiftright(xxhash64({0}, 1), {1}) & 63 as int))"
    return F.expr(" | ".join(bit.format(key, shift) for shift in (0, 6, 12, 18)))


def bloom_blocks(keys: DataFrame, blocks: int) -> DataFrame:
    """One row with the filter of column ``key`` as an array of ``blocks`` words."""
    words = keys.groupBy(_block("key", blocks).alias("block")).agg(F.bit_or(_bits("key")).alias("word"))
    every = keys.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block"))
    filled = every.join(words, "block", "left").select("block", F.coalesce("word", F.lit(0)).alias("word"))
    return filled.agg(F.transform(F.array_sort(F.collect_list(F.struct("block", "word"))), lambda x: x["word"]).alias("words"))


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """Host, path, deciding rule and verdict of every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  Of rules of equal
    length the one with the longer host wins, then ``block``.  URLs without a
    fitting rule, null ones included, get a null rule and the verdict
    ``otherwise``.  Repeated rows are judged one by one; other columns of
    ``pages`` are not read.  Returns the id column, ``host``, ``path``,
    ``rule`` and ``verdict``.
    """
    keyed = rules.dropna(subset=["host", "path", "verdict"]).select(
        F.concat("host", "path").alias("key"), F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    blocks = int(min(MOST_BLOCKS, max(1, BLOCKS_PER_KEY * keyed.count())))
    words = bloom_blocks(keyed.select("key"), blocks).scalar()
    shapes = keyed.agg(F.collect_set(F.struct(
        F.size(F.split("rule_host", r"\.")).alias("labels"), F.length("rule_path").alias("chars")))).scalar()

    parts = pages.select(F.col(id_column), url_host(F.col(url_column)).alias("host"), url_path(F.col(url_column)).alias("path"))
    listed_as = (
        parts.where("host <> ''").select("host", "path").distinct()
        .select("host", "path", F.explode(shapes).alias("shape"))
        .where("shape.labels <= size(split(host, '[.]')) and shape.chars <= length(path)")
        .select("host", "path", F.expr("concat(substring_index(host, '.', -shape.labels), left(path, shape.chars))").alias("key")))
    possible = listed_as.where(F.get(words, _block("key", blocks)).bitwiseAND(_bits("key")) == _bits("key"))
    best = possible.join(keyed, "key").groupBy("host", "path").agg(F.max(F.struct(
        F.length("key").alias("length"), F.length("rule_host").alias("host_length"),
        (F.col("verdict") == "block").alias("blocks"), "key", "verdict")).alias("best"))
    return parts.join(best, ["host", "path"], "left").select(
        id_column, "host", "path", F.col("best.key").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page judged by the standing rules on hosts and paths."""
    return judge_urls(read_table(spark, root, "pages"), spark.sql(RULES))
