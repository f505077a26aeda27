"""Connected components of links between documents, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.llm.common import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link neighbours to the smallest node around: the larger ones of every node, or the smaller ones and itself."""
    if large:
        around = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(links.select("b", "a"))
    else:
        around = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    # Stored, so that Spark can broadcast it or split the links of a node that has very many.
    least = stored(around.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "components-least")
    found = around.join(least, "u")
    moved = found.where("v > u").select("v", "m") if large else found.select("v", "m").union(least.select("u", "m"))
    return stored(moved.toDF("a", "b").where("a <> b").distinct(), "components-links")


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``links`` (``a``, ``b``): columns ``node`` and ``component``.

    Alternates the two star operations until nothing changes; then every node
    is linked to its component's smallest and to nothing else.  Nodes without
    links are not returned; links may repeat and come in either order.
    """
    links = stored(links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").distinct(), "components-links")
    before = None
    while True:
        links = _star(_star(links, large=True), large=False)
        state = tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before or not state[0]:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
