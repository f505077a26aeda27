"""Mixing document sources to target weights.

Each source gets a target number of words.  It is met with whole passes over
the source first and a weighted random part of it for the rest: documents are
taken in the order of exponential keys divided by their quality weight
(Efraimidis and Spirakis), until their sizes fill the budget.  The order is cut
by one threshold key per source, found from a histogram of the keys and then
within one bin of it, so no source is ever sorted as a whole and documents are
selected where they lie, without moving their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from docweave.llm.common import free_name, read_table, stored, word_count

#: Relative weights, given to the sources in the order of their names and repeated.
WEIGHTS = (1, 2, 3)
#: A source is repeated at most so many times.
MOST_PASSES = 3
SEED = 20_240
#: Bins of the key histogram of each source.
BINS = 4096


def quality_weight(text: Column, words: Column) -> Column:
    """1 for texts whose mean word length is that of prose, 0.5 for others."""
    mean = F.length(text) / F.greatest(words, F.lit(1))
    return F.when(mean.between(3.5, 10), 1.0).otherwise(0.5)


def sampling_key(doc_id: Column, weight: Column, seed: int = SEED) -> Column:
    """Exponential variate of the document, divided by its weight; the same in every run."""
    uniform = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) + 1) / F.lit(float(1 << 53))
    return -F.log(uniform) / weight


def measured(docs: DataFrame, seed: int = SEED) -> Column:
    """Struct of a document's size in words and its sampling key."""
    size = word_count(F.col("text"))
    return F.struct(size.alias("size"), sampling_key(F.col("doc_id"), quality_weight(F.col("text"), size), seed).alias("key"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_PASSES) -> DataFrame:
    """Target words of each source: column ``target`` beside ``source`` and ``source_size``.

    The targets share the sum of all sizes by weight.  A target above ``most``
    times its source stops there and the excess is shared among the others by
    weight, until none is above.  Sorted by the level at which they reach that
    bound, the bounded sources come first, so running sums give the level of
    the others at once.  One row per source is all this reads.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_bound = Window.orderBy("bound_at", F.col("source").asc_nulls_last())
    before = by_bound.rowsBetween(Window.unboundedPreceding, -1)
    everything = by_bound.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    share = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                         ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("bound").over(before), F.lit(0.0))) / (
        F.sum("share").over(everything) - F.coalesce(F.sum("share").over(before), F.lit(0.0)))
    return (
        sizes.withColumn("share", share).withColumn("bound", F.col("source_size") * float(most))
        .withColumn("bound_at", F.col("bound") / F.col("share"))
        .withColumn("level", level).withColumn("nth", F.row_number().over(by_bound))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("bound_at"), F.struct("nth", "level"))).over(everything)["level"])
        .select("source", "source_size", F.coalesce(F.least("bound", F.col("level") * F.col("share")), "bound").alias("target")))


def mixing_plan(rows: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_PASSES) -> DataFrame:
    """What the mix takes of each source, from one row per document with ``source``, ``size`` and ``key``.

    Returns one row per source: ``source``, ``source_size``, ``target``,
    ``passes`` (whole passes over it) and ``last_key``: documents whose key is
    not above it are taken once more.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = stored(
        source_targets(sizes, weights, most)
        .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long"))
        .withColumn("budget", F.greatest(F.lit(0.0), F.col("target") - F.col("passes") * F.col("source_size"))).coalesce(1),
        "mix-targets")
    bin_of = F.floor((1 - F.exp(-F.col("key"))) * BINS)
    up_to = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = (
        rows.groupBy("source", bin_of.alias("bin")).agg(F.sum("size").alias("words"), F.max("key").alias("top"))
        .withColumn("before", F.coalesce(F.sum("words").over(up_to), F.lit(0))).withColumn("below", F.max("top").over(up_to)))
    cut = stored(
        bins.join(plan.select("source", "budget"), bins["source"].eqNullSafe(plan["source"])).drop(plan["source"])
        .where("before <= budget and budget < before + words").coalesce(1), "mix-cuts")
    inside = rows.withColumn("bin", bin_of).join(
        cut.select(F.col("source").alias("cut_source"), F.col("bin").alias("cut_bin"), "before", "budget"),
        F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("bin") == F.col("cut_bin")))
    running = Window.partitionBy("source").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, 0)
    last = (
        inside.withColumn("middle", F.col("before") + F.sum("size").over(running) - F.col("size") / 2)
        .where("middle <= budget").groupBy("source").agg(F.max("key").alias("reached")))
    keys = cut.select(F.col("source").alias("s"), "below").join(last, F.col("s").eqNullSafe(F.col("source")), "left").select(
        "s", F.coalesce("reached", "below", F.lit(-1.0)).alias("last_key"))
    return stored(
        plan.join(keys, plan["source"].eqNullSafe(keys["s"]), "left")
        .select("source", "source_size", "target", "passes", F.coalesce("last_key", F.lit(-1.0)).alias("last_key")).coalesce(1),
        "mix-plan")


def _times(key: Column) -> Column:
    return F.col("passes") + (key <= F.col("last_key")).cast("long")


def _measure_rows(docs: DataFrame) -> DataFrame:
    return stored(docs.select("doc_id", "source", measured(docs).alias("m")).select("doc_id", "source", "m.*"), "mix-sizes")


def mix_report(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_PASSES) -> DataFrame:
    """How many words the mix takes of each document.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` (of the source)
    and ``taken`` (size times the number of times it is taken) for every row.
    Null texts have size 0 and a null source is a source of its own, last in
    order.  Repeated rows share their key, so they are taken together.
    """
    rows = _measure_rows(docs)
    plan = mixing_plan(rows, weights, most)
    return rows.join(plan.withColumnRenamed("source", "s"), rows["source"].eqNullSafe(F.col("s"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _times(F.col("key"))).alias("taken"))


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_PASSES) -> DataFrame:
    """The mixed documents themselves: each row of ``docs`` as many times as the mix takes it.

    Columns are those of ``docs``, whatever their names.
    """
    plan = mixing_plan(_measure_rows(docs), weights, most)
    own = free_name(docs, "mix_m")
    chosen = plan.select(F.struct(*plan.columns).alias(own + "_plan"))
    joined = docs.withColumn(own, measured(docs)).join(chosen, docs["source"].eqNullSafe(F.col(f"{own}_plan.source")))
    times = F.col(f"{own}_plan.passes") + (F.col(f"{own}.key") <= F.col(f"{own}_plan.last_key")).cast("long")
    again = joined.withColumn(own, times).where(F.col(own) > 0)
    return again.withColumn(own, F.explode(F.sequence(F.lit(1), F.col(own)))).select(*[docs[c] for c in docs.columns])


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words taken of every document when all sources are mixed to the standing weights."""
    return mix_report(read_table(spark, root, "documents"))
