"""Shared pieces of the streaming jobs.

Sources are Parquet folders read with Spark's file stream source (each new
file is new input).  Sinks that must be replaced on replay are written per
micro-batch into a ``batch_id=N`` partition with dynamic partition overwrite,
so re-running batch N after a failure replaces exactly its own output; the
checkpoint commits the batch only after that write, which gives exactly-once
results across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.functions import text as tx


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the Parquet files of ``folder`` (optionally filtered by name glob)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace partition ``batch_id`` of the Parquet folder ``path`` with ``df``."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: T.StructType | None = None, before: int | None = None) -> DataFrame | None:
    """All committed batch partitions of ``path`` (or those below ``before``); None when nothing is written."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(path)
    except Exception as exc:  # the folder does not exist before the first batch
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    if before is not None:
        df = df.filter(F.col("batch_id") < before)
    return df


def file_by_day(df: DataFrame, time: str, path: str, batch_id: int) -> None:
    """File the rows of a micro-batch under ``day`` (UTC day of column ``time``) and ``batch_id``.

    A replayed batch replaces its own partitions.  Rows without a time are
    filed under 1970-01-01.
    """
    rows = df.withColumn("day", day_of(time)).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    (
        rows.hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "batch_id")
        .parquet(path)
    )


def day_of(time: str) -> Column:
    return F.coalesce(tx.utc_date(time), F.lit("1970-01-01").cast("date"))


def filed(spark: SparkSession, path: str, schema: T.StructType, days: DataFrame | None = None, before: int | None = None) -> DataFrame:
    """Rows filed under ``path`` by batches below ``before``, read only from the ``days`` given (one date column)."""
    full = T.StructType(schema.fields + [T.StructField("day", T.DateType()), T.StructField("batch_id", T.LongType())])
    rows = read_batches(spark, path, full, before)
    if rows is None:
        return spark.createDataFrame([], full)
    if days is not None:
        # One value per calendar day, so that the scan lists only these partitions.
        rows = rows.where(F.col("day").isin([r[0] for r in days.distinct().collect()]))
    return rows


def run_available(query_builder) -> None:
    """Start a stream with the ``availableNow`` trigger and wait until it has consumed all input."""
    q = query_builder.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
