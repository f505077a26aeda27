"""Input tables, the table namespace and checked writes of named tables.

``ensure_namespace`` is the Spark form of "create the schema if missing and
make it current": ``SET CATALOG`` (an unknown catalog raises; catalogs are
configured with ``spark.sql.catalog.<name>``), ``CREATE SCHEMA IF NOT EXISTS``
bound with ``IDENTIFIER``, then ``USE``.  :func:`in_namespace` restores the
previous namespace afterwards.

``write_keyed_table`` persists a keyed table: the rows are first written once
to the shared checkpoint folder (so the Python stages upstream never run
twice and the write survives executor loss), the keys are validated there
with one aggregate, and only then is the named table replaced.  A null or
repeated key raises before the target is touched.
"""

from __future__ import annotations

import contextlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """An input table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def ensure_namespace(
    spark: SparkSession, schema: str, catalog: str = "spark_catalog", location: str | None = None
) -> str:
    """Create ``catalog.schema`` if missing and make it the current namespace."""
    spark.catalog.setCurrentCatalog(catalog)
    if location:
        spark.sql(
            "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name) LOCATION :loc",
            args={"name": schema, "loc": location},
        )
    else:
        spark.sql("CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name)", args={"name": schema})
    spark.catalog.setCurrentDatabase(schema)
    return f"{catalog}.{schema}"


@contextlib.contextmanager
def in_namespace(spark: SparkSession, schema: str, catalog: str = "spark_catalog", location: str | None = None):
    """Run a block with ``catalog.schema`` current, then restore the previous namespace."""
    prev_catalog = spark.catalog.currentCatalog()
    prev_db = spark.catalog.currentDatabase()
    try:
        yield ensure_namespace(spark, schema, catalog, location)
    finally:
        spark.catalog.setCurrentCatalog(prev_catalog)
        spark.catalog.setCurrentDatabase(prev_db)


class KeyError_(ValueError):
    """Rows with a null or repeated key were offered to a keyed table."""


def check_keys(df: DataFrame, key: Sequence[str]) -> None:
    """Raise when any key column is null or a key repeats (one aggregate over key columns)."""
    key = list(key)
    nulls = F.sum(F.when(F.greatest(*[F.col(c).isNull() for c in key]) if len(key) > 1 else F.col(key[0]).isNull(), 1).otherwise(0))
    stats = df.select(*key).agg(
        nulls.alias("nulls"), F.count(F.lit(1)).alias("rows"), F.count_distinct(F.struct(*key)).alias("keys")
    ).first()
    if stats["nulls"]:
        raise KeyError_(f"{stats['nulls']} rows with a null key {key}")
    if stats["rows"] != stats["keys"]:
        raise KeyError_(f"{stats['rows'] - stats['keys']} repeated keys {key}")


def write_keyed_table(
    df: DataFrame,
    name: str,
    key: Sequence[str],
    partition_by: Sequence[str] = (),
    staged: bool = True,
) -> DataFrame:
    """Validate keys, then replace table ``name``; returns the table read back by name."""
    spark = df.sparkSession
    if staged:
        from docweave.session import checkpoint_root

        checkpoint_root(spark)
        df = df.checkpoint(eager=True)
    check_keys(df, key)
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return spark.table(name)
