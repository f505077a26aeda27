"""Where jobs read their inputs and write their tables.

Input tables are Parquet files ``<root>/<name>.parquet``.  Jobs that write
named tables (the chunk table, index versions, answers) write them into a
namespace of their own, located under the shared checkpoint folder so the
files live where the cluster keeps durable job output.
"""

from __future__ import annotations

import contextlib
import hashlib

from pyspark.sql import DataFrame, SparkSession

from docweave.session import checkpoint_root, ship_package
from docweave.sources.catalog import in_namespace, read_input
from docweave.sources.volume import read_uploads


def uploads(spark: SparkSession, root: str) -> DataFrame:
    ship_package(spark)
    return read_uploads(spark, f"{root.rstrip('/')}/file_uploads.parquet")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    ship_package(spark)
    return read_input(spark, root, name)


def namespace_name(root: str, job: str) -> str:
    tag = hashlib.md5(root.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return f"docweave_{job}_{tag}"


@contextlib.contextmanager
def job_namespace(spark: SparkSession, root: str, job: str, schema: str | None = None):
    """Make the job's namespace current for the block (created under the checkpoint folder)."""
    name = schema or namespace_name(root, job)
    location = f"{checkpoint_root(spark).rstrip('/')}/warehouse/{name}"
    with in_namespace(spark, name, location=location) as ns:
        yield ns
