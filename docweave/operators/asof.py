"""As-of lookup of the upload log: which upload held a path at a given time.

For probes ``(path, t)`` the current upload is the latest upload of the path
with ``event_time <= t`` (ties to the larger ``upload_id``).  Spark has no
as-of join, so it is composed from windows without emitting candidate pairs:

1. uploads and probes are bucketed by ``(path, day)``; a window inside each
   bucket carries the last upload forward to every probe (uploads sort
   before probes at equal times);
2. the state a bucket inherits from earlier days comes from a second window
   over one summary row per ``(path, day)`` - at most one per day of the
   period per path, however many uploads or probes the path has.

A path that is rewritten or looked up very often is therefore split across
its days instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docweave.functions import text as tx
from docweave.session import written

STATE = "struct<event_time:timestamp,upload_id:bigint,op:string>"


def upload_at(probes: DataFrame, uploads: DataFrame, time_col: str) -> DataFrame:
    """Add ``at_upload_id`` and ``at_op`` (null when the path had no upload yet) to each probe row.

    ``probes`` needs ``path`` and ``time_col``; all its columns are kept.
    """
    probes = written(probes, "probes")
    cols = probes.columns
    probe_type = probes.select(F.struct(*cols).alias("_p")).schema["_p"].dataType
    up = uploads.select(
        "path",
        F.col("event_time").alias("_t"),
        F.lit(0).alias("_kind"),
        F.struct("event_time", "upload_id", "op").alias("_state"),
        F.lit(None).cast(probe_type).alias("_p"),
    )
    pr = probes.select(
        "path",
        F.col(time_col).alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast(STATE).alias("_state"),
        F.struct(*cols).alias("_p"),
    )
    rows = up.unionByName(pr).withColumn("_day", tx.utc_date("_t"))

    in_day = Window.partitionBy("path", "_day").orderBy("_t", "_kind", "_state.upload_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    scanned = rows.withColumn("_last", F.last("_state", ignorenulls=True).over(in_day)).filter(F.col("_kind") == 1)

    day_last = up.groupBy("path", tx.utc_date("_t").alias("_day")).agg(F.max("_state").alias("_day_last"))
    probe_days = pr.select("path", tx.utc_date("_t").alias("_day")).distinct()
    days = probe_days.join(day_last, ["path", "_day"], "full_outer")
    before = Window.partitionBy("path").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carry = days.withColumn("_carry", F.last("_day_last", ignorenulls=True).over(before)).select("path", "_day", "_carry")

    found = scanned.join(carry, ["path", "_day"], "left").withColumn("_at", F.coalesce("_last", "_carry"))
    return found.select(
        *[F.col(f"_p.{c}").alias(c) for c in cols],
        F.col("_at.upload_id").alias("at_upload_id"),
        F.col("_at.op").alias("at_op"),
    )
