"""The Word volume as an upload log.

The volume is described by an append-only log of storage events
(``file_uploads``: ``upload_id, path, op, event_time, length, content``).
A path's *current* upload is the one with the latest ``event_time`` (ties to
the larger ``upload_id``); the path exists when that upload is a ``put``.
Arrival order never matters, so late rows (restored old copies) take their
place by event time.

Scale notes: the log is the largest input in bytes because of ``content``.
Every step that only needs metadata reads the narrow columns (Parquet column
pruning keeps ``content`` unread) and aggregates with partial, map-side
combining, so a path rewritten millions of times costs one partial row per
task.  Content is attached last, with a semi-join on ``upload_id`` that is
broadcast only when the key set is within a checked bound.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.session import written
from docweave.functions import text as tx
from docweave.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small

UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

META_COLUMNS = ["upload_id", "path", "op", "event_time", "length"]


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """The upload log at ``path`` (Parquet) with its fixed schema."""
    return spark.read.schema(UPLOAD_SCHEMA).parquet(path)


def _as_of(uploads: DataFrame, as_of) -> DataFrame:
    if as_of is None:
        return uploads
    if isinstance(as_of, str):
        # ISO 8601 with an offset ("...Z") is exact; a bare time reads in the session zone
        as_of = F.lit(as_of).cast("timestamp")
    elif isinstance(as_of, (dt.datetime, dt.date)):
        as_of = F.lit(as_of).cast("timestamp")
    return uploads.filter(F.col("event_time") <= as_of)


def volume_snapshot(uploads: DataFrame, as_of=None) -> DataFrame:
    """Paths present at ``as_of`` (default: no limit) and the upload holding each.

    Columns: ``path, upload_id, modified, length, versions`` where ``versions``
    counts the puts of the path up to ``as_of``.  One grouped aggregate with
    map-side partial aggregation; ``content`` is never read.
    """
    meta = _as_of(uploads.select(*META_COLUMNS), as_of)
    latest = meta.groupBy("path").agg(
        F.max(F.struct("event_time", "upload_id", "op", "length")).alias("cur"),
        F.count(F.when(F.col("op") == "put", True)).alias("versions"),
    )
    return latest.filter(F.col("cur.op") == "put").select(
        "path",
        F.col("cur.upload_id").alias("upload_id"),
        F.col("cur.event_time").alias("modified"),
        F.col("cur.length").alias("length"),
        "versions",
    )


def is_word_file() -> F.Column:
    """Whether ``path`` and ``length`` are those of a Word file."""
    return tx.is_word_name("path") & (F.col("length") > 0)


def current_until(uploads: DataFrame) -> DataFrame:
    """Each upload with ``until``, the event time of the path's next upload; null for the last.

    The upload holds its path from its own event time until just before that.
    Uploads are ordered within each day of a path, and days by one summary row
    each, so a path that is rewritten very often is spread over its days.
    """
    meta = uploads.select(*META_COLUMNS).withColumn("_day", tx.utc_date("event_time"))
    days = meta.groupBy("path", "_day").agg(F.min("event_time").alias("_first"))
    later = days.select("path", "_day", F.lead("_first").over(Window.partitionBy("path").orderBy("_day")).alias("_next"))
    following = F.lead("event_time").over(Window.partitionBy("path", "_day").orderBy("event_time", "upload_id"))
    return meta.withColumn("until", following).join(later, ["path", "_day"]).withColumn("until", F.coalesce("until", "_next")).drop("_day", "_next")


def with_previous(uploads: DataFrame) -> DataFrame:
    """Each upload with ``previous_upload_id``, the one before it on its path by event time; null for the first.

    Ordered by day and then between days, as in :func:`current_until`.
    """
    order = ["event_time", "upload_id"]
    rows = uploads.withColumn("_day", tx.utc_date("event_time"))
    days = rows.groupBy("path", "_day").agg(F.max(F.struct(*order)).alias("_last"))
    earlier = days.select("path", "_day", F.lag("_last.upload_id").over(Window.partitionBy("path").orderBy("_day")).alias("_before"))
    same_day = F.lag("upload_id").over(Window.partitionBy("path", "_day").orderBy(*order))
    found = rows.withColumn("previous_upload_id", same_day).join(earlier, ["path", "_day"])
    return found.withColumn("previous_upload_id", F.coalesce("previous_upload_id", "_before")).drop("_day", "_before")


def word_scan(uploads: DataFrame, as_of=None) -> DataFrame:
    """Current Word files: ``path, doc_id, upload_id, modified, length``.

    A Word file's last path segment ends in ``.docx`` (any case), does not
    start with ``~$``, ``.`` or ``_``, and its length is positive.
    """
    snap = volume_snapshot(uploads, as_of)
    return snap.filter(is_word_file()).select(
        "path", tx.doc_id("path").alias("doc_id"), "upload_id", "modified", "length"
    )


# Key sets (one bigint per file) broadcast for semi-joins with the file bytes.
KEY_BROADCAST_MAX_ROWS = 20_000_000


def attach_content(
    files: DataFrame, uploads: DataFrame, max_broadcast_rows: int = KEY_BROADCAST_MAX_ROWS
) -> DataFrame:
    """``doc_id, upload_id, path, content`` of the given files (matched by ``upload_id``).

    Only the key set is broadcast (8 bytes per file, size checked), so the
    content scan is filtered map-side and file bytes are never shuffled;
    beyond the bound Spark plans a shuffle join on ``upload_id``.
    """
    ids, _ = broadcast_if_small(files.select("upload_id"), max_broadcast_rows)
    content = uploads.select("upload_id", "path", "content").join(ids, "upload_id", "left_semi")
    return content.select(tx.doc_id("path").alias("doc_id"), "upload_id", "path", "content")


def file_version_history(uploads: DataFrame, arrival_buckets: int = 4096) -> DataFrame:
    """Each upload with its version number, lateness, currency and size change.

    A path may hold a large share of all uploads (a notice rewritten all
    period), so no window runs over all uploads of a path:

    * event-time quantities (``version_no``, the previous put's length,
      ``is_current``) are computed inside ``(path, day)`` and completed with
      carry-ins from a window over one summary row per ``(path, day)``;
    * ``is_late`` (a later event time among earlier arrivals) is a running
      maximum in ``upload_id`` order, computed inside ``(path, arrival
      bucket)`` with a carry-in over bucket summaries.
    """
    meta = uploads.select(*META_COLUMNS).withColumn("_day", tx.utc_date("event_time"))
    is_put = F.col("op") == "put"
    bounds = meta.agg(F.min("upload_id").alias("lo"), F.max("upload_id").alias("hi")).first()
    lo = int(bounds["lo"] or 0)
    width = max(1, (int(bounds["hi"] or 0) - lo) // arrival_buckets + 1)
    meta = meta.withColumn("_ab", F.floor((F.col("upload_id") - F.lit(lo)) / F.lit(width)))

    day_sum = meta.groupBy("path", "_day").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.when(is_put, F.struct("event_time", "upload_id", "length"))).alias("_last_put"),
    )
    by_day = Window.partitionBy("path").orderBy("_day")
    earlier_days = by_day.rowsBetween(Window.unboundedPreceding, -1)
    day_carry = day_sum.select(
        "path",
        "_day",
        F.coalesce(F.sum("_n").over(earlier_days), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy("path")).alias("_total"),
        F.last("_last_put", ignorenulls=True).over(earlier_days).alias("_prev_put"),
    )
    arr_sum = meta.groupBy("path", "_ab").agg(F.max("event_time").alias("_max_t"))
    arr_carry = arr_sum.select(
        "path",
        "_ab",
        F.max("_max_t").over(Window.partitionBy("path").orderBy("_ab").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_t"),
    )

    in_day = Window.partitionBy("path", "_day").orderBy("event_time", "upload_id")
    in_arrival = Window.partitionBy("path", "_ab").orderBy("upload_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = (
        meta.withColumn("_rn", F.row_number().over(in_day))
        .withColumn(
            "_prev_put_day",
            F.last(F.when(is_put, F.struct("length")), ignorenulls=True).over(
                in_day.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn("_prior_t", F.max("event_time").over(in_arrival))
    )
    joined = rows.join(day_carry, ["path", "_day"]).join(arr_carry, ["path", "_ab"])
    version_no = (F.col("_before") + F.col("_rn")).cast("int")
    in_day_prev = F.col("_prev_put_day").isNotNull()
    prev_len = F.when(in_day_prev, F.col("_prev_put_day.length")).otherwise(F.col("_prev_put.length"))
    has_prev = in_day_prev | F.col("_prev_put").isNotNull()
    latest_before = F.greatest(F.col("_prior_t"), F.col("_carry_t"))
    return joined.select(
        "upload_id",
        "path",
        "op",
        "event_time",
        version_no.alias("version_no"),
        F.coalesce(latest_before > F.col("event_time"), F.lit(False)).alias("is_late"),
        ((version_no == F.col("_total")) & is_put).alias("is_current"),
        F.when(is_put & has_prev, F.col("length") - prev_len).alias("size_change"),
    )


def content_sha256(uploads: DataFrame) -> DataFrame:
    """``upload_id, sha256`` of every put that has bytes, computed map-side next to the scan."""
    return uploads.filter((F.col("op") == "put") & F.col("content").isNotNull()).select(
        "upload_id", F.sha2(F.col("content"), 256).alias("sha256")
    )


def duplicate_files(uploads: DataFrame, max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Groups of two or more present files (any type, length > 0) with equal bytes.

    Bytes are reduced to a SHA-256 digest in the scan, so only digests are
    shuffled; grouping on the digest uses partial aggregation for the count
    and the path lists are only built for digests seen twice.
    """
    snap = volume_snapshot(uploads).filter(F.col("length") > 0).select("path", "upload_id", "length")
    snap = written(snap, "present-files")
    small, _ = broadcast_if_small(snap.select("upload_id"), max_broadcast_rows)
    digests = content_sha256(uploads).join(small, "upload_id", "left_semi")
    files = snap.join(digests, "upload_id")
    grouped = files.groupBy("sha256").agg(
        F.count(F.lit(1)).alias("n_paths"),
        F.array_sort(F.collect_list("path")).alias("paths"),
        F.max("length").alias("length"),
    )
    return grouped.filter(F.col("n_paths") >= 2).select(
        F.col("sha256").alias("content_sha256"), "n_paths", "paths", "length"
    )


def snapshot_diff(uploads: DataFrame, t1, t2, max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Paths added, removed, changed or unchanged between snapshots at ``t1`` and ``t2``.

    Bytes are compared by SHA-256 digests computed in the scan; identical
    upload ids need no digest at all.
    """
    old = volume_snapshot(uploads, t1).select("path", F.col("upload_id").alias("old_upload_id"))
    new = volume_snapshot(uploads, t2).select("path", F.col("upload_id").alias("new_upload_id"))
    both = written(old.join(new, "path", "full_outer"), "snapshots")
    need = (
        both.filter(
            F.col("old_upload_id").isNotNull()
            & F.col("new_upload_id").isNotNull()
            & (F.col("old_upload_id") != F.col("new_upload_id"))
        )
        .select(F.explode(F.array("old_upload_id", "new_upload_id")).alias("upload_id"))
        .distinct()
    )
    small, _ = broadcast_if_small(need, max_broadcast_rows)
    digests = content_sha256(uploads).join(small, "upload_id", "left_semi")
    o = digests.select(F.col("upload_id").alias("old_upload_id"), F.col("sha256").alias("old_sha"))
    n = digests.select(F.col("upload_id").alias("new_upload_id"), F.col("sha256").alias("new_sha"))
    joined = both.join(o, "old_upload_id", "left").join(n, "new_upload_id", "left")
    change = (
        F.when(F.col("old_upload_id").isNull(), "added")
        .when(F.col("new_upload_id").isNull(), "removed")
        .when(F.col("old_upload_id") == F.col("new_upload_id"), "unchanged")
        .when(F.col("old_sha").eqNullSafe(F.col("new_sha")), "unchanged")
        .otherwise("changed")
    )
    return joined.select("path", change.alias("change"), "old_upload_id", "new_upload_id")
