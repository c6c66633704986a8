"""The archive file manifest and its reconciliation with local and remote listings.

A manifest row is keyed by ``s3_key`` and holds a triple (etag, timestamp,
size) plus ``has_local``/``has_remote``. A size increase is read as "newer":
a local file takes over only if its time, size (larger) and etag all changed;
a remote object that changed in time and etag replaces the row when larger and
clears ``has_remote`` when smaller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas

ACTIONS = ["upload", "download", "forget", "none"]


def strip_quotes(etag: Column) -> Column:
    """Remove surrounding double quotes; a multipart suffix such as ``-3`` stays."""
    return F.regexp_replace(etag, r'^"|"$', "")


def remote_entries(listing: DataFrame) -> DataFrame:
    """Remote listing rows without a missing field, etags unquoted: ``key, etag, timestamp, size``."""
    return listing.dropna(subset=["etag", "timestamp", "size"]).select(
        "key", strip_quotes(F.col("etag")).alias("etag"), "timestamp", "size"
    )


def file_inventory(local_files: DataFrame, remote_listing: DataFrame) -> DataFrame:
    """Both listings as ``source, key, etag, timestamp, size``; remote rows with a null dropped."""
    local = local_files.select(F.lit("local").alias("source"), "key", "etag", "timestamp", "size")
    remote = remote_entries(remote_listing).select(F.lit("remote").alias("source"), "key", "etag", "timestamp", "size")
    return local.unionByName(remote)


def folder_inventory(binary_files: DataFrame, root: str) -> DataFrame:
    """Inventory of files read with ``spark.read.format('binaryFile')``: key relative to ``root``,
    etag = MD5 of the content, epoch-second modification time and size."""
    prefix = root.rstrip("/") + "/"
    key = F.regexp_replace(F.col("path"), r"^file:", "")
    return binary_files.select(
        F.when(key.startswith(prefix), F.expr(f"substring(regexp_replace(path, '^file:', ''), {len(prefix) + 1})"))
        .otherwise(key)
        .alias("key"),
        F.md5("content").alias("etag"),
        F.unix_seconds("modificationTime").alias("timestamp"),
        F.col("length").alias("size"),
    )


def manifest_upsert(manifest: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Insert new keys; a new row replaces the stored row with its key entirely."""
    kept = manifest.join(new_rows.select("s3_key"), "s3_key", "left_anti")
    return kept.select(*schemas.MANIFEST_COLUMNS).unionByName(new_rows.select(*schemas.MANIFEST_COLUMNS))


def remote_as_manifest(remote_listing: DataFrame) -> DataFrame:
    """Remote listing rows as manifest rows: remote only."""
    return remote_entries(remote_listing).select(
        F.col("key").alias("s3_key"),
        "etag",
        F.col("timestamp").alias("s3_timestamp"),
        F.col("size").alias("s3_size"),
        F.lit(False).alias("has_local"),
        F.lit(True).alias("has_remote"),
    )


def _outer(manifest: DataFrame, seen: DataFrame) -> DataFrame:
    m = manifest.select(*[F.col(c).alias(f"m_{c}") for c in schemas.MANIFEST_COLUMNS])
    s = seen.select(*[F.col(c).alias(f"s_{c}") for c in ("key", "etag", "timestamp", "size")])
    return m.join(s, F.col("m_s3_key") == F.col("s_key"), "full_outer")


def _pick(cond: Column, seen_value: Column, stored: Column) -> Column:
    return F.when(cond, seen_value).otherwise(stored)


def manifest_reconcile_local(manifest: DataFrame, local_files: DataFrame) -> DataFrame:
    """Add unknown local files as local only; a known file that changed in time, grew and
    changed etag takes the new triple as local only; every other row stays."""
    j = _outer(manifest, local_files)
    known, seen = F.col("m_s3_key").isNotNull(), F.col("s_key").isNotNull()
    grown = (
        known
        & seen
        & (F.col("s_timestamp") != F.col("m_s3_timestamp"))
        & (F.col("s_size") > F.col("m_s3_size"))
        & (F.col("s_etag") != F.col("m_etag"))
    )
    take = ~known | grown
    return j.select(
        F.coalesce("m_s3_key", "s_key").alias("s3_key"),
        _pick(take, F.col("s_etag"), F.col("m_etag")).alias("etag"),
        _pick(take, F.col("s_timestamp"), F.col("m_s3_timestamp")).alias("s3_timestamp"),
        _pick(take, F.col("s_size"), F.col("m_s3_size")).alias("s3_size"),
        _pick(take, F.lit(True), F.col("m_has_local")).alias("has_local"),
        _pick(take, F.lit(False), F.col("m_has_remote")).alias("has_remote"),
    )


def manifest_reconcile_remote(manifest: DataFrame, remote_listing: DataFrame) -> DataFrame:
    """Add unknown remote keys as remote only; mark known ones remote, and when time and etag
    both changed, a larger object replaces the row as remote only, a smaller one clears
    ``has_remote``."""
    j = _outer(manifest, remote_entries(remote_listing))
    known, seen = F.col("m_s3_key").isNotNull(), F.col("s_key").isNotNull()
    changed = known & seen & (F.col("s_timestamp") != F.col("m_s3_timestamp")) & (F.col("s_etag") != F.col("m_etag"))
    larger = changed & (F.col("s_size") > F.col("m_s3_size"))
    smaller = changed & (F.col("s_size") < F.col("m_s3_size"))
    take = ~known | larger
    has_remote = F.when(~seen, F.col("m_has_remote")).when(smaller, F.lit(False)).otherwise(F.lit(True))
    return j.select(
        F.coalesce("m_s3_key", "s_key").alias("s3_key"),
        _pick(take, F.col("s_etag"), F.col("m_etag")).alias("etag"),
        _pick(take, F.col("s_timestamp"), F.col("m_s3_timestamp")).alias("s3_timestamp"),
        _pick(take, F.col("s_size"), F.col("m_s3_size")).alias("s3_size"),
        _pick(take, F.lit(False), F.col("m_has_local")).alias("has_local"),
        has_remote.alias("has_remote"),
    )


def sync_plan(manifest: DataFrame, local_files: DataFrame, remote_listing: DataFrame) -> DataFrame:
    """Local pass, remote pass, then one action per key: upload, download, forget or none.

    'forget' is a local-only row whose file is gone from the local listing; it
    loses ``has_local``.
    """
    after = manifest_reconcile_remote(manifest_reconcile_local(manifest, local_files), remote_listing)
    present = local_files.select(F.col("key").alias("_local_key")).distinct()
    j = after.join(present, F.col("s3_key") == F.col("_local_key"), "left")
    local_only = F.col("has_local") & ~F.col("has_remote")
    action = (
        F.when(~F.col("has_local") & F.col("has_remote"), "download")
        .when(local_only & F.col("_local_key").isNotNull(), "upload")
        .when(local_only, "forget")
        .otherwise("none")
    )
    return j.select(
        *[c for c in schemas.MANIFEST_COLUMNS if c != "has_local"], action.alias("action"),
        F.when(action == "forget", F.lit(False)).otherwise(F.col("has_local")).alias("has_local"),
    ).select(*schemas.MANIFEST_COLUMNS, "action")


def sync_action_totals(plan: DataFrame) -> DataFrame:
    """Files and bytes per sync action that occurs."""
    return plan.groupBy("action").agg(F.count(F.lit(1)).alias("files"), F.sum("s3_size").alias("bytes"))
