"""Archive sync planning over ``file_manifest``, ``local_files`` and ``remote_listing``, and user jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..operators import manifest as mf
from ..operators import users
from ..session import configure, run_folder
from ..tables import read_table
from . import defaults as d


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(configure(spark), root, name)


def _written(spark: SparkSession, df: DataFrame, out: str | None, label: str) -> DataFrame:
    out = out or run_folder(spark, label)
    df.write.mode("overwrite").parquet(out)
    return spark.read.schema(schemas.MANIFEST).parquet(out)


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Local and remote listings as one inventory; remote rows with a missing field dropped."""
    return mf.file_inventory(_t(spark, root, "local_files"), _t(spark, root, "remote_listing"))


FILE_INVENTORY_SQL = """
SELECT 'local' AS source, key, etag, timestamp, size FROM local_files
UNION ALL
SELECT 'remote', key, regexp_replace(regexp_replace(etag, '^"', ''), '"$', ''), timestamp, size FROM remote_listing
WHERE etag IS NOT NULL AND timestamp IS NOT NULL AND size IS NOT NULL
"""


def manifest_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upsert the remote listing into the manifest; writes and returns the new manifest."""
    new_rows = mf.remote_as_manifest(_t(spark, root, "remote_listing"))
    return _written(spark, mf.manifest_upsert(_t(spark, root, "file_manifest"), new_rows), out, "manifest")


_REMOTE = """
rl AS (SELECT key, regexp_replace(regexp_replace(etag, '^"', ''), '"$', '') AS etag, timestamp, size
       FROM remote_listing WHERE etag IS NOT NULL AND timestamp IS NOT NULL AND size IS NOT NULL)
"""

MANIFEST_UPSERT_SQL = f"""
WITH {_REMOTE}
SELECT * FROM file_manifest WHERE s3_key NOT IN (SELECT key FROM rl)
UNION ALL
SELECT key, etag, timestamp, size, false, true FROM rl
"""


def manifest_reconcile_local(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Reconcile the manifest with the local listing; writes and returns the new manifest."""
    after = mf.manifest_reconcile_local(_t(spark, root, "file_manifest"), _t(spark, root, "local_files"))
    return _written(spark, after, out, "manifest")


_LOCAL_PASS = """
lp AS (
  SELECT coalesce(m.s3_key, l.key) AS s3_key,
         (m.s3_key IS NULL OR (l.key IS NOT NULL AND l.timestamp <> m.s3_timestamp AND l.size > m.s3_size
                               AND l.etag <> m.etag)) AS take, m.*, l.etag AS l_etag, l.timestamp AS l_ts,
         l.size AS l_size
  FROM file_manifest m FULL OUTER JOIN local_files l ON m.s3_key = l.key),
local_pass AS (
  SELECT s3_key, CASE WHEN take THEN l_etag ELSE etag END AS etag,
         CASE WHEN take THEN l_ts ELSE s3_timestamp END AS s3_timestamp,
         CASE WHEN take THEN l_size ELSE s3_size END AS s3_size,
         CASE WHEN take THEN true ELSE has_local END AS has_local,
         CASE WHEN take THEN false ELSE has_remote END AS has_remote
  FROM lp)
"""

MANIFEST_RECONCILE_LOCAL_SQL = f"WITH {_LOCAL_PASS} SELECT * FROM local_pass"


def _remote_pass(source: str) -> str:
    return f"""
rp AS (
  SELECT coalesce(m.s3_key, r.key) AS s3_key, m.s3_key IS NOT NULL AS known, r.key IS NOT NULL AS seen,
         (m.s3_key IS NOT NULL AND r.key IS NOT NULL AND r.timestamp <> m.s3_timestamp AND r.etag <> m.etag)
           AS changed,
         m.etag AS m_etag, m.s3_timestamp AS m_ts, m.s3_size AS m_size, m.has_local AS m_local,
         m.has_remote AS m_remote, r.etag AS r_etag, r.timestamp AS r_ts, r.size AS r_size
  FROM {source} m FULL OUTER JOIN rl r ON m.s3_key = r.key),
remote_pass AS (
  SELECT s3_key,
         CASE WHEN NOT known OR (changed AND r_size > m_size) THEN r_etag ELSE m_etag END AS etag,
         CASE WHEN NOT known OR (changed AND r_size > m_size) THEN r_ts ELSE m_ts END AS s3_timestamp,
         CASE WHEN NOT known OR (changed AND r_size > m_size) THEN r_size ELSE m_size END AS s3_size,
         CASE WHEN NOT known OR (changed AND r_size > m_size) THEN false ELSE m_local END AS has_local,
         CASE WHEN NOT seen THEN m_remote WHEN changed AND r_size < m_size THEN false ELSE true END AS has_remote
  FROM rp)
"""


def manifest_reconcile_remote(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Reconcile the manifest with the remote listing; writes and returns the new manifest."""
    after = mf.manifest_reconcile_remote(_t(spark, root, "file_manifest"), _t(spark, root, "remote_listing"))
    return _written(spark, after, out, "manifest")


MANIFEST_RECONCILE_REMOTE_SQL = f"WITH {_REMOTE}, {_remote_pass('file_manifest')} SELECT * FROM remote_pass"


def _plan(spark: SparkSession, root: str) -> DataFrame:
    return mf.sync_plan(
        _t(spark, root, "file_manifest"), _t(spark, root, "local_files"), _t(spark, root, "remote_listing")
    )


def sync_plan(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-key sync action after both reconciliations.

    Writes the plan to ``<out>/plan`` and the upserted manifest (final triples
    and flags) to ``<out>/manifest``, and the files and bytes per action to
    ``<out>/totals``; returns the plan.
    """
    out = out or run_folder(spark, "sync-plan")
    _plan(spark, root).write.mode("overwrite").parquet(f"{out}/plan")
    plan = spark.read.schema(schemas.MANIFEST_DDL + ", action string").parquet(f"{out}/plan")
    plan.select(*schemas.MANIFEST_COLUMNS).write.mode("overwrite").parquet(f"{out}/manifest")
    mf.sync_action_totals(plan).write.mode("overwrite").parquet(f"{out}/totals")
    return plan


SYNC_PLAN_SQL = f"""
WITH {_LOCAL_PASS}, {_REMOTE}, {_remote_pass('local_pass')},
a AS (
  SELECT p.*, CASE WHEN NOT has_local AND has_remote THEN 'download'
                   WHEN has_local AND NOT has_remote AND s3_key IN (SELECT key FROM local_files) THEN 'upload'
                   WHEN has_local AND NOT has_remote THEN 'forget' ELSE 'none' END AS action
  FROM remote_pass p)
SELECT s3_key, etag, s3_timestamp, s3_size, CASE WHEN action = 'forget' THEN false ELSE has_local END AS has_local,
       has_remote, action
FROM a
"""


def sync_action_totals(spark: SparkSession, root: str) -> DataFrame:
    """Files and bytes per sync action."""
    return mf.sync_action_totals(_plan(spark, root))


SYNC_ACTION_TOTALS_SQL = (
    f"WITH plan AS ({SYNC_PLAN_SQL}) SELECT action, count(*) AS files, sum(s3_size)::BIGINT AS bytes "
    "FROM plan GROUP BY action"
)


def _mark(value) -> _dt.datetime | None:
    if value is None or isinstance(value, _dt.datetime):
        return value
    return _dt.datetime.fromisoformat(str(value)).replace(tzinfo=_dt.timezone.utc)


def active_users(spark: SparkSession, root: str) -> DataFrame:
    """Users that are not soft-deleted."""
    return users.active_users(_t(spark, root, "authorized_users"))


ACTIVE_USERS_SQL = "SELECT email, created_at FROM authorized_users WHERE deleted_at IS NULL"


def users_change_mark(spark: SparkSession, root: str, previous_mark=d.PREVIOUS_USERS_MARK) -> DataFrame:
    """The user table's change mark and whether a reload is due."""
    return users.users_change_mark(_t(spark, root, "authorized_users"), _mark(previous_mark))


USERS_CHANGE_MARK_SQL = """
WITH m AS (SELECT max(created_at) AS max_created, max(deleted_at) AS max_deleted FROM authorized_users)
SELECT max_created, max_deleted, greatest(max_created, max_deleted) AS mark,
       NOT coalesce(greatest(max_created, max_deleted) <= TIMESTAMPTZ '2024-06-01 00:00:00+00', false) AS reload_due
FROM m
"""


def users_refresh(spark: SparkSession, root: str, previous_mark=d.PREVIOUS_USERS_MARK) -> DataFrame:
    """Active users with the mark when a reload is due, else no rows."""
    return users.users_refresh(_t(spark, root, "authorized_users"), _mark(previous_mark))


USERS_REFRESH_SQL = f"""
WITH m AS ({USERS_CHANGE_MARK_SQL})
SELECT u.email, u.created_at, m.mark FROM authorized_users u, m WHERE u.deleted_at IS NULL AND m.reload_due
"""
