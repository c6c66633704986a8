"""Manifest reconciliation decision table, sync actions, and the user dimension."""

from __future__ import annotations

import datetime as dt

from wxspark import schemas
from wxspark.operators import manifest as mf
from wxspark.operators import users


def _manifest(spark, keys):
    return spark.createDataFrame([(k, "a", 10, 100, True, True) for k in keys], schemas.MANIFEST)


def _listing(spark, rows):
    return spark.createDataFrame(rows, schemas.LISTING)


def test_decision_table(spark):
    known = ["k_local", "k_local_then_remote", "k_l1", "k_l2", "k_l3", "k_remote", "k_small_kept", "k_small_gone",
             "k_r1", "k_r2", "k_r3"]
    manifest = _manifest(spark, known)
    local = _listing(spark, [
        ("new_local", "b", 20, 200), ("k_local", "b", 20, 200), ("k_local_then_remote", "b", 20, 200),
        ("k_l1", "b", 20, 100), ("k_l2", "b", 10, 200), ("k_l3", "a", 20, 200), ("k_small_kept", "a", 10, 100),
        ("k_r1", "a", 10, 100), ("k_r2", "a", 10, 100), ("k_r3", "a", 10, 100), ("k_remote", "a", 10, 100),
    ])
    remote = _listing(spark, [
        ("new_remote", '"b"', 20, 200), ("k_local_then_remote", '"a"', 10, 100), ("k_remote", '"b"', 20, 200),
        ("k_small_kept", '"b"', 20, 50), ("k_small_gone", '"b"', 20, 50), ("k_r1", '"b"', 20, 100),
        ("k_r2", '"b"', 10, 200), ("k_r3", '"a"', 20, 200), ("broken", None, 5, 5),
    ])
    plan = {r.s3_key: r for r in mf.sync_plan(manifest, local, remote).collect()}
    def state(k):
        r = plan[k]
        return (r.etag, r.s3_timestamp, r.s3_size, r.has_local, r.has_remote, r.action)
    assert state("new_local") == ("b", 20, 200, True, False, "upload")
    assert state("k_local") == ("b", 20, 200, True, False, "upload")
    assert state("k_local_then_remote") == ("b", 20, 200, True, False, "upload")
    for k in ("k_l1", "k_l2", "k_l3", "k_r1", "k_r2", "k_r3"):
        assert state(k) == ("a", 10, 100, True, True, "none"), k
    assert state("new_remote") == ("b", 20, 200, False, True, "download")
    assert state("k_remote") == ("b", 20, 200, False, True, "download")
    assert state("k_small_kept") == ("a", 10, 100, True, False, "upload")
    assert state("k_small_gone") == ("a", 10, 100, False, False, "forget")
    assert "broken" not in plan
    totals = {r.action: (r.files, r.bytes) for r in mf.sync_action_totals(mf.sync_plan(manifest, local, remote)).collect()}
    assert sum(f for f, _ in totals.values()) == len(plan)
    assert totals["download"] == (2, 400)


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    manifest = spark.createDataFrame([("k1", "a", 1, 1, True, True), ("k2", "a", 1, 1, True, False)], schemas.MANIFEST)
    new = mf.remote_as_manifest(_listing(spark, [("k1", '"z-3"', 9, 9), ("k3", '"c"', 2, 2), ("k4", None, 1, 1)]))
    once = mf.manifest_upsert(manifest, new)
    twice = mf.manifest_upsert(once, new)
    rows = sorted(tuple(r) for r in once.collect())
    assert rows == [("k1", "z-3", 9, 9, False, True), ("k2", "a", 1, 1, True, False), ("k3", "c", 2, 2, False, True)]
    assert sorted(tuple(r) for r in twice.collect()) == rows


def test_inventory_from_a_folder(spark, tmp_path):
    import hashlib

    (tmp_path / "a.parquet").write_bytes(b"hello")
    (tmp_path / "sub").mkdir()
    (tmp_path / "sub" / "b.parquet").write_bytes(b"world!")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(str(tmp_path))
    got = {r.key: (r.etag, r.size) for r in mf.folder_inventory(files, str(tmp_path)).collect()}
    assert got == {"a.parquet": (hashlib.md5(b"hello").hexdigest(), 5),
                   "sub/b.parquet": (hashlib.md5(b"world!").hexdigest(), 6)}


def _users(spark, rows):
    return spark.createDataFrame(rows, schemas.USERS)


def test_change_mark_and_refresh(spark):
    t = lambda d: dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc)
    # Addresses made up for the test.
    u = _users(spark, [("a@example.com", t(1), None), ("A@example.com", t(2), None), ("b@example.com", t(3), t(5))])
    m = users.users_change_mark(u, None).first()
    assert (m.max_created.day, m.max_deleted.day, m.mark.day, m.reload_due) == (3, 5, 5, True)
    assert users.users_change_mark(u, t(5)).first().reload_due is False
    assert users.users_change_mark(u, t(4)).first().reload_due is True
    assert users.users_refresh(u, t(6)).count() == 0
    got = users.users_refresh(u, t(4)).collect()
    assert sorted(r.email for r in got) == ["A@example.com", "a@example.com"] and got[0].mark.day == 5
    no_deletes = _users(spark, [("c@example.com", t(1), None)])
    assert users.users_change_mark(no_deletes, None).first().max_deleted is None


def test_users_backfill_fills_missing_times(spark):
    # Addresses made up for the test.
    old = spark.createDataFrame([("x@example.com",), ("y@example.com",)], "email string")
    now = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    got = users.users_backfill(old, now).collect()
    assert {r.email for r in got} == {"x@example.com", "y@example.com"}
    assert all(r.created_at == dt.datetime(2024, 5, 1) and r.deleted_at is None for r in got)
    current = _users(spark, [("z@example.com", dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc), None)])
    assert users.users_backfill(current, now).first().created_at == dt.datetime(2023, 1, 1)


def test_sync_job_writes_the_upserted_manifest(spark, data_root, tmp_path):
    from wxspark.plans import sync_jobs

    out = str(tmp_path / "sync")
    plan = sync_jobs.sync_plan(spark, f"{data_root}/sf0.001", out=out)
    manifest = spark.read.parquet(f"{out}/manifest")
    assert manifest.columns == schemas.MANIFEST_COLUMNS
    assert sorted(tuple(r) for r in manifest.collect()) == sorted(tuple(r)[:6] for r in plan.collect())
    totals = {r.action: r.files for r in spark.read.parquet(f"{out}/totals").collect()}
    assert totals == {r.action: r["count"] for r in plan.groupBy("action").count().collect()}


def test_cache_fill_job_appends_what_it_returns(spark, data_root, tmp_path):
    from wxspark.plans import location_jobs

    path = str(tmp_path / "cache")
    rows = location_jobs.location_cache_fill(spark, f"{data_root}/sf0.001", cache_path=path)
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == sorted(tuple(r) for r in rows.collect())
