"""Syncing two archives, and tables that are replaced in one step."""

import pytest
from pyspark.sql import functions as F

from wxspark import schemas
from wxspark.sources import archive as arch
from wxspark.sources import replicas, versioned

from .builders import obs_df, obs_row as obs


def rows_of(spark, path):
    return sorted(map(str, arch.archive_scan(spark, path).collect()))


def files_of(path):
    return {str(x): x.stat().st_mtime_ns for x in path.rglob("*.parquet")}


def test_both_sides_get_what_they_lack(spark, tmp_path):
    jan, feb, mar, apr, may = ([obs(id=f"{m}{i}", at=f"2024-0{m}-{10 + i} 12:00:00", rain=None, snow=0.5) for i in range(4)] for m in range(1, 6))
    local = [*jan, *feb[:2], *mar, *apr[:3]]
    # A copy whose amounts are swapped between nullable columns, and one with another id, are rows of their own.
    remote = [*jan, *feb, *mar[1:], *apr[1:], *may, {**apr[2], "rain": 0.5, "snow": None}, {**apr[2], "id": "other"}]
    paths = [str(tmp_path / x) for x in ("local", "remote", "manifest")]
    arch.write_months(obs_df(spark, local), paths[0])
    arch.write_months(obs_df(spark, remote), paths[1])
    before = files_of(tmp_path)
    report = replicas.archive_sync(spark, *paths, str(tmp_path / "s1"))
    assert [tuple(x)[1:] for x in report.orderBy("month").collect()] == [
        (1, "none", 4, 4, 4), (2, "download", 2, 4, 4), (3, "upload", 4, 3, 4), (4, "merge", 3, 5, 6), (5, "download", 0, 4, 4),
    ]
    totals = {x.action: (x.months, x.moved_rows) for x in replicas.sync_totals(report).collect()}
    assert totals == {"none": (1, 0), "download": (2, 6), "upload": (1, 1), "merge": (1, 4)}
    union = obs_df(spark, local + remote).distinct()
    assert rows_of(spark, paths[0]) == rows_of(spark, paths[1]) == sorted(map(str, union.select(*schemas.OBS_COLUMNS).collect()))
    after = files_of(tmp_path)
    assert all(after[x] == t for x, t in before.items()), "files that were there stay untouched"

    again = replicas.archive_sync(spark, *paths, str(tmp_path / "s2"))
    assert {x.action for x in again.collect()} == {"none"} and again.agg(F.sum("synced_rows")).first()[0] == 22
    assert files_of(tmp_path) == after, "a second sync writes nothing"

    # Without its manifest, the archives themselves show that they agree.
    lost = replicas.archive_sync(spark, *paths[:2], str(tmp_path / "other"), str(tmp_path / "s3"))
    assert {x.action for x in lost.collect()} == {"none"}
    arch.write_months(obs_df(spark, [obs(id="new", at="2024-03-30 00:00:00")]), paths[1], mode="append")
    third = replicas.archive_sync(spark, *paths, str(tmp_path / "s4")).where("action != 'none'").collect()
    assert [tuple(x) for x in third] == [(2024, 3, "download", 4, 5, 5)]
    manifest = versioned.read_current(spark, paths[2], replicas.SYNC_MANIFEST).collect()
    assert {x.s3_key for x in manifest} == {f"year=2024/month={m}" for m in range(1, 6)} and all(x.has_local and x.has_remote for x in manifest)


def test_syncing_with_a_missing_or_empty_archive(spark, tmp_path):
    arch.write_months(obs_df(spark, [obs()]), str(tmp_path / "a"))
    arch.write_months(obs_df(spark, []), str(tmp_path / "e"))
    for other in ("none", "e"):
        report = replicas.archive_sync(spark, str(tmp_path / "a"), str(tmp_path / other), str(tmp_path / f"m{other}"), str(tmp_path / f"s{other}"))
        assert [tuple(x) for x in report.collect()] == [(2024, 1, "upload", 1, 0, 1)]
        assert rows_of(spark, str(tmp_path / other)) == rows_of(spark, str(tmp_path / "a"))
    assert replicas.archive_sync(spark, str(tmp_path / "x"), str(tmp_path / "y"), str(tmp_path / "m"), str(tmp_path / "s")).count() == 0


def test_a_failed_replacement_leaves_the_old_version(spark, tmp_path):
    path = str(tmp_path / "t")
    assert versioned.read_current(spark, path, "n long").count() == 0
    versioned.replace(spark.range(3).toDF("n"), path)
    broken = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).cast("long").alias("n"))
    with pytest.raises(Exception, match="made to fail"):
        versioned.replace(broken, path)
    assert versioned.read_current(spark, path, "n long").count() == 3
    versioned.replace(versioned.read_current(spark, path, "n long").where("n > 0"), path)
    assert sorted(x.n for x in versioned.read_current(spark, path, "n long").collect()) == [1, 2]


def test_deleting_from_an_emptied_archive_removes_nothing(spark, tmp_path):
    path, ids = str(tmp_path / "h"), spark.createDataFrame([("a",)], "id string")
    arch.write_months(obs_df(spark, [obs(id="a")]), path)
    assert [arch.delete_from_archive(spark, path, ids, str(tmp_path / f"s{i}")) for i in range(2)] == [1, 0]
