"""Archive writes, merges, refreshes and deletes; JSON export and import."""

from __future__ import annotations

import json
import os
from hashlib import md5

import pytest
from pyspark.errors import AnalysisException

from wxspark import schemas
from wxspark.functions import key_marks
from wxspark.sources import archive as arch

from .builders import obs_df, obs_row
from .helpers import shuffled_bytes


def _months(path):
    return sorted(d for d in os.listdir(path) if d.startswith("year="))


def test_write_splits_by_utc_month_and_keeps_duplicates(spark, work):
    a = obs_row(at="2024-01-31 23:59:59", id="a")
    rows = [a, a, obs_row(at="2024-02-01 00:00:00", id="b")]
    back = arch.archive_write(obs_df(spark, rows), f"{work}/arch")
    assert sorted((r.id, r.year, r.month) for r in back.collect()) == [("a", 2024, 1), ("a", 2024, 1), ("b", 2024, 2)]
    scanned = arch.archive_scan(spark, f"{work}/arch")
    assert scanned.columns == schemas.OBS_COLUMNS and scanned.count() == 3


def test_scan_of_missing_path_is_an_error(spark, work):
    with pytest.raises(AnalysisException):
        arch.archive_scan(spark, f"{work}/nothing-here").count()


def test_scan_reads_flat_month_files_and_skips_hidden_ones(spark, work):
    import glob
    import shutil

    os.makedirs(f"{work}/flat")
    for name, ident in [("weather_data_2024_01.parquet", "x"), (".tmp_weather_data_2024_01.parquet", "y"),
                        ("_weather_data_2024_02.parquet", "z")]:
        obs_df(spark, [obs_row(id=ident)]).coalesce(1).write.parquet(f"{work}/one-{ident}")
        shutil.copy(glob.glob(f"{work}/one-{ident}/part-*.parquet")[0], f"{work}/flat/{name}")
    assert [r.id for r in arch.archive_scan(spark, f"{work}/flat").collect()] == ["x"]
    one = arch.archive_scan(spark, f"{work}/flat/weather_data_2024_01.parquet").first()
    assert one.created_at == obs_row(id="x")["created_at"].replace(tzinfo=None)


def test_merge_keeps_one_copy_of_equal_rows(spark, work):
    # Equal rows with nulls collapse; rows differing only in id stay.
    a = obs_row(id="a", visibility=None, rain=None)
    b = obs_row(id="b", visibility=None, rain=None)
    report = arch.merge_into_archive(spark, f"{work}/t", obs_df(spark, [a, a, b]), f"{work}/s1")
    assert [(r.row_count, r.rewritten) for r in report.collect()] == [(2, True)]
    again = arch.merge_into_archive(spark, f"{work}/t", obs_df(spark, [a]), f"{work}/s2")
    assert [(r.row_count, r.rewritten) for r in again.collect()] == [(2, False)]
    assert arch.archive_scan(spark, f"{work}/t").count() == 2


def test_refresh_touches_only_changed_months(spark, work):
    jan, feb = obs_row(at="2024-01-10 00:00:00", id="j"), obs_row(at="2024-02-10 00:00:00", id="f")
    arch.merge_into_archive(spark, f"{work}/a", obs_df(spark, [jan, feb]), f"{work}/s1")
    feb_dir = f"{work}/a/year=2024/month=2"
    before = sorted(os.listdir(feb_dir))
    report = arch.merge_into_archive(
        spark, f"{work}/a", obs_df(spark, [jan, obs_row(at="2024-01-11 00:00:00", id="k")]), f"{work}/s2"
    )
    got = {(r.year, r.month): (r.row_count, r.rewritten, r.bytes > 0, r.files >= 1) for r in report.collect()}
    assert got == {(2024, 1): (2, True, True, True), (2024, 2): (1, False, True, True)}
    assert sorted(os.listdir(feb_dir)) == before


def test_empty_input_writes_nothing(spark, work):
    report = arch.merge_into_archive(spark, f"{work}/e", obs_df(spark, []), f"{work}/s")
    assert report.count() == 0 and not os.path.exists(f"{work}/e")


def test_delete_removes_all_copies_and_empties_months(spark, work):
    a, b = obs_row(at="2024-01-10 00:00:00", id="a"), obs_row(at="2024-02-10 00:00:00", id="b")
    c = obs_row(at="2024-02-11 00:00:00", id="c")
    arch.write_months(obs_df(spark, [a, a, b, c]), f"{work}/h")
    ids = spark.createDataFrame([("a",), ("a",), ("zzz",), ("b",)], "id string")
    assert arch.delete_from_archive(spark, f"{work}/h", ids, f"{work}/s1") == 3
    left = arch.read_archive(spark, f"{work}/h")
    assert [r.id for r in left.collect()] == ["c"]
    assert left.where("month = 1").count() == 0
    assert arch.delete_from_archive(spark, f"{work}/h", ids, f"{work}/s2") == 0


def test_delete_leaves_kept_rows_where_they_lie(spark, work):
    rows = [obs_row(id=md5(str(i).encode()).hexdigest(), at=f"2024-0{i % 2 + 1}-10 00:00:00", location_name=f"place {i}") for i in range(5000)]
    arch.write_months(obs_df(spark, rows), f"{work}/h")
    ids = spark.createDataFrame([(r["id"],) for r in rows[:10]], "id string")
    removed = []
    size = shuffled_bytes(spark, lambda: removed.append(arch.delete_from_archive(spark, f"{work}/h", ids, f"{work}/s")))
    assert removed == [10]
    assert sorted(r.id for r in arch.archive_scan(spark, f"{work}/h").collect()) == sorted(r["id"] for r in rows[10:])
    assert size < 50_000, "ten bytes for each stored row"


def test_delete_compares_ids_that_share_a_mark(spark, work, monkeypatch):
    monkeypatch.setattr(key_marks, "WORDS", 1)
    rows = [obs_row(id=str(i), at=f"2024-0{i % 2 + 1}-10 00:00:00") for i in range(500)]
    arch.write_months(obs_df(spark, rows + rows), f"{work}/h")
    ids = spark.createDataFrame([(str(i),) for i in range(0, 500, 5)], "id string")
    assert arch.delete_from_archive(spark, f"{work}/h", ids, f"{work}/s") == 200
    left = [r.id for r in arch.archive_scan(spark, f"{work}/h").collect()]
    assert sorted(left) == sorted(2 * [str(i) for i in range(500) if i % 5])


def _body(rows, wrap=False):
    return json.dumps({"updates": rows} if wrap else rows)


def _item(**kw):
    base = {"id": "i1", "dt": 1705320000, "created_at": "2024-01-15T07:00:00-05:00", "location_name": "10001",
            "latitude": 40.0, "longitude": -74.0, "condition": "Clear clear sky ", "temperature": 280.0,
            "temperature_minimum": 279.0, "temperature_maximum": 281.0, "pressure": 101.3, "humidity": 50,
            "visibility": None, "rain": None, "snow": None, "wind_speed": 1.0, "wind_direction": None,
            "country": "US", "sunrise": "2024-01-15T12:00:00Z", "sunset": "2024-01-15T22:00:00Z",
            "timezone": -18000, "server": "east"}
    base.update(kw)
    return {k: v for k, v in base.items() if v is not ...}


def test_second_refresh_changes_no_file(spark, work):
    rows = [obs_row(at=f"2024-0{m}-10 00:00:00", id=f"r{m}") for m in (1, 2, 3)]
    first = arch.merge_into_archive(spark, f"{work}/a", obs_df(spark, rows + rows), f"{work}/s1")
    listing = {}
    for root, _, files in os.walk(f"{work}/a"):
        for f in files:
            listing[os.path.join(root, f)] = os.stat(os.path.join(root, f)).st_mtime_ns
    second = arch.merge_into_archive(spark, f"{work}/a", obs_df(spark, rows), f"{work}/s2")
    after = {}
    for root, _, files in os.walk(f"{work}/a"):
        for f in files:
            after[os.path.join(root, f)] = os.stat(os.path.join(root, f)).st_mtime_ns
    assert after == listing
    assert [(r.year, r.month, r.row_count) for r in first.collect()] == [(r.year, r.month, r.row_count)
                                                                          for r in second.collect()]
    assert not any(r.rewritten for r in second.collect())
