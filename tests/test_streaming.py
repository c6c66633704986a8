"""Streaming jobs: same result whatever the batch cuts, across a restart, and throttle admission."""

from __future__ import annotations

import datetime as dt


from wxspark import schemas
from wxspark.sources.archive import archive_scan
from wxspark.streaming import record, throttle

from .builders import docs_df, payload


def _land(spark, rows, folder):
    """Write each row as its own landed file, in arrival order."""
    for i, row in enumerate(rows):
        docs_df(spark, [row]).coalesce(1).write.parquet(f"{folder}/batch-{i:03d}")
    return f"{folder}/batch-*"


def _docs():
    base = 1705320000
    rows = []
    for i in range(12):
        rows.append((100 + i, f"2024-01-15 0{i % 10}:00:00" if i < 10 else f"2024-01-15 1{i - 10}:00:00",
                     "10001" if i % 2 else "Elsewhere", "east" if i % 3 else "west",
                     payload(dt=base + 3600 * (i // 3))))
    rows.append((200, "2024-01-15 11:30:00", "10001", "west", payload(dt=base)))  # late copy of a recorded key
    rows.append((201, "2024-01-15 11:40:00", "10001", "east", "<html>"))  # rejected
    rows.append((202, "2024-01-15 11:50:00", "10001", "east", payload(main={"temp": -1.0})))  # rejected
    rows.append((203, "2024-01-15 11:55:00", "10001", "east", payload(dt=base - 86400 * 30)))  # late, new key
    return rows


def _record(spark, land, work, per_trigger):
    q = record.stream_record(spark, land, f"{work}/h", f"{work}/q", f"{work}/ck", max_files_per_trigger=per_trigger)
    q.awaitTermination()
    return sorted(tuple(r) for r in archive_scan(spark, f"{work}/h").collect())


def test_record_is_independent_of_batches(spark, tmp_path):
    land = _land(spark, _docs(), str(tmp_path / "land"))
    one = _record(spark, land, str(tmp_path / "one"), 1000)
    many = _record(spark, land, str(tmp_path / "many"), 2)
    assert one == many
    keys = [(r[1], r[3]) for r in one]
    assert len(keys) == len(set(keys)) == 9
    assert (1705320000 - 86400 * 30, "10001") in keys
    quarantined = spark.read.parquet(str(tmp_path / "many" / "q")).collect()
    assert {r.doc_id: r.payload for r in quarantined}[201] == "<html>"
    quarantine = {r.doc_id: r.reasons for r in quarantined}
    assert quarantine == {
        201: ["payload"],
        202: ["humidity", "pressure", "temperature", "temperature_maximum", "temperature_minimum"],
    }


def test_record_survives_a_restart(spark, tmp_path):
    rows = _docs()
    land = str(tmp_path / "land")
    _land(spark, rows[:6], land)
    work = str(tmp_path / "w")
    _record(spark, f"{land}/batch-*", work, 2)
    for i, row in enumerate(rows[6:], start=6):
        docs_df(spark, [row]).coalesce(1).write.parquet(f"{land}/batch-{i:03d}")
    restarted = _record(spark, f"{land}/batch-*", work, 2)
    fresh = _record(spark, f"{land}/batch-*", str(tmp_path / "fresh"), 1000)
    assert restarted == fresh


def test_throttle_admits_after_an_hour_of_event_time(spark, tmp_path):
    dts = [1000, 1300, 4599, 4600, 4700]
    rows = [(i, f"2024-01-15 00:0{i}:00", "k", "east", payload(dt=t)) for i, t in enumerate(dts)]
    rows.append((9, "2024-01-15 00:09:00", "other", "east", payload(dt=1300)))
    rows.append((10, "2024-01-15 00:10:00", None, "east", payload(dt=2000, name=...)))
    rows.append((11, "2024-01-15 00:11:00", None, "east", payload(dt=2100, name=...)))
    land = _land(spark, rows, str(tmp_path / "land"))
    for per_trigger, name in [(1000, "one"), (2, "many")]:
        q = throttle.stream_throttle(spark, land, str(tmp_path / name / "out"), str(tmp_path / name / "ck"),
                                     max_files_per_trigger=per_trigger)
        q.awaitTermination()
        got = throttle.read_admitted(spark, str(tmp_path / name / "out"), "location").collect()
        assert sorted((r.location or "", r.event_time) for r in got) == [("", 2000), ("k", 1000), ("k", 4600),
                                                                           ("other", 1300)]


def test_forecast_throttle_uses_first_entry_time(spark, tmp_path):
    import json

    def fc(doc_id, minute, first_dt):
        body = json.dumps({"list": [{"dt": first_dt}, {"dt": first_dt + 10800}] if first_dt else [],
                           "city": {"timezone": 0}})
        return (doc_id, dt.datetime(2024, 1, 15, 0, minute, tzinfo=dt.timezone.utc), "r", body)

    rows = [fc(1, 0, 5000), fc(2, 1, 8000), fc(3, 2, 8600), fc(4, 3, None), fc(3, 4, 8600)]
    land = str(tmp_path / "land")
    for i, row in enumerate(rows):
        spark.createDataFrame([row], schemas.FORECAST_DOCS).coalesce(1).write.parquet(f"{land}/b-{i}")
    q = throttle.stream_forecast_throttle(spark, f"{land}/b-*", str(tmp_path / "out"), str(tmp_path / "ck"),
                                          max_files_per_trigger=1)
    q.awaitTermination()
    got = throttle.read_admitted(spark, str(tmp_path / "out"), "request").collect()
    assert sorted((r.doc_id, r.event_time) for r in got) == [(1, 5000), (3, 8600)]


def test_record_only_tracked_locations(spark, tmp_path):
    land = _land(spark, _docs(), str(tmp_path / "land"))
    tracked = spark.createDataFrame([("Elsewhere",)], "location_name string")
    work = str(tmp_path / "w")
    q = record.stream_record(spark, land, f"{work}/h", f"{work}/q", f"{work}/ck", tracked=tracked)
    q.awaitTermination()
    assert {r.location_name for r in archive_scan(spark, f"{work}/h").collect()} == {"Elsewhere"}


def test_other_locations_leave_no_trace(spark, tmp_path):
    """Made-up documents, rejected ones among them, of a tracked location and of others."""
    docs = [(1, "2024-01-15 00:00:00", "Here", "east", payload(main={})), (2, "2024-01-15 00:01:00", "There", "east", payload(main={}))]
    docs += [(3, "2024-01-15 00:02:00", "Here ", "east", payload()), (4, "2024-01-15 00:03:00", None, "east", payload(name="Here")), (5, "2024-01-15 00:04:00", None, "east", "{")]
    docs_df(spark, docs).write.parquet(str(tmp_path / "land"))
    for name, labels, kept, rejected in (("some", [("Here",), ("Here",)], {"Here"}, {1}), ("none", [], set(), set())):
        work = str(tmp_path / name)
        tracked = spark.createDataFrame(labels, "location_name string")
        record.stream_record(spark, str(tmp_path / "land"), f"{work}/h", f"{work}/q", f"{work}/ck", tracked=tracked).awaitTermination()
        assert {r.location_name for r in archive_scan(spark, f"{work}/h").collect()} == kept
        assert {r.doc_id for r in spark.read.schema("doc_id long").parquet(f"{work}/q").collect()} == rejected


def test_throttle_survives_a_restart(spark, tmp_path):
    dts = [1000, 1300, 4599, 4600, 4700, 8200, 8300, 11801]
    rows = [(i, f"2024-01-15 00:{i:02d}:00", "k", "east", payload(dt=t)) for i, t in enumerate(dts)]
    land = str(tmp_path / "land")
    for i, row in enumerate(rows[:4]):
        docs_df(spark, [row]).coalesce(1).write.parquet(f"{land}/batch-{i:03d}")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    throttle.stream_throttle(spark, f"{land}/batch-*", out, ck, max_files_per_trigger=1).awaitTermination()
    for i, row in enumerate(rows[4:], start=4):
        docs_df(spark, [row]).coalesce(1).write.parquet(f"{land}/batch-{i:03d}")
    throttle.stream_throttle(spark, f"{land}/batch-*", out, ck, max_files_per_trigger=1).awaitTermination()
    got = sorted(r.event_time for r in throttle.read_admitted(spark, out, "location").collect())
    assert got == [1000, 4600, 8200, 11801]
