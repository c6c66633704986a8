"""Parsing, flattening, validation and nesting of landed documents; forecasts and reports."""

from __future__ import annotations

import datetime as dt
import json


from wxspark import schemas
from wxspark.operators import reports
from wxspark.sources import documents

from .builders import docs_df, payload


def test_not_an_object_parses_to_nulls(spark):
    rows = [(1, "2024-01-15 00:00:00", "x", "east", "<html>502</html>"),
            (2, "2024-01-15 00:00:00", "x", "east", payload()[:40]),
            (3, "2024-01-15 00:00:00", "x", "east", payload()),
            (4, "2024-01-15 00:00:00", "x", "east", payload(dt="soon")),
            (5, "2024-01-15 00:00:00", "x", "east", "[1, 2]"),
            (6, "2024-01-15 00:00:00", "x", "east", "")]
    got = {r.doc_id: r for r in documents.weather_documents(docs_df(spark, rows)).collect()}
    assert not got[1].parsed and not got[2].parsed and got[3].parsed
    assert got[1].main is None and got[2].coord is None
    # An object with a value of the wrong type still parses; only that value is null.
    assert got[4].parsed and got[4].dt is None and got[4].name == "Testville"
    assert not got[5].parsed and not got[6].parsed


def test_escaped_unicode_is_decoded(spark):
    p = payload(name="Ñudorf").replace("Ñ", "\\u00d1")
    r = documents.weather_documents(docs_df(spark, [(1, "2024-01-15 00:00:00", None, "e", p)])).first()
    assert r.name == "Ñudorf"


def test_conditions_report(spark):
    p = payload(name="Ostvale", sys={"country": "NO", "sunrise": 1, "sunset": 2},
                coord={"lat": 59.91, "lon": -10.75}, timezone=3600)
    docs = documents.weather_documents(docs_df(spark, [(7, "2024-01-15 00:00:00", None, "e", p)] * 2))
    got = reports.conditions_report(docs).collect()
    assert len(got) == 1
    r = got[0]
    assert r.label == "Ostvale NO 59.91000N -10.75000E"
    assert r.condition == "Rain" and r.description == "light rain"
    assert r.local_time == dt.datetime(2024, 1, 15, 13, 0)
    assert abs(r.temp_f - (280.0 * 1.8 - 459.67)) < 1e-9


def _forecast(spark, entries, tz=-18000):
    body = json.dumps({"list": entries, "city": {"id": 1, "name": "x", "timezone": tz, "sunrise": 0, "sunset": 1}})
    rows = [(1, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), "10001", body)] * 2
    return documents.forecast_entries(spark.createDataFrame(rows, schemas.FORECAST_DOCS))


def _entry(t, tmin, tmax, icon, rain=None, snow=None):
    e = {"dt": t, "main": {"temp": (tmin + tmax) / 2, "temp_min": tmin, "temp_max": tmax, "pressure": 1000.0,
                           "humidity": 50}, "weather": [{"id": 1, "main": "m", "description": "d", "icon": icon}]}
    if rain is not None:
        e["rain"] = rain
    if snow is not None:
        e["snow"] = snow
    return e


def test_empty_and_broken_forecasts_give_no_entries(spark):
    rows = [(1, dt.datetime(2024, 1, 1), "a", json.dumps({"list": [], "city": {"timezone": 0}})),
            (2, dt.datetime(2024, 1, 1), "a", '{"list": [{"dt": 1'),
            (3, dt.datetime(2024, 1, 1), "a", "<html></html>")]
    assert documents.forecast_entries(spark.createDataFrame(rows, schemas.FORECAST_DOCS)).count() == 0


def test_validation_job_quarantines_rejected_documents(spark, data_root, tmp_path):
    from wxspark.plans import series_reports

    q = str(tmp_path / "quarantine")
    checked = series_reports.observation_validate(spark, f"{data_root}/sf0.001", quarantine_path=q)
    rejected = {r.doc_id for r in checked.where("NOT valid").collect()}
    quarantined = spark.read.parquet(q).collect()
    assert {r.doc_id for r in quarantined} == rejected
    assert len(quarantined) == len(rejected)
    assert all(r.payload is not None and r.reasons for r in quarantined)
