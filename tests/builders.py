"""Small hand-built inputs for the tests."""

from __future__ import annotations

import datetime as dt
import json

from wxspark import schemas

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def obs_row(**kw) -> dict:
    """One observation; every value can be overridden."""
    t = kw.pop("at", "2024-01-15 12:00:00")
    created = ts(t)
    row = dict(
        id=kw.get("id", f"id-{t}"), dt=int(created.timestamp()), created_at=created, location_name="10001",
        latitude=40.75, longitude=-73.99, condition="Clear clear sky ", temperature=273.15,
        temperature_minimum=270.0, temperature_maximum=275.0, pressure=101.3, humidity=50, visibility=10000.0,
        rain=None, snow=None, wind_speed=3.0, wind_direction=180.0, country="US",
        sunrise=created.replace(hour=7), sunset=created.replace(hour=17), timezone=-18000, server="east",
    )
    row.update(kw)
    return row


def obs_df(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r[c] for c in schemas.OBS_COLUMNS) for r in rows], schemas.OBS)


def payload(**kw) -> str:
    """A current-weather payload (made up for the test)."""
    doc = {
        "coord": {"lon": -73.99, "lat": 40.75},
        "weather": [{"id": 500, "main": "Rain", "description": "light rain", "icon": "10d"}],
        "base": "stations",
        "main": {"temp": 280.0, "feels_like": 279.0, "temp_min": 278.0, "temp_max": 282.0, "pressure": 1013.0,
                 "humidity": 60},
        "visibility": 10000.0,
        "wind": {"speed": 4.0, "deg": 90.0},
        "dt": 1705320000,
        "sys": {"country": "US", "sunrise": 1705300000, "sunset": 1705340000},
        "timezone": -18000,
        "name": "Testville",
    }
    for k, v in kw.items():
        if v is ...:
            doc.pop(k, None)
        else:
            doc[k] = v
    return json.dumps(doc)


def docs_df(spark, rows: list[tuple]):
    """Rows of (doc_id, landed_at text, request, server, payload)."""
    return spark.createDataFrame([(d, ts(t), r, s, p) for d, t, r, s, p in rows], schemas.WEATHER_DOCS)


def utc(text: str) -> dt.datetime:
    """A UTC instant as collected from Spark (naive, in the UTC session zone)."""
    return dt.datetime.fromisoformat(text)
