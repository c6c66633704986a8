"""Row comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = [
    "weather_obs", "weather_docs", "forecast_docs", "history_imports", "location_requests", "geocoder_responses",
    "location_cache", "file_manifest", "local_files", "remote_listing", "authorized_users",
    "collector_log", "tracked_locations",
]


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    return [c[0] for c in res.description], sorted((tuple(norm(x) for x in r) for r in res.fetchall()), key=_key)


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def assert_same_rows(a: list[tuple], b: list[tuple]) -> None:
    assert len(a) == len(b), f"{len(a)} rows != {len(b)} rows"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (float, int)) and not isinstance(v, bool):
                assert abs(u - v) <= 1e-6 * max(1.0, abs(u)), (x, y)
            else:
                assert u == v, (x, y)


def shuffled_bytes(spark, job) -> int:
    """Bytes of the shuffle files that ``job()`` leaves, when tables are too large to be broadcast unasked."""
    folders = [Path(x.getPath()) for x in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]
    before = {f for folder in folders for f in folder.rglob("shuffle_*.data")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        job()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    return sum(f.stat().st_size for folder in folders for f in folder.rglob("shuffle_*.data") if f not in before)
