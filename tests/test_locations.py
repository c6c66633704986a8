"""Location requests, cache views and lookups, checked against brute force."""

from __future__ import annotations

import datetime as dt
import random


from wxspark import schemas
from wxspark.operators import locations as loc

from .builders import ts


def cache_df(spark, rows):
    return spark.createDataFrame(rows, schemas.LOCATION_CACHE)


def req_df(spark, rows):
    """Rows of (request_id, zip, country_code, q, lat, lon, search)."""
    return spark.createDataFrame(
        [(i, ts("2024-01-01 00:00:00"), z, c, q, la, lo, s) for i, z, c, q, la, lo, s in rows], schemas.LOCATION_REQUESTS
    )


def test_search_text_parsing(spark):
    texts = ["02134", "40.7,-74.0", "40.7,-74.0,x", "40.7, -74.0", "Paris,FR", "-5", "", "   ", "12345,us",
             "12345,zz", "44444444444", "95.1,200.2", "Lyon;75001;1.5,2.5"]
    reqs = req_df(spark, [(i, None, None, None, None, None, t) for i, t in enumerate(texts)] +
                  [(99, None, None, None, None, None, None)])
    got = {(r.request_id, r.position): r for r in loc.location_requests_from_text(spark, reqs).collect()}
    kind = lambda i, p=0: got[(i, p)].kind
    assert kind(0) == "zip" and got[(0, 0)].zipcode == 2134 and got[(0, 0)].country_code is None
    assert kind(1) == "coord" and (got[(1, 0)].lat, got[(1, 0)].lon) == (40.7, -74.0)
    assert kind(2) == "coord"
    assert kind(3) == "city" and got[(3, 0)].city_name == "40.7, -74.0"
    assert kind(4) == "city" and kind(5) == "city" and kind(6) == "city" and kind(7) == "city"
    assert got[(7, 0)].city_name == "   "
    assert kind(8) == "zip" and got[(8, 0)].country_code == "US"
    assert kind(9) == "zip" and got[(9, 0)].country_code is None
    assert kind(10) == "error" and got[(10, 0)].zipcode is None
    assert kind(11) == "city"
    assert [kind(12, p) for p in range(3)] == ["city", "zip", "coord"]
    assert not any(k[0] == 99 for k in got)


def test_options_pick_zip_then_city_then_coordinates(spark):
    reqs = req_df(spark, [
        (1, 55427, None, "x", 1.0, 2.0, None), (2, None, "US", "Minneapolis", 1.0, 2.0, None),
        (3, None, None, None, 0.0, 0.0, None), (4, None, None, None, 1.0, None, None), (5, None, "DE", None, None, None, None),
    ])
    got = {r.request_id: r for r in loc.location_requests_from_options(reqs).collect()}
    assert (got[1].kind, got[1].zip, got[1].q) == ("zip", 55427, None)
    assert (got[2].kind, got[2].q, got[2].country_code) == ("city", "Minneapolis", None)
    assert (got[3].kind, got[3].lat, got[3].lon) == ("coord", 0.0, 0.0)
    assert got[4].kind == "error" and got[5].kind == "error"
    with_default = {r.request_id: r for r in loc.location_requests_from_options(
        reqs, default_zip=49934, default_country_code="US").collect()}
    assert (with_default[4].kind, with_default[4].zip, with_default[4].country_code) == ("zip", 49934, "US")
    by_city = {r.request_id: r for r in loc.location_requests_from_options(reqs, default_q="TEST CITY").collect()}
    assert (by_city[5].kind, by_city[5].q) == ("city", "TEST CITY")


def test_zip_country_only_when_given(spark):
    cache = cache_df(spark, [
        ("a", "us-row", 1.0, 1.0, 55416, "US", None, ts("2024-01-01 00:00:00")),
        ("b", "de-row", 2.0, 2.0, 55416, "DE", None, ts("2024-02-01 00:00:00")),
    ])
    reqs = req_df(spark, [(1, 55416, None, None, None, None, None), (2, 55416, "US", None, None, None, None),
                          (3, 55416, "us", None, None, None, None), (4, 1, None, None, None, None, None)])
    got = {r.request_id: r.cache_id for r in loc.location_by_zip(reqs, cache).collect()}
    assert got == {1: "b", 2: "a", 3: None, 4: None}


def test_city_then_name_whole_rows(spark):
    cache = cache_df(spark, [
        ("a", "Springfield", 1.0, 1.0, None, None, None, ts("2024-03-01 00:00:00")),
        ("b", "place-b", 2.0, 2.0, None, None, "Springfield", ts("2024-01-01 00:00:00")),
        ("c", "Shelbyville", 3.0, 3.0, None, None, None, ts("2024-01-01 00:00:00")),
        ("d", "Shelbyville", 4.0, 4.0, None, None, None, ts("2024-01-01 00:00:00")),
    ])
    reqs = req_df(spark, [(1, None, None, "Springfield", None, None, None),
                          (2, None, None, "Shelbyville", None, None, None), (3, None, None, "shelbyville", None, None, None)])
    got = {r.request_id: r for r in loc.location_by_city(reqs, cache).collect()}
    assert (got[1].cache_id, got[1].matched_on, got[1].latitude) == ("b", "city", 2.0)
    assert (got[2].cache_id, got[2].matched_on, got[2].latitude) == ("c", "name", 3.0)
    assert got[3].cache_id is None and got[3].matched_on is None


def test_nearest_box_is_strict(spark):
    t = ts("2024-01-01 00:00:00")
    reqs = req_df(spark, [(1, None, None, None, 0.0, 0.0, None)])
    miss = cache_df(spark, [("a", "x", 0.007, 0.0, None, None, None, t)])
    hit = cache_df(spark, [("b", "y", 0.0069, -0.0079, None, None, None, t)])
    assert loc.location_nearest(reqs, miss).first().cache_id is None
    assert loc.location_nearest(reqs, hit).first().cache_id == "b"


def test_nearest_equals_brute_force(spark):
    rnd = random.Random(7)
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    cache_rows = [(f"c{i:04d}", f"n{i}", round(rnd.uniform(-0.05, 0.05), 4), round(rnd.uniform(179.95, 180.0), 4),
                   None, None, None, t0 + dt.timedelta(days=rnd.randint(0, 3))) for i in range(400)]
    cache_rows += [("dup1", "d", 0.01, 179.99, None, None, None, t0), ("dup2", "d", 0.01, 179.99, None, None, None, t0)]
    req_rows = [(i, None, None, None, round(rnd.uniform(-0.06, 0.06), 4), round(rnd.uniform(179.94, 180.0), 4), None)
                for i in range(300)] + [(1000, None, None, None, 0.01, 179.99, None)]
    cache, reqs = cache_df(spark, cache_rows), req_df(spark, req_rows)
    got = {r.request_id: r.cache_id for r in loc.location_nearest(reqs, cache).collect()}
    expected = {}
    for rid, _, _, _, la, lo, _ in req_rows:
        cands = [(((la - c[2]) ** 2 + (lo - c[3]) ** 2), -c[7].timestamp(), c[0]) for c in cache_rows
                 if abs(la - c[2]) < 0.007 and abs(lo - c[3]) < 0.008]
        expected[rid] = min(cands)[2] if cands else None
    assert got == expected
    assert got[1000] == "dup1"


def test_resolve_and_fill(spark):
    t = ts("2024-01-01 00:00:00")
    cache = cache_df(spark, [("a", "10001", 40.0, -74.0, 10001, "US", None, t)])
    reqs = req_df(spark, [
        (1, 10001, None, None, None, None, None), (2, 20002, None, None, None, None, None),
        (3, None, None, "Gotham", None, None, None), (4, None, None, None, 10.0, 10.0, None),
        (5, None, None, None, None, None, None), (6, 20002, None, None, None, None, None),
        (7, None, None, "Nowhere", None, None, None),
    ])
    replies = spark.createDataFrame([
        (2, None, [("Zip Town", 1.0, 2.0, "US", "20002")]), (2, None, [("Zip Town", 1.0, 2.0, "US", "20002")]),
        (6, None, [("Zip Town", 1.0, 2.0, "US", "20002")]),
        (3, (5.0, 6.0), [("Gotham", 5.5, 6.5, None, None)]), (4, None, [("Far", 10.0, 10.0, "XX", None)]),
        (7, None, []),
    ], schemas.GEOCODER_RESPONSES)
    got = {r.request_id: r for r in loc.location_resolve(reqs, cache, replies).collect()}
    assert (got[1].resolved_by, got[1].cache_id, got[1].latitude) == ("cache", "a", 40.0)
    assert (got[2].resolved_by, got[2].latitude, got[2].longitude) == ("geocoder", 1.0, 2.0)
    assert (got[3].resolved_by, got[3].latitude) == ("geocoder", 5.0)
    assert (got[4].resolved_by, got[4].latitude) == ("request", 10.0)
    assert got[5].resolved_by == "none" and got[5].kind == "error"
    assert got[7].resolved_by == "none" and got[7].latitude is None
    fill = {r.location_name: r for r in loc.location_cache_fill(reqs, cache, replies, "2025-01-01 00:00:00").collect()}
    assert set(fill) == {"Zip Town", "Gotham", "Far"}
    assert (fill["Zip Town"].zipcode, fill["Zip Town"].latitude) == (20002, 1.0)
    assert (fill["Gotham"].city_name, fill["Gotham"].latitude, fill["Gotham"].country_code) == ("Gotham", 5.0, None)
    assert (fill["Far"].latitude, fill["Far"].zipcode) == (10.0, None)
    misses = {(r.kind, r.zip, r.q): (r.requests, r.first_request_id) for r in loc.location_cache_misses(reqs, cache).collect()}
    assert misses[("zip", 20002, None)] == (2, 2) and ("zip", 10001, None) not in misses


def test_current_view_ties_to_smallest_id(spark):
    t = ts("2024-01-01 00:00:00")
    cache = cache_df(spark, [("b", "n", 1.0, 1.0, None, None, None, t), ("a", "n", 2.0, 2.0, None, None, None, t),
                             ("c", "n", 3.0, 3.0, None, None, None, ts("2023-01-01 00:00:00"))])
    r = loc.location_cache_current(cache).collect()
    assert [(x.id, x.latitude) for x in r] == [("a", 2.0)]


def test_resolve_text_items(spark):
    t = ts("2024-01-01 00:00:00")
    cache = cache_df(spark, [("a", "Lyon", 45.76, 4.84, 69001, "FR", "Lyon", t),
                             ("b", "near", 1.5001, 2.5001, None, None, None, t)])
    reqs = req_df(spark, [(1, None, None, None, None, None, "Lyon;69001,fr;1.5,2.5;3.0,4.0;Paris;99999999999")])
    got = {r.position: (r.kind, r.resolved_by, r.cache_id, r.latitude) for r in
           loc.location_resolve_text(spark, reqs, cache).collect()}
    assert got == {
        0: ("city", "cache", "a", 45.76), 1: ("zip", "cache", "a", 45.76), 2: ("coord", "cache", "b", 1.5001),
        3: ("coord", "request", None, 3.0), 4: ("city", "none", None, None), 5: ("error", "none", None, None),
    }
