"""Location jobs over ``location_requests``, ``location_cache`` and ``geocoder_responses``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import locations as loc
from ..operators import places
from ..session import checkpoint_root, configure, run_folder
from ..sources.archive import path_exists
from ..tables import read_table
from . import defaults as d


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(configure(spark), root, name)


def location_requests_from_text(spark: SparkSession, root: str) -> DataFrame:
    """Typed location requests from every request's free search text."""
    return loc.location_requests_from_text(spark, _t(spark, root, "location_requests"))


def _iso_codes_sql() -> str | None:
    # The expected-result SQL takes the assigned alpha-2 codes from pytz, a source independent of the
    # JVM list the job uses; without pytz there is no SQL for this query.
    try:
        import pytz
    except ImportError:
        return None
    return ", ".join(f"'{c}'" for c in sorted(pytz.country_names))


_ZIP_RE = r"^([0-9]+)(,([A-Za-z]{2}))?\z"
_DEC_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_CODES = _iso_codes_sql()

LOCATION_REQUESTS_FROM_TEXT_SQL = None if _CODES is None else f"""
WITH items AS (
  SELECT request_id, generate_subscripts(string_split(search, ';'), 1) - 1 AS position,
         unnest(string_split(search, ';')) AS item
  FROM location_requests WHERE search IS NOT NULL),
p AS (
  SELECT *, regexp_matches(item, '{_ZIP_RE}') AS is_zip, regexp_replace(regexp_extract(item, '{_ZIP_RE}', 1), '^0+([0-9])', '\\1') AS digits,
         regexp_extract(item, '{_ZIP_RE}', 3) AS code, string_split(item, ',') AS fields
  FROM items),
q AS (
  SELECT *, CASE WHEN length(digits) <= 10 THEN TRY_CAST(digits AS BIGINT) END AS zv,
         TRY_CAST(fields[1] AS DOUBLE) AS la, TRY_CAST(fields[2] AS DOUBLE) AS lo,
         len(fields) >= 2 AND coalesce(regexp_matches(fields[1], '{_DEC_RE}'), false)
           AND coalesce(regexp_matches(fields[2], '{_DEC_RE}'), false) AS dec2
  FROM p),
r AS (
  SELECT *, is_zip AND zv IS NOT NULL AND zv <= 2147483647 AS zip_ok,
         dec2 AND la BETWEEN -90 AND 90 AND lo BETWEEN -180 AND 180 AS is_coord
  FROM q)
SELECT request_id, position::INT AS position,
       CASE WHEN zip_ok THEN 'zip' WHEN is_zip THEN 'error' WHEN is_coord THEN 'coord' ELSE 'city' END AS kind,
       CASE WHEN zip_ok THEN zv::INT END AS zipcode,
       CASE WHEN zip_ok AND code <> '' AND upper(code) IN ({_CODES}) THEN upper(code) END AS country_code,
       CASE WHEN NOT is_zip AND is_coord THEN la END AS lat,
       CASE WHEN NOT is_zip AND is_coord THEN lo END AS lon,
       CASE WHEN NOT is_zip AND NOT is_coord THEN item END AS city_name
FROM r
"""


def location_requests_from_options(spark: SparkSession, root: str, **defaults) -> DataFrame:
    """Each request's chosen location from its options (and optional defaults)."""
    return loc.location_requests_from_options(_t(spark, root, "location_requests"), **defaults)


LOCATION_REQUESTS_FROM_OPTIONS_SQL = """
SELECT request_id,
       CASE WHEN zip IS NOT NULL THEN 'zip' WHEN q IS NOT NULL THEN 'city'
            WHEN lat IS NOT NULL AND lon IS NOT NULL THEN 'coord' ELSE 'error' END AS kind,
       CASE WHEN zip IS NOT NULL THEN zip END AS zip,
       CASE WHEN zip IS NOT NULL THEN country_code END AS country_code,
       CASE WHEN zip IS NULL THEN q END AS q,
       CASE WHEN zip IS NULL AND q IS NULL AND lon IS NOT NULL THEN lat END AS lat,
       CASE WHEN zip IS NULL AND q IS NULL AND lat IS NOT NULL THEN lon END AS lon
FROM location_requests
"""


def location_cache_current(spark: SparkSession, root: str) -> DataFrame:
    """Newest cache row per location name."""
    return loc.location_cache_current(_t(spark, root, "location_cache"))


LOCATION_CACHE_CURRENT_SQL = """
SELECT id, location_name, latitude, longitude, zipcode, country_code, city_name, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY location_name ORDER BY created_at DESC, id) AS rn FROM location_cache)
WHERE rn = 1
"""

_NEWEST = "row_number() OVER (PARTITION BY {key} ORDER BY created_at DESC, id) AS rn"
_LOOKUP_COLS = "c.id AS cache_id, c.location_name, c.latitude, c.longitude, c.zipcode, c.country_code, c.city_name, c.created_at"


def location_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Newest cache row whose location name equals each request's ``q``."""
    req = _t(spark, root, "location_requests").where(F.col("q").isNotNull())
    return loc.location_by_name(req, _t(spark, root, "location_cache"))


LOCATION_BY_NAME_SQL = f"""
WITH c AS (SELECT * FROM (SELECT *, {_NEWEST.format(key='location_name')} FROM location_cache) WHERE rn = 1)
SELECT r.request_id, {_LOOKUP_COLS}
FROM location_requests r LEFT JOIN c ON c.location_name = r.q WHERE r.q IS NOT NULL
"""


def location_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Newest cache row with each request's city name, else with that location name."""
    req = _t(spark, root, "location_requests").where(F.col("q").isNotNull())
    return loc.location_by_city(req, _t(spark, root, "location_cache"))


LOCATION_BY_CITY_SQL = f"""
WITH y AS (SELECT * FROM (SELECT *, {_NEWEST.format(key='city_name')} FROM location_cache WHERE city_name IS NOT NULL)
           WHERE rn = 1),
n AS (SELECT * FROM (SELECT *, {_NEWEST.format(key='location_name')} FROM location_cache) WHERE rn = 1),
j AS (SELECT r.request_id, y.id AS yid, n.id AS nid FROM location_requests r
      LEFT JOIN y ON y.city_name = r.q LEFT JOIN n ON n.location_name = r.q WHERE r.q IS NOT NULL)
SELECT j.request_id, {_LOOKUP_COLS},
       CASE WHEN yid IS NOT NULL THEN 'city' WHEN nid IS NOT NULL THEN 'name' END AS matched_on
FROM j LEFT JOIN location_cache c ON c.id = coalesce(j.yid, j.nid)
"""


def location_by_zip(spark: SparkSession, root: str) -> DataFrame:
    """Newest cache row with each request's zip, matching the country only when given."""
    req = _t(spark, root, "location_requests").where(F.col("zip").isNotNull())
    return loc.location_by_zip(req, _t(spark, root, "location_cache"))


LOCATION_BY_ZIP_SQL = f"""
WITH m AS (
  SELECT r.request_id, c.id, row_number() OVER (PARTITION BY r.request_id ORDER BY c.created_at DESC, c.id) AS rn
  FROM location_requests r JOIN location_cache c
    ON c.zipcode = r.zip AND (r.country_code IS NULL OR c.country_code = r.country_code)
  WHERE r.zip IS NOT NULL)
SELECT r.request_id, {_LOOKUP_COLS}
FROM location_requests r LEFT JOIN m ON m.request_id = r.request_id AND m.rn = 1
LEFT JOIN location_cache c ON c.id = m.id
WHERE r.zip IS NOT NULL
"""


def location_nearest(spark: SparkSession, root: str) -> DataFrame:
    """Nearest cache row inside the small box around each coordinate request."""
    req = _t(spark, root, "location_requests").where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return loc.location_nearest(req, _t(spark, root, "location_cache"))


LOCATION_NEAREST_SQL = f"""
WITH m AS (
  SELECT r.request_id, c.id, row_number() OVER (PARTITION BY r.request_id
           ORDER BY (r.lat - c.latitude) ^ 2 + (r.lon - c.longitude) ^ 2, c.created_at DESC, c.id) AS rn
  FROM location_requests r JOIN location_cache c
    ON abs(r.lat - c.latitude) < 0.007 AND abs(r.lon - c.longitude) < 0.008
  WHERE r.lat IS NOT NULL AND r.lon IS NOT NULL)
SELECT r.request_id, {_LOOKUP_COLS}
FROM location_requests r LEFT JOIN m ON m.request_id = r.request_id AND m.rn = 1
LEFT JOIN location_cache c ON c.id = m.id
WHERE r.lat IS NOT NULL AND r.lon IS NOT NULL
"""


def _cache(spark: SparkSession, root: str, cache_path: str | None) -> DataFrame:
    """The location cache with the rows that earlier runs added at ``cache_path``."""
    cache = _t(spark, root, "location_cache")
    if cache_path and path_exists(spark, cache_path):
        cache = cache.unionByName(spark.read.schema(schemas.LOCATION_CACHE).parquet(cache_path))
    return cache


def location_resolve(spark: SparkSession, root: str, cache_path: str | None = None,
                     as_of=d.CACHE_FILL_AS_OF) -> DataFrame:
    """Coordinates of every request and how they were found; new cache rows for geocoded misses
    are appended to ``cache_path`` (a new folder by default)."""
    req, cache = _t(spark, root, "location_requests"), _cache(spark, root, cache_path)
    replies = _t(spark, root, "geocoder_responses")
    checkpoint_root(spark)
    # The lookups run once; both the new cache rows and the resolution reuse them.
    hits = loc.cache_hits(loc.location_requests_from_options(req), cache).checkpoint(eager=True)
    loc.location_cache_fill(req, cache, replies, as_of, hits).write.mode("append").parquet(
        cache_path or run_folder(spark, "location-cache")
    )
    return loc.location_resolve(req, cache, replies, hits)


def location_cache_misses(spark: SparkSession, root: str) -> DataFrame:
    """Distinct request locations the cache cannot resolve, with request counts."""
    return loc.location_cache_misses(_t(spark, root, "location_requests"), _t(spark, root, "location_cache"))


def location_cache_fill(spark: SparkSession, root: str, as_of=d.CACHE_FILL_AS_OF,
                        cache_path: str | None = None) -> DataFrame:
    """New cache rows for missed locations from their geocoder replies.

    The rows are appended to ``cache_path`` (a new folder by default), which
    belongs to the cache from then on: another run adds only what is still missing.
    """
    rows = loc.location_cache_fill(
        _t(spark, root, "location_requests"), _cache(spark, root, cache_path),
        _t(spark, root, "geocoder_responses"), as_of,
    )
    checkpoint_root(spark)
    # The lookups run once, for the written and the returned rows alike.
    rows = rows.checkpoint(eager=True)
    rows.write.mode("append").parquet(cache_path or run_folder(spark, "location-cache"))
    return rows


# Each request's lookup: the matched cache id per request of kind zip, city or coord.
_HITS_CTE = f"""
o AS ({LOCATION_REQUESTS_FROM_OPTIONS_SQL}),
zc AS (SELECT * FROM (SELECT *, {_NEWEST.format(key='zipcode')} FROM location_cache WHERE zipcode IS NOT NULL)
       WHERE rn = 1),
zcc AS (SELECT * FROM (SELECT *, {_NEWEST.format(key='zipcode, country_code')} FROM location_cache
                       WHERE zipcode IS NOT NULL AND country_code IS NOT NULL) WHERE rn = 1),
yc AS (SELECT * FROM (SELECT *, {_NEWEST.format(key='city_name')} FROM location_cache WHERE city_name IS NOT NULL)
       WHERE rn = 1),
nc AS (SELECT * FROM (SELECT *, {_NEWEST.format(key='location_name')} FROM location_cache) WHERE rn = 1),
pc AS (SELECT request_id, id FROM (
         SELECT o.request_id, c.id, row_number() OVER (PARTITION BY o.request_id
                  ORDER BY (o.lat - c.latitude) ^ 2 + (o.lon - c.longitude) ^ 2, c.created_at DESC, c.id) AS rn
         FROM o JOIN location_cache c ON abs(o.lat - c.latitude) < 0.007 AND abs(o.lon - c.longitude) < 0.008
         WHERE o.kind = 'coord') WHERE rn = 1),
hits AS (
  SELECT o.request_id, CASE WHEN o.country_code IS NULL THEN a.id ELSE b.id END AS cid FROM o
  LEFT JOIN zc a ON a.zipcode = o.zip LEFT JOIN zcc b ON b.zipcode = o.zip AND b.country_code = o.country_code
  WHERE o.kind = 'zip'
  UNION ALL
  SELECT o.request_id, coalesce(y.id, n.id) FROM o LEFT JOIN yc y ON y.city_name = o.q
  LEFT JOIN nc n ON n.location_name = o.q WHERE o.kind = 'city'
  UNION ALL
  SELECT o.request_id, pc.id FROM o LEFT JOIN pc USING (request_id) WHERE o.kind = 'coord'),
rep AS (SELECT request_id, any_value(forward) AS forward, any_value(results) AS results
        FROM geocoder_responses GROUP BY request_id)
"""

LOCATION_RESOLVE_SQL = f"""
WITH {_HITS_CTE},
j AS (SELECT o.*, c.id AS cache_id, c.latitude AS c_lat, c.longitude AS c_lon, rep.forward, rep.results,
             coalesce(len(rep.results) > 0, false) AS has_results
      FROM o LEFT JOIN hits h USING (request_id) LEFT JOIN location_cache c ON c.id = h.cid
      LEFT JOIN rep USING (request_id))
SELECT request_id, kind,
       CASE WHEN cache_id IS NOT NULL THEN c_lat WHEN kind = 'coord' THEN lat
            WHEN kind = 'zip' AND has_results THEN results[1].lat
            WHEN kind = 'city' AND has_results AND forward IS NOT NULL THEN forward.lat END AS latitude,
       CASE WHEN cache_id IS NOT NULL THEN c_lon WHEN kind = 'coord' THEN lon
            WHEN kind = 'zip' AND has_results THEN results[1].lon
            WHEN kind = 'city' AND has_results AND forward IS NOT NULL THEN forward.lon END AS longitude,
       CASE WHEN cache_id IS NOT NULL THEN 'cache' WHEN kind = 'coord' THEN 'request'
            WHEN (kind = 'zip' AND has_results) OR (kind = 'city' AND has_results AND forward IS NOT NULL)
              THEN 'geocoder' ELSE 'none' END AS resolved_by,
       cache_id
FROM j
"""

LOCATION_CACHE_MISSES_SQL = f"""
WITH {_HITS_CTE}
SELECT kind, zip, country_code, q, lat, lon, count(*) AS requests, min(request_id) AS first_request_id
FROM o LEFT JOIN hits h USING (request_id)
WHERE o.kind <> 'error' AND h.cid IS NULL
GROUP BY kind, zip, country_code, q, lat, lon
"""

# Without the generated id, which is open.
LOCATION_CACHE_FILL_WITHOUT_IDS_SQL = f"""
WITH {_HITS_CTE},
m AS (SELECT o.*, rep.forward, rep.results[1] AS r0 FROM o LEFT JOIN hits h USING (request_id)
      JOIN rep USING (request_id)
      WHERE o.kind <> 'error' AND h.cid IS NULL AND len(rep.results) > 0
        AND (o.kind <> 'city' OR rep.forward IS NOT NULL)),
f AS (SELECT *, row_number() OVER (PARTITION BY kind, zip, country_code, q, lat, lon ORDER BY request_id) AS rn FROM m)
SELECT r0.name AS location_name,
       CASE WHEN kind = 'zip' THEN r0.lat WHEN kind = 'city' THEN forward.lat ELSE lat END AS latitude,
       CASE WHEN kind = 'zip' THEN r0.lon WHEN kind = 'city' THEN forward.lon ELSE lon END AS longitude,
       CASE WHEN kind = 'zip' AND zip <= 2147483647 THEN zip::INT END AS zipcode, r0.country AS country_code,
       CASE WHEN kind = 'city' THEN q END AS city_name, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS created_at
FROM f WHERE rn = 1
"""


def location_resolve_text(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates of every item of every request's search text, found through the cache."""
    return loc.location_resolve_text(spark, _t(spark, root, "location_requests"), _t(spark, root, "location_cache"))


# Text items keyed as 'request_id:position' so the request lookups above apply unchanged.
LOCATION_RESOLVE_TEXT_SQL = None if LOCATION_REQUESTS_FROM_TEXT_SQL is None else f"""
WITH t AS ({LOCATION_REQUESTS_FROM_TEXT_SQL}),
o AS (SELECT request_id::VARCHAR || ':' || position AS request_id, request_id AS rid, position, kind,
             zipcode::BIGINT AS zip, country_code, city_name AS q, lat, lon FROM t),
{_HITS_CTE[_HITS_CTE.index("zc AS ("):]}
SELECT o.rid AS request_id, o.position, o.kind,
       CASE WHEN c.id IS NOT NULL THEN c.latitude WHEN o.kind = 'coord' THEN o.lat END AS latitude,
       CASE WHEN c.id IS NOT NULL THEN c.longitude WHEN o.kind = 'coord' THEN o.lon END AS longitude,
       CASE WHEN c.id IS NOT NULL THEN 'cache' WHEN o.kind = 'coord' THEN 'request' ELSE 'none' END AS resolved_by,
       c.id AS cache_id
FROM o LEFT JOIN hits h USING (request_id) LEFT JOIN location_cache c ON c.id = h.cid
"""


def weather_for_requests(spark: SparkSession, root: str) -> DataFrame:
    """Each request's newest weather near the requested place by then, and whether it is fresh enough."""
    req, obs = _t(spark, root, "location_requests"), _t(spark, root, "weather_obs")
    resolved = loc.location_resolve(req, _t(spark, root, "location_cache"), _t(spark, root, "geocoder_responses"))
    checkpoint_root(spark)
    # Places and times are looked at several times, the lookups behind them run once.
    resolved = resolved.join(req.select("request_id", "requested_at"), "request_id").checkpoint(eager=True)
    return loc.weather_for_requests(resolved, obs)


WEATHER_FOR_REQUESTS_SQL = f"""
WITH v AS ({LOCATION_RESOLVE_SQL}),
q AS (SELECT v.request_id, v.latitude, v.longitude, r.requested_at FROM v JOIN location_requests r USING (request_id)),
m AS (
  SELECT q.request_id, o.id, o.location_name, o.created_at, o.temperature, o.condition,
         row_number() OVER (PARTITION BY q.request_id ORDER BY o.created_at DESC, o.id) AS rn
  FROM q JOIN weather_obs o ON abs(q.latitude - o.latitude) < 0.007 AND abs(q.longitude - o.longitude) < 0.008
    AND o.created_at <= q.requested_at)
SELECT q.request_id, q.latitude, q.longitude, m.id AS observation_id, m.location_name, m.created_at AS observed_at,
       ((epoch_us(q.requested_at) - epoch_us(m.created_at)) // 1000000)::BIGINT AS age_seconds,
       coalesce((epoch_us(q.requested_at) - epoch_us(m.created_at)) // 1000000 < 3600, false) AS fresh,
       m.temperature * 1.8 - 459.67 AS temperature_f, m.condition
FROM q LEFT JOIN m ON m.request_id = q.request_id AND m.rn = 1
"""


def location_places(spark: SparkSession, root: str, history_path: str | None = None) -> DataFrame:
    """One row per physical place behind the cached and recorded names; their joined histories go to ``history_path``."""
    cache, obs = _t(spark, root, "location_cache"), _t(spark, root, "weather_obs")
    checkpoint_root(spark)
    named = places.recorded_names(cache, obs).checkpoint(eager=True)
    place_of = places.places(named).checkpoint(eager=True)
    history_path = history_path or run_folder(spark, "place-history")
    joined = places.joined_history(obs, place_of)
    joined.write.parquet(history_path)
    return places.location_places(named, place_of, spark.read.schema(joined.schema).parquet(history_path))


LOCATION_PLACES_SQL = """
WITH RECURSIVE p AS (SELECT latitude, longitude FROM location_cache UNION SELECT latitude, longitude FROM weather_obs),
links AS (
  SELECT a.latitude AS y, a.longitude AS x, b.latitude AS to_y, b.longitude AS to_x
  FROM p a JOIN p b ON abs(a.latitude - b.latitude) < 0.007 AND abs(a.longitude - b.longitude) < 0.008),
reach AS (
  SELECT latitude AS y, longitude AS x, latitude AS to_y, longitude AS to_x FROM p
  UNION SELECT r.y, r.x, l.to_y, l.to_x FROM reach r JOIN links l ON r.to_y = l.y AND r.to_x = l.x),
place AS (
  SELECT y AS latitude, x AS longitude, to_y, to_x FROM reach
  QUALIFY row_number() OVER (PARTITION BY y, x ORDER BY to_y, to_x) = 1),
c AS (
  SELECT to_y, to_x, list(location_name) AS names, list(DISTINCT zipcode) FILTER (zipcode IS NOT NULL) AS zipcodes, count(*) AS n
  FROM location_cache JOIN place USING (latitude, longitude) GROUP BY ALL),
o AS (
  SELECT to_y, to_x, list(DISTINCT location_name) AS names, count(DISTINCT dt) AS n
  FROM weather_obs JOIN place USING (latitude, longitude) GROUP BY ALL)
SELECT to_y AS latitude, to_x AS longitude, list_sort(list_distinct(list_concat(c.names, o.names))) AS names,
       coalesce(list_sort(c.zipcodes), []) AS zipcodes, coalesce(c.n, 0) AS cache_rows, coalesce(o.n, 0) AS observations
FROM c FULL JOIN o USING (to_y, to_x)
"""
