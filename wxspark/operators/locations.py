"""Location requests and their resolution through the append-only location cache.

Each lookup returns exactly one row per request (nulls on a miss). The cache
is first cut to its newest row per lookup key with a partial aggregate, so a
name repeated on many cache rows never becomes one large group in a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.countries import country_code_or_null
from ..functions.text import uuid_from
from ..functions.units import kelvin_to_fahrenheit
from .asof import newest_before

# Candidate box of the nearest-location lookup, in plain degrees (strict bounds).
NEAREST_LAT_BOX = 0.007
NEAREST_LON_BOX = 0.008
# Grid cell for the nearest-location join; must exceed both box sizes.
GRID_CELL = 0.01

INT_MAX = 2**31 - 1
LOOKUP_COLUMNS = ["cache_id", *schemas.LOCATION_CACHE_COLUMNS[1:]]
OPTION_COLUMNS = ["kind", "zip", "country_code", "q", "lat", "lon"]
# Columns identifying one request (or one item of a request) in the lookups.
KEYS = tuple[str, ...] | list[str]


# ---------------------------------------------------------------- requests


def _choice(kind: str, zip_=None, cc=None, q=None, lat=None, lon=None) -> Column:
    def lit_or(col, typ):
        return col if isinstance(col, Column) else F.lit(col).cast(typ)

    return F.struct(
        F.lit(kind).alias("kind"),
        lit_or(zip_, "bigint").alias("zip"),
        lit_or(cc, "string").alias("country_code"),
        lit_or(q, "string").alias("q"),
        lit_or(lat, "double").alias("lat"),
        lit_or(lon, "double").alias("lon"),
    )


def location_requests_from_options(
    requests: DataFrame,
    default_zip: int | None = None,
    default_country_code: str | None = None,
    default_q: str | None = None,
    default_lat: float | None = None,
    default_lon: float | None = None,
) -> DataFrame:
    """Each request's location: its zip (with its own country), else ``q``, else both
    coordinates, else the same from the defaults, else kind 'error'.

    A request's zip never takes the default country; ``lat`` without ``lon`` does not count.
    """
    c = F.col
    if default_zip is not None:
        fallback = _choice("zip", default_zip, default_country_code)
    elif default_q is not None:
        fallback = _choice("city", q=default_q)
    elif default_lat is not None and default_lon is not None:
        fallback = _choice("coord", lat=default_lat, lon=default_lon)
    else:
        fallback = _choice("error")
    picked = (
        F.when(c("zip").isNotNull(), _choice("zip", c("zip"), c("country_code")))
        .when(c("q").isNotNull(), _choice("city", q=c("q")))
        .when(c("lat").isNotNull() & c("lon").isNotNull(), _choice("coord", lat=c("lat"), lon=c("lon")))
        .otherwise(fallback)
    )
    return requests.select("request_id", picked.alias("_o")).select(
        "request_id", *[F.col("_o")[k].alias(k) for k in OPTION_COLUMNS]
    )


# Zip items: digits, optionally a comma and a two-letter country code.
_ZIP_ITEM = r"^([0-9]+)(,([A-Za-z]{2}))?\z"
# A plain decimal number without spaces.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def location_requests_from_text(spark: SparkSession, requests: DataFrame) -> DataFrame:
    """Typed requests from free search text; ``;`` lists give one row per item (0-based position).

    An item of digits (optionally ``,CC``) is a zip; else two leading comma fields
    that are plain decimals within latitude/longitude ranges are coordinates;
    anything else is a city. Items are not trimmed.
    """
    items = requests.where(F.col("search").isNotNull()).select(
        "request_id", F.posexplode(F.split(F.col("search"), ";", -1)).alias("position", "item")
    )
    item = F.col("item")
    is_zip = item.rlike(_ZIP_ITEM)
    digits = F.regexp_replace(F.regexp_extract(item, _ZIP_ITEM, 1), "^0+(?=[0-9])", "")
    zip_value = F.when(F.length(digits) <= 10, digits.try_cast("bigint"))
    zip_ok = zip_value.isNotNull() & (zip_value <= INT_MAX)
    code = F.regexp_extract(item, _ZIP_ITEM, 3)
    fields = F.split(item, ",", -1)
    f0, f1 = F.get(fields, 0), F.get(fields, 1)
    lat, lon = f0.try_cast("double"), f1.try_cast("double")
    is_coord = (
        (F.size(fields) >= 2)
        & f0.rlike(_DECIMAL)
        & f1.rlike(_DECIMAL)
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
    )
    kind = (
        F.when(is_zip & zip_ok, "zip").when(is_zip, "error").when(is_coord, "coord").otherwise("city")
    )
    return items.select(
        "request_id",
        F.col("position").cast("int").alias("position"),
        kind.alias("kind"),
        F.when(is_zip & zip_ok, zip_value.cast("int")).alias("zipcode"),
        F.when(is_zip & zip_ok & (code != ""), country_code_or_null(spark, code)).alias("country_code"),
        F.when(~is_zip & is_coord, lat).alias("lat"),
        F.when(~is_zip & is_coord, lon).alias("lon"),
        F.when(~is_zip & ~is_coord, item).alias("city_name"),
    )


# ---------------------------------------------------------------- cache views


def _newest_packed(cache: DataFrame) -> Column:
    """A struct whose minimum is the newest row (ties to the smallest id), carrying the row."""
    return F.struct(
        (-F.unix_micros("created_at")).alias("_age"),
        F.col("id").alias("_id"),
        *[F.col(c) for c in schemas.LOCATION_CACHE_COLUMNS],
    )


def newest_per(cache: DataFrame, keys: list[str]) -> DataFrame:
    """The newest cache row per ``keys`` (ties to the smallest id), whole and unmixed."""
    picked = cache.groupBy(*keys).agg(F.min(_newest_packed(cache)).alias("_w"))
    return picked.select(*[F.col("_w")[c].alias(c) for c in schemas.LOCATION_CACHE_COLUMNS])


def location_cache_current(cache: DataFrame) -> DataFrame:
    """The current view of the cache: newest row per location name."""
    return newest_per(cache, ["location_name"])


def _as_lookup(df: DataFrame, prefix: str) -> list[Column]:
    return [
        F.col(f"{prefix}id").alias("cache_id"),
        *[F.col(f"{prefix}{c}").alias(c) for c in schemas.LOCATION_CACHE_COLUMNS[1:]],
    ]


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in df.columns])


def location_by_name(requests: DataFrame, cache: DataFrame, text: str = "q", keys: KEYS = ("request_id",)) -> DataFrame:
    """Per request: the newest cache row whose ``location_name`` equals the request text."""
    current = _prefixed(location_cache_current(cache), "c_")
    joined = requests.select(*keys, text).join(current, F.col(text) == F.col("c_location_name"), "left")
    return joined.select(*keys, *_as_lookup(joined, "c_"))


def location_by_city(requests: DataFrame, cache: DataFrame, text: str = "q", keys: KEYS = ("request_id",)) -> DataFrame:
    """Per request: the newest row with that ``city_name``, else the newest with that
    ``location_name``; the winning row is returned whole, with ``matched_on``."""
    by_city = _prefixed(newest_per(cache.where(F.col("city_name").isNotNull()), ["city_name"]), "y_")
    by_name = _prefixed(location_cache_current(cache), "n_")
    joined = (
        requests.select(*keys, text)
        .join(by_city, F.col(text) == F.col("y_city_name"), "left")
        .join(by_name, F.col(text) == F.col("n_location_name"), "left")
    )
    city_hit = F.col("y_id").isNotNull()
    cols = []
    for c in schemas.LOCATION_CACHE_COLUMNS:
        out = "cache_id" if c == "id" else c
        cols.append(F.when(city_hit, F.col(f"y_{c}")).otherwise(F.col(f"n_{c}")).alias(out))
    matched = F.when(city_hit, "city").when(F.col("n_id").isNotNull(), "name")
    return joined.select(*keys, *cols, matched.alias("matched_on"))


def location_by_zip(requests: DataFrame, cache: DataFrame, keys: KEYS = ("request_id",)) -> DataFrame:
    """Per request: the newest row with its zip, matching the country only when the request gives one.

    Country codes compare exactly ('us' does not match 'US').
    """
    zipped = cache.where(F.col("zipcode").isNotNull())
    any_country = _prefixed(newest_per(zipped, ["zipcode"]), "c_")
    per_country = _prefixed(newest_per(zipped.where(F.col("country_code").isNotNull()), ["zipcode", "country_code"]), "c_")
    req = requests.select(*keys, "zip", "country_code")
    without_cc = req.where(F.col("country_code").isNull()).join(
        any_country, F.col("zip") == F.col("c_zipcode").cast("bigint"), "left"
    )
    with_cc = req.where(F.col("country_code").isNotNull()).join(
        per_country,
        (F.col("zip") == F.col("c_zipcode").cast("bigint")) & (F.col("country_code") == F.col("c_country_code")),
        "left",
    )
    return without_cc.select(*keys, *_as_lookup(without_cc, "c_")).unionByName(
        with_cc.select(*keys, *_as_lookup(with_cc, "c_"))
    )


def _cell(x: Column) -> Column:
    return F.floor(x / GRID_CELL).cast("bigint")


def grid_pairs(points: DataFrame, places: DataFrame) -> DataFrame:
    """Each (lat, lon) of ``points`` with every row of ``places`` whose ``latitude`` and ``longitude`` lie in the box around it.

    The range condition runs as an equi-join on 0.01-degree grid cells: each
    point is sent to its 3x3 neighbouring cells, places to their own cell, and
    the exact box is applied to the pairs that share a cell.
    """
    offsets = F.array(*[F.struct(F.lit(i).alias("di"), F.lit(j).alias("dj")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    probes = points.select("lat", "lon", F.explode(offsets).alias("_d")).select(
        "lat", "lon", (_cell(F.col("lat")) + F.col("_d")["di"]).alias("_cy"), (_cell(F.col("lon")) + F.col("_d")["dj"]).alias("_cx")
    )
    cells = places.withColumn("_cy", _cell(F.col("latitude"))).withColumn("_cx", _cell(F.col("longitude")))
    box = (F.abs(F.col("lat") - F.col("latitude")) < NEAREST_LAT_BOX) & (F.abs(F.col("lon") - F.col("longitude")) < NEAREST_LON_BOX)
    return probes.join(cells, ["_cy", "_cx"]).where(box).drop("_cy", "_cx")


def location_nearest(requests: DataFrame, cache: DataFrame, keys: KEYS = ("request_id",)) -> DataFrame:
    """Per coordinate request: the nearest cache row with ``|dlat| < 0.007`` and ``|dlon| < 0.008``.

    Ties go to the newest row, then the smallest id.
    """
    req = requests.select(*keys, "lat", "lon")
    points = req.select("lat", "lon").distinct()
    # Of rows at one point only the newest can win, so repeats don't multiply the pairs.
    pairs = grid_pairs(points, newest_per(cache, ["latitude", "longitude"]))
    dlat = F.col("lat") - F.col("latitude")
    dlon = F.col("lon") - F.col("longitude")
    packed = F.struct(
        (dlat * dlat + dlon * dlon).alias("_d2"),
        (-F.unix_micros("created_at")).alias("_age"),
        F.col("id").alias("_id"),
        *[F.col(c).alias(f"c_{c}") for c in schemas.LOCATION_CACHE_COLUMNS],
    )
    best = pairs.groupBy("lat", "lon").agg(F.min(packed).alias("_w")).select(
        "lat", "lon", *[F.col("_w")[f"c_{c}"].alias(f"c_{c}") for c in schemas.LOCATION_CACHE_COLUMNS]
    )
    joined = req.join(best, ["lat", "lon"], "left")
    return joined.select(*keys, *_as_lookup(joined, "c_"))


# ---------------------------------------------------------------- resolution


def cache_hits(options: DataFrame, cache: DataFrame, keys: KEYS = ("request_id",)) -> DataFrame:
    """``<keys>, cache_id, latitude, longitude`` for zip, city and coord requests (nulls on a miss)."""
    zips = location_by_zip(options.where(F.col("kind") == "zip"), cache, keys=keys)
    cities = location_by_city(options.where(F.col("kind") == "city"), cache, keys=keys).drop("matched_on")
    coords = location_nearest(options.where(F.col("kind") == "coord"), cache, keys=keys)
    keep = [*keys, "cache_id", "latitude", "longitude"]
    return zips.select(*keep).unionByName(cities.select(*keep)).unionByName(coords.select(*keep))


def distinct_replies(replies: DataFrame) -> DataFrame:
    """One geocoder reply per request (replies repeated for a request are copies)."""
    return replies.dropDuplicates(["request_id"])


def location_resolve(requests: DataFrame, cache: DataFrame, replies: DataFrame,
                     hits: DataFrame | None = None) -> DataFrame:
    """Coordinates per request from the cache, else the geocoder reply, with ``resolved_by``.

    'cache' on a hit; a coordinate miss keeps its own point ('request'); a zip
    miss takes its reply's first result, a city miss its forward point
    ('geocoder'); otherwise null coordinates and 'none'.
    """
    options = location_requests_from_options(requests)
    hits = hits if hits is not None else cache_hits(options, cache)
    rep = distinct_replies(replies).select(
        "request_id", F.col("forward").alias("_fwd"), F.get(F.col("results"), 0).alias("_r0"),
        (F.size("results") > 0).alias("_has_results"),
    )
    j = options.join(hits, "request_id", "left").join(rep, "request_id", "left")
    kind = F.col("kind")
    hit = F.col("cache_id").isNotNull()
    zip_geo = (kind == "zip") & F.coalesce(F.col("_has_results"), F.lit(False))
    city_geo = (kind == "city") & F.coalesce(F.col("_has_results"), F.lit(False)) & F.col("_fwd").isNotNull()
    lat = (
        F.when(hit, F.col("latitude"))
        .when(kind == "coord", F.col("lat"))
        .when(zip_geo, F.col("_r0")["lat"])
        .when(city_geo, F.col("_fwd")["lat"])
    )
    lon = (
        F.when(hit, F.col("longitude"))
        .when(kind == "coord", F.col("lon"))
        .when(zip_geo, F.col("_r0")["lon"])
        .when(city_geo, F.col("_fwd")["lon"])
    )
    by = (
        F.when(hit, "cache").when(kind == "coord", "request").when(zip_geo | city_geo, "geocoder").otherwise("none")
    )
    return j.select("request_id", "kind", lat.alias("latitude"), lon.alias("longitude"), by.alias("resolved_by"),
                    "cache_id")


def _misses(requests: DataFrame, cache: DataFrame, hits: DataFrame | None = None) -> DataFrame:
    options = location_requests_from_options(requests).where(F.col("kind") != "error")
    hits = hits if hits is not None else cache_hits(options, cache)
    return options.join(hits.where(F.col("cache_id").isNotNull()).select("request_id"), "request_id", "left_anti")


def location_cache_misses(requests: DataFrame, cache: DataFrame) -> DataFrame:
    """Distinct request locations the cache cannot resolve, with request counts."""
    return _misses(requests, cache).groupBy(*OPTION_COLUMNS).agg(
        F.count(F.lit(1)).alias("requests"), F.min("request_id").alias("first_request_id")
    )


def location_cache_fill(requests: DataFrame, cache: DataFrame, replies: DataFrame, as_of,
                        hits: DataFrame | None = None) -> DataFrame:
    """New cache rows for missed locations from the first result of their geocoder reply.

    One row per missed (kind, value), from its smallest request id with a usable
    reply; ``created_at`` is ``as_of``. ``id`` is derived from the request's
    location, and one that the cache has already isn't made again: a request can
    miss the row that it led to, say by another spelling of the country.
    """
    rep = distinct_replies(replies).where(F.size("results") > 0).select(
        "request_id", F.col("forward").alias("_fwd"), F.get(F.col("results"), 0).alias("_r0")
    )
    m = _misses(requests, cache, hits).join(rep, "request_id")
    kind = F.col("kind")
    usable = (kind != "city") | F.col("_fwd").isNotNull()
    m = m.where(usable)
    first = m.groupBy(*OPTION_COLUMNS).agg(F.min_by(F.struct("_fwd", "_r0"), F.col("request_id")).alias("_w"))
    created = F.lit(as_of).cast("timestamp")
    lat = F.when(kind == "zip", F.col("_w._r0.lat")).when(kind == "city", F.col("_w._fwd.lat")).otherwise(F.col("lat"))
    lon = F.when(kind == "zip", F.col("_w._r0.lon")).when(kind == "city", F.col("_w._fwd.lon")).otherwise(F.col("lon"))
    rows = first.select(
        uuid_from(kind, F.col("zip"), F.col("country_code"), F.col("q"), F.col("lat"), F.col("lon")).alias("id"),
        F.col("_w._r0.name").alias("location_name"),
        lat.alias("latitude"),
        lon.alias("longitude"),
        F.when((kind == "zip") & (F.col("zip") <= INT_MAX), F.col("zip").cast("int")).alias("zipcode"),
        F.col("_w._r0.country").alias("country_code"),
        F.when(kind == "city", F.col("q")).alias("city_name"),
        created.alias("created_at"),
    )
    return rows.join(cache.select("id"), "id", "left_anti").select(*schemas.LOCATION_CACHE_COLUMNS)


def location_resolve_text(spark: SparkSession, requests: DataFrame, cache: DataFrame) -> DataFrame:
    """Resolve every item of the requests' search texts through the cache.

    One row per (request_id, position) of ``location_requests_from_text``: a hit
    gives the cache row's coordinates ('cache'); a coordinate item that misses
    keeps its own point ('request'); other misses and 'error' items give null
    coordinates ('none').
    """
    items = location_requests_from_text(spark, requests).select(
        "request_id", "position", "kind", F.col("zipcode").cast("bigint").alias("zip"), "country_code",
        F.col("city_name").alias("q"), "lat", "lon",
    )
    keys = ["request_id", "position"]
    hits = cache_hits(items, cache, keys=keys)
    j = items.join(hits, keys, "left")
    hit = F.col("cache_id").isNotNull()
    coord = F.col("kind") == "coord"
    return j.select(
        *keys,
        "kind",
        F.when(hit, F.col("latitude")).when(coord, F.col("lat")).alias("latitude"),
        F.when(hit, F.col("longitude")).when(coord, F.col("lon")).alias("longitude"),
        F.when(hit, "cache").when(coord, "request").otherwise("none").alias("resolved_by"),
        "cache_id",
    )


def weather_for_requests(resolved: DataFrame, obs: DataFrame, fresh_seconds: int = 3600) -> DataFrame:
    """For each resolved request, the newest observation near its place at or before ``requested_at``.

    "Near" is the box of :func:`location_nearest`, around the observation's own
    coordinates. Requests and observations meet at the different positions that
    were observed, of which few lie in one box, and are then joined in time.
    ``fresh`` tells whether the observation is younger than ``fresh_seconds``.
    """
    asked = resolved.select("request_id", F.col("requested_at").alias("at"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    near = grid_pairs(asked.select("lat", "lon").distinct(), obs.select("latitude", "longitude").distinct())
    place = ["latitude", "longitude"]
    seen = obs.select(*place, F.col("created_at").alias("at"), "id", "location_name", "temperature", "condition")
    seen = seen.join(near.select(*place).distinct(), place, "left_semi")
    found = newest_before(seen, asked.join(near, ["lat", "lon"]).drop("lat", "lon"), place, tie="id").where("event is not null")
    best = found.groupBy("request_id").agg(F.min_by("event", F.struct(-F.unix_micros("event.at"), "event.id")).alias("event"))
    age = F.floor((F.unix_micros("requested_at") - F.unix_micros("event.at")) / 1_000_000)
    return resolved.join(best, "request_id", "left").select(
        "request_id",
        "latitude",
        "longitude",
        F.col("event.id").alias("observation_id"),
        "event.location_name",
        F.col("event.at").alias("observed_at"),
        age.alias("age_seconds"),
        F.coalesce(age < fresh_seconds, F.lit(False)).alias("fresh"),
        kelvin_to_fahrenheit(F.col("event.temperature")).alias("temperature_f"),
        "event.condition",
    )
