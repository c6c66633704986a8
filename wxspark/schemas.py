"""Fixed schemas (Spark DDL strings) of every table and landed document the jobs read.

Schemas are never inferred: each read passes one of these, so a change in a
landed file cannot silently change a column type.
"""

from __future__ import annotations


# The 22 observation columns, in storage order.
OBS_DDL = (
    "id string, dt int, created_at timestamp, location_name string, latitude double, "
    "longitude double, condition string, temperature double, temperature_minimum double, "
    "temperature_maximum double, pressure double, humidity int, visibility double, rain double, "
    "snow double, wind_speed double, wind_direction double, country string, sunrise timestamp, "
    "sunset timestamp, timezone int, server string"
)
OBS = OBS_DDL
OBS_COLUMNS = [part.split()[0] for part in OBS_DDL.split(", ")]

# Observation columns that may hold nulls; every other one is required.
OBS_OPTIONAL = ["visibility", "rain", "snow", "wind_direction"]
OBS_REQUIRED = [c for c in OBS_COLUMNS if c not in OBS_OPTIONAL]

# Precipitation amounts arrive under two spellings of the same keys.
_PRECIP_IN = "struct<`1h`:double, `3h`:double, one_hour:double, three_hour:double>"
PRECIP_OUT = "struct<`1h`:double, `3h`:double>"
WEATHER_LIST = "array<struct<id:bigint, main:string, description:string, icon:string>>"

# Current-weather payload as landed.
WEATHER_PAYLOAD_DDL = (
    "coord struct<lon:double, lat:double>, "
    f"weather {WEATHER_LIST}, base string, "
    "main struct<temp:double, feels_like:double, temp_min:double, temp_max:double, "
    "pressure:double, humidity:bigint>, "
    "visibility double, wind struct<speed:double, deg:double>, "
    f"rain {_PRECIP_IN}, snow {_PRECIP_IN}, "
    "dt bigint, sys struct<country:string, sunrise:bigint, sunset:bigint>, timezone int, name string"
)
WEATHER_PAYLOAD = WEATHER_PAYLOAD_DDL

# Parsed current-weather document columns (after the precipitation spellings merge).
WEATHER_DOC_COLUMNS = [
    "coord", "weather", "base", "main", "visibility", "wind", "rain", "snow", "dt", "sys",
    "timezone", "name",
]

# Forecast payload as landed: a list of three-hour entries and the city.
FORECAST_PAYLOAD_DDL = (
    "list array<struct<dt:bigint, "
    "main:struct<temp:double, feels_like:double, temp_min:double, temp_max:double, "
    "pressure:double, sea_level:double, grnd_level:double, humidity:bigint>, "
    f"weather:{WEATHER_LIST}, rain:{_PRECIP_IN}, snow:{_PRECIP_IN}>>, "
    "city struct<id:bigint, name:string, timezone:int, sunrise:bigint, sunset:bigint>"
)
FORECAST_PAYLOAD = FORECAST_PAYLOAD_DDL

WEATHER_DOCS = "doc_id bigint, landed_at timestamp, request string, server string, payload string"
FORECAST_DOCS = "doc_id bigint, landed_at timestamp, request string, payload string"
HISTORY_IMPORTS = "file_name string, landed_at timestamp, body string"
LOCATION_REQUESTS = (
    "request_id bigint, requested_at timestamp, zip bigint, country_code string, q string, "
    "lat double, lon double, search string"
)
GEOCODER_RESPONSES = (
    "request_id bigint, forward struct<lat:double, lon:double>, "
    "results array<struct<name:string, lat:double, lon:double, country:string, zip:string>>"
)
LOCATION_CACHE_DDL = (
    "id string, location_name string, latitude double, longitude double, zipcode int, "
    "country_code string, city_name string, created_at timestamp"
)
LOCATION_CACHE = LOCATION_CACHE_DDL
LOCATION_CACHE_COLUMNS = [part.split()[0] for part in LOCATION_CACHE_DDL.split(", ")]

MANIFEST_DDL = (
    "s3_key string, etag string, s3_timestamp bigint, s3_size bigint, has_local boolean, "
    "has_remote boolean"
)
MANIFEST = MANIFEST_DDL
MANIFEST_COLUMNS = [part.split()[0] for part in MANIFEST_DDL.split(", ")]
LISTING = "key string, etag string, timestamp bigint, size bigint"
TRACKED_LOCATIONS = "location_name string, added_at timestamp"
USERS = "email string, created_at timestamp, deleted_at timestamp"

# Table name -> schema for every table a job may read from a folder of tables.
TABLES = {
    "weather_obs": OBS,
    "weather_docs": WEATHER_DOCS,
    "forecast_docs": FORECAST_DOCS,
    "history_imports": HISTORY_IMPORTS,
    "location_requests": LOCATION_REQUESTS,
    "geocoder_responses": GEOCODER_RESPONSES,
    "location_cache": LOCATION_CACHE,
    "file_manifest": MANIFEST,
    "local_files": LISTING,
    "remote_listing": LISTING,
    "authorized_users": USERS,
    "collector_log": WEATHER_DOCS,
    "tracked_locations": TRACKED_LOCATIONS,
}
