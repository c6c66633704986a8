"""DuckDB SQL fragments for reading landed JSON payloads the way the fixed Spark schemas do.

A field declared as a number takes only JSON numbers (integers for integer
fields); text fields take any scalar's text; anything else reads as null.
"""

from __future__ import annotations


def is_object(col: str = "payload") -> str:
    return f"(CASE WHEN json_valid({col}) THEN json_type({col}) = 'OBJECT' ELSE false END)"


def num(path: str, col: str = "payload") -> str:
    """A double field."""
    return (
        f"(CASE WHEN json_type({col}, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
        f"THEN json_extract({col}, '{path}')::DOUBLE END)"
    )


def whole(path: str, col: str = "payload") -> str:
    """A bigint field."""
    return f"(CASE WHEN json_type({col}, '{path}') IN ('BIGINT', 'UBIGINT') THEN json_extract({col}, '{path}')::BIGINT END)"


def int32(path: str, col: str = "payload") -> str:
    """An int field: an integer within 32 bits, else null."""
    v = whole(path, col)
    return f"(CASE WHEN {v} BETWEEN -2147483648 AND 2147483647 THEN {v}::INT END)"


def text(path: str, col: str = "payload") -> str:
    return f"json_extract_string({col}, '{path}')"


def precip(name: str, key: str, alt: str, col: str = "payload") -> str:
    """An amount under ``key``, or its other spelling ``alt``."""
    return f'coalesce({num(f"$.{name}.\"{key}\"", col)}, {num(f"$.{name}.{alt}", col)})'


def condition(col: str = "payload") -> str:
    """Each weather entry as 'main description ' joined by ', '."""
    entries = f"from_json(json_extract({col}, '$.weather'), '[{{\"main\":\"VARCHAR\",\"description\":\"VARCHAR\"}}]')"
    return (
        f"(CASE WHEN json_type({col}, '$.weather') = 'ARRAY' THEN array_to_string("
        f"list_transform({entries}, lambda x: x.main || ' ' || x.description || ' '), ', ') END)"
    )


def uuid_of(*parts: str) -> str:
    """The library's UUID-shaped id: MD5 of the parts joined by U+0001, as 8-4-4-4-12."""
    h = f"md5(concat_ws(chr(1), {', '.join(parts)}))"
    return (
        f"(substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' || "
        f"substr({h}, 17, 4) || '-' || substr({h}, 21, 12))"
    )


def ts(seconds: str) -> str:
    return f"(CASE WHEN abs({seconds}) <= 9000000000000 THEN to_timestamp({seconds}) END)"


# Flattened observation of every parsed document, plus the raw values validation needs.
FLAT_CTE = f"""
flat_raw AS (
  SELECT doc_id, landed_at, request, server, {whole('$.dt')} AS dt_raw,
         coalesce(request, {text('$.name')}) AS location_name, {whole('$.main.humidity')} AS humidity_raw
  FROM weather_docs WHERE {is_object()}),
flat AS (
  SELECT r.doc_id, r.landed_at, {uuid_of('r.dt_raw::VARCHAR', 'r.location_name', 'r.server')} AS id,
         CASE WHEN r.dt_raw BETWEEN -2147483648 AND 2147483647 THEN r.dt_raw::INT END AS dt,
         {ts('r.dt_raw')} AS created_at, r.location_name,
         {num('$.coord.lat', 'w.payload')} AS latitude, {num('$.coord.lon', 'w.payload')} AS longitude,
         {condition('w.payload')} AS condition,
         {num('$.main.temp', 'w.payload')} AS temperature, {num('$.main.temp_min', 'w.payload')} AS temperature_minimum,
         {num('$.main.temp_max', 'w.payload')} AS temperature_maximum,
         {num('$.main.pressure', 'w.payload')} / 10 AS pressure,
         CASE WHEN r.humidity_raw BETWEEN -2147483648 AND 2147483647 THEN r.humidity_raw::INT END AS humidity,
         {num('$.visibility', 'w.payload')} AS visibility,
         {precip('rain', '1h', 'one_hour', 'w.payload')} AS rain, {precip('snow', '1h', 'one_hour', 'w.payload')} AS snow,
         {num('$.wind.speed', 'w.payload')} AS wind_speed, {num('$.wind.deg', 'w.payload')} AS wind_direction,
         coalesce({text('$.sys.country', 'w.payload')}, '') AS country,
         {ts(whole('$.sys.sunrise', 'w.payload'))} AS sunrise, {ts(whole('$.sys.sunset', 'w.payload'))} AS sunset,
         {int32('$.timezone', 'w.payload')} AS timezone, r.server, r.dt_raw, r.humidity_raw
  FROM flat_raw r JOIN (SELECT DISTINCT doc_id, payload FROM weather_docs) w USING (doc_id))
"""

_REQUIRED = [
    "id", "dt", "created_at", "location_name", "latitude", "longitude", "condition", "temperature",
    "temperature_minimum", "temperature_maximum", "pressure", "humidity", "wind_speed", "country", "sunrise",
    "sunset", "timezone", "server",
]

REASONS = "list_sort(list_distinct(list_filter([" + ", ".join(
    [f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in _REQUIRED]
    + [
        "CASE WHEN latitude < -90 OR latitude > 90 THEN 'latitude' END",
        "CASE WHEN longitude < -180 OR longitude > 180 THEN 'longitude' END",
        "CASE WHEN humidity_raw < 0 OR humidity_raw > 100 THEN 'humidity' END",
        "CASE WHEN abs(timezone) >= 86400 THEN 'timezone' END",
        "CASE WHEN pressure <= 0 THEN 'pressure' END",
        "CASE WHEN temperature < 0 THEN 'temperature' END",
        "CASE WHEN temperature_minimum < 0 THEN 'temperature_minimum' END",
        "CASE WHEN temperature_maximum < 0 THEN 'temperature_maximum' END",
        "CASE WHEN wind_speed < 0 THEN 'wind_speed' END",
        "CASE WHEN dt_raw NOT BETWEEN -2147483648 AND 2147483647 THEN 'dt' END",
    ]
) + "], lambda x: x IS NOT NULL)))"

# Forecast entries of every distinct parsed forecast document.
ENTRIES_CTE = f"""
fd AS (SELECT DISTINCT doc_id, request, payload FROM forecast_docs WHERE {is_object()}),
fe AS (
  SELECT doc_id, request, generate_subscripts(json_extract(payload, '$.list[*]'), 1) - 1 AS position,
         unnest(json_extract(payload, '$.list[*]')) AS e, payload
  FROM fd WHERE json_type(payload, '$.list') = 'ARRAY'),
entries AS (
  SELECT doc_id, request, position::INT AS position, {ts(whole('$.dt', 'e'))} AS dt,
         {num('$.main.temp', 'e')} AS temp, {num('$.main.feels_like', 'e')} AS feels_like,
         {num('$.main.temp_min', 'e')} AS temp_min, {num('$.main.temp_max', 'e')} AS temp_max,
         {num('$.main.pressure', 'e')} AS pressure, {whole('$.main.humidity', 'e')} AS humidity,
         {precip('rain', '3h', 'three_hour', 'e')} AS rain_3h, {precip('snow', '3h', 'three_hour', 'e')} AS snow_3h,
         {int32('$.city.timezone', 'payload')} AS timezone,
         {ts(whole('$.city.sunrise', 'payload'))} AS sunrise, {ts(whole('$.city.sunset', 'payload'))} AS sunset,
         list_transform(from_json(json_extract(e, '$.weather'), '[{{"icon":"VARCHAR"}}]'), lambda x: x.icon) AS icons
  FROM fe)
"""

OBS_FROM_FLAT = (
    "id, dt, created_at, location_name, latitude, longitude, condition, temperature, temperature_minimum, "
    "temperature_maximum, pressure, humidity, CASE WHEN visibility >= 0 THEN visibility END AS visibility, "
    "CASE WHEN rain >= 0 THEN rain END AS rain, CASE WHEN snow >= 0 THEN snow END AS snow, wind_speed, "
    "wind_direction, country, sunrise, sunset, timezone, server"
)

# Accepted documents, one per (dt, location_name): earliest landed_at, then smallest doc_id.
WINNERS_CTE = f"""
{FLAT_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY dt, location_name ORDER BY landed_at, doc_id) AS rn
           FROM flat WHERE len({REASONS}) = 0),
winners AS (SELECT doc_id, {OBS_FROM_FLAT} FROM ranked WHERE rn = 1)
"""


def throttle_sql(events: str, key: str, out: str) -> str:
    """Per-key admission walk in arrival order as a recursive CTE; ``events`` yields
    ``doc_id, landed_at, {key}, event_time``."""
    return f"""
WITH RECURSIVE ev AS (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY landed_at, doc_id) AS rn FROM ({events})),
walk AS (
  SELECT {key}, rn, event_time AS last, true AS admitted FROM ev WHERE rn = 1
  UNION ALL
  SELECT w.{key}, e.rn, CASE WHEN e.event_time >= w.last + 3600 THEN e.event_time ELSE w.last END,
         e.event_time >= w.last + 3600
  FROM walk w JOIN ev e ON e.{key} IS NOT DISTINCT FROM w.{key} AND e.rn = w.rn + 1)
SELECT ev.doc_id, ev.{key}, ev.event_time AS {out}, ev.landed_at FROM walk JOIN ev
  ON ev.{key} IS NOT DISTINCT FROM walk.{key} AND ev.rn = walk.rn WHERE admitted
"""
