"""Series, headers and document reports over ``weather_obs``, ``weather_docs`` and ``forecast_docs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.units import kelvin_to_fahrenheit
from ..operators import forecasts, history, observations, precipitation, reports, series
from ..session import configure, run_folder
from ..sources import documents, versioned
from ..sources.archive import read_months
from ..tables import read_table
from .document_sql import ENTRIES_CTE, FLAT_CTE, REASONS, is_object, num, text, whole, int32, ts
from .history_reports import read_history


def _window(spark: SparkSession, root: str, name, server, start_date, end_date) -> DataFrame:
    return history.history_filter(read_history(spark, root), name, server, start_date, end_date)


def history_temperature_series(spark: SparkSession, root: str, name=None, server=None, start_date=None,
                               end_date=None) -> DataFrame:
    """Fahrenheit series of the window, each location at its last row's offset."""
    return series.history_temperature_series(_window(spark, root, name, server, start_date, end_date))


_LAST_OFFSET = f"""
WITH f AS (SELECT * FROM weather_obs),
o AS (SELECT location_name, arg_max(timezone, (created_at, id)) AS utc_offset FROM f GROUP BY location_name)
"""

HISTORY_TEMPERATURE_SERIES_SQL = _LAST_OFFSET + """
SELECT f.location_name, f.created_at AS datetime, o.utc_offset,
       (f.created_at AT TIME ZONE 'UTC') + to_seconds(o.utc_offset) AS local_datetime,
       f.temperature * 1.8 - 459.67 AS value
FROM f JOIN o USING (location_name)
"""


def history_precip_series(spark: SparkSession, root: str, name=None, server=None, start_date=None,
                          end_date=None) -> DataFrame:
    """One-hour precipitation series of the window in inches."""
    return series.history_precip_series(_window(spark, root, name, server, start_date, end_date))


HISTORY_PRECIP_SERIES_SQL = _LAST_OFFSET + """
SELECT f.location_name, f.created_at AS datetime, o.utc_offset,
       (f.created_at AT TIME ZONE 'UTC') + to_seconds(o.utc_offset) AS local_datetime,
       (coalesce(f.rain, 0) + coalesce(f.snow, 0)) / 25.4 AS value
FROM f JOIN o USING (location_name)
"""


def history_tiered(spark: SparkSession, root: str, archive: str, as_of: str, name=None, server=None, start_date=None,
                   end_date=None) -> DataFrame:
    """History rows from the archive folder under ``root`` or the hot table, whichever the start date selects."""
    hot = read_table(configure(spark), root, "weather_obs")
    return history.history_tiered(hot, read_months(spark, f"{root}/{archive}"), as_of, name, server, start_date, end_date)


def history_plots(spark: SparkSession, root: str, archive: str, as_of: str, name=None, server=None, start_date=None,
                  end_date=None) -> DataFrame:
    """Both history series from the tier that the start date selects."""
    return series.history_plots(history_tiered(spark, root, archive, as_of, name, server, start_date, end_date))


def series_headers(spark: SparkSession, root: str, name=None, server=None, start_date=None,
                   end_date=None) -> DataFrame:
    """Temperature and precipitation chart titles per location."""
    return series.series_headers(_window(spark, root, name, server, start_date, end_date))


SERIES_HEADERS_SQL = f"""
WITH f AS (SELECT * FROM weather_obs),
t AS (SELECT location_name, arg_min(temperature, (created_at, id)) AS k FROM f GROUP BY location_name)
SELECT location_name, 0 AS position,
       'Temperature Forecast ' || printf('%.1f', round(k * 1.8 - 459.67, 1)) || ' F / '
         || printf('%.1f', round(k - 273.15, 1)) || ' C'
         AS title, 'F' AS unit FROM t
UNION ALL
SELECT location_name, 1, 'Precipitation Forecast', 'in' FROM t
"""


def _entries(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return documents.forecast_entries(read_table(spark, root, "forecast_docs"))


def forecast_entries(spark: SparkSession, root: str) -> DataFrame:
    """One row per entry of every distinct landed forecast."""
    return _entries(spark, root)


def forecast_temperature_series(spark: SparkSession, root: str) -> DataFrame:
    """Fahrenheit series of every forecast at its city's offset."""
    return series.forecast_temperature_series(_entries(spark, root))


def forecast_precip_series(spark: SparkSession, root: str) -> DataFrame:
    """Three-hour precipitation series of every forecast in inches."""
    return series.forecast_precip_series(_entries(spark, root))


def forecast_plots(spark: SparkSession, root: str) -> DataFrame:
    """Both forecast series of every landed forecast."""
    return series.forecast_plots(_entries(spark, root))


def forecast_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily high/low, precipitation labels, icons and weekday of every forecast."""
    return series.forecast_daily(_entries(spark, root))


def _documents(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return documents.weather_documents(read_table(spark, root, "weather_docs"))


def weather_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every landed current-weather payload as a typed nested document."""
    return _documents(spark, root)


def conditions_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-document temperatures, first condition, local time and place label."""
    return reports.conditions_report(_documents(spark, root))


def observation_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Every parsed document as a 22-column observation with its doc_id."""
    return observations.observation_flatten(_documents(spark, root))


def observation_validate(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Validity and rejection reasons of every landed document.

    The rejected documents (doc_id, landed_at, request, server, payload and
    reasons) are also written to ``quarantine_path`` (a new folder by default).
    """
    docs = read_table(configure(spark), root, "weather_docs")
    checked = observations.validated(documents.weather_documents(docs, keep_payload=True), keep_rejected=True)
    rejected = observations.rejected_documents(checked)
    rejected.write.mode("errorifexists").parquet(quarantine_path or run_folder(spark, "quarantine"))
    return observations.observation_validate(documents.weather_documents(docs))


def observation_nest(spark: SparkSession, root: str) -> DataFrame:
    """Stored observations rebuilt as current-weather documents."""
    return observations.observation_nest(read_history(spark, root))


WEATHER_DOCS_FLAT_SQL = f"WITH {FLAT_CTE} SELECT doc_id, id, dt, created_at, location_name, latitude, longitude, " \
    "condition, temperature, temperature_minimum, temperature_maximum, pressure, humidity, visibility, rain, snow, " \
    "wind_speed, wind_direction, country, sunrise, sunset, timezone, server FROM flat"
OBSERVATION_FLATTEN_SQL = WEATHER_DOCS_FLAT_SQL

OBSERVATION_VALIDATE_SQL = f"""
WITH {FLAT_CTE}
SELECT doc_id, len({REASONS}) = 0 AS valid, {REASONS} AS reasons,
       CASE WHEN visibility >= 0 THEN visibility END AS visibility, CASE WHEN rain >= 0 THEN rain END AS rain,
       CASE WHEN snow >= 0 THEN snow END AS snow
FROM flat
UNION ALL
SELECT doc_id, false, ['payload'], NULL, NULL, NULL FROM weather_docs WHERE NOT {is_object()}
"""

CONDITIONS_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT doc_id, payload FROM weather_docs WHERE {is_object()}),
v AS (SELECT doc_id, {num('$.main.temp')} AS t, {num('$.main.feels_like')} AS fl, {num('$.main.temp_min')} AS tmin,
             {num('$.main.temp_max')} AS tmax, {text('$.weather[0].main')} AS condition,
             {text('$.weather[0].description')} AS description, {ts(whole('$.dt'))} AS dt, {int32('$.timezone')} AS tz,
             {text('$.name')} AS name, {text('$.sys.country')} AS country, {num('$.coord.lat')} AS lat,
             {num('$.coord.lon')} AS lon
      FROM d)
SELECT doc_id, t * 1.8 - 459.67 AS temp_f, fl * 1.8 - 459.67 AS feels_like_f, tmin * 1.8 - 459.67 AS temp_min_f,
       tmax * 1.8 - 459.67 AS temp_max_f, condition, description,
       (dt AT TIME ZONE 'UTC') + to_seconds(tz) AS local_time,
       name || CASE WHEN country IS NOT NULL AND country <> '' THEN ' ' || country ELSE '' END || ' '
         || printf('%.5f', lat) || 'N ' || printf('%.5f', lon) || 'E' AS label
FROM v
"""

FORECAST_ENTRIES_SQL = f"""
WITH {ENTRIES_CTE}
SELECT doc_id, request, position, dt, temp, feels_like, temp_min, temp_max, pressure, humidity, icons, rain_3h,
       snow_3h, timezone, sunrise, sunset
FROM entries
"""

_FORECAST_POINTS = "doc_id, request, dt AS datetime, timezone AS utc_offset, " \
    "(dt AT TIME ZONE 'UTC') + to_seconds(timezone) AS local_datetime"

FORECAST_TEMPERATURE_SERIES_SQL = f"WITH {ENTRIES_CTE} SELECT {_FORECAST_POINTS}, temp * 1.8 - 459.67 AS value FROM entries"
FORECAST_PRECIP_SERIES_SQL = (
    f"WITH {ENTRIES_CTE} SELECT {_FORECAST_POINTS}, (coalesce(rain_3h, 0) + coalesce(snow_3h, 0)) / 25.4 AS value "
    "FROM entries"
)
FORECAST_PLOTS_SQL = f"""
WITH {ENTRIES_CTE}
SELECT 'temperature' AS series, {_FORECAST_POINTS}, temp * 1.8 - 459.67 AS value FROM entries
UNION ALL
SELECT 'precipitation', {_FORECAST_POINTS}, (coalesce(rain_3h, 0) + coalesce(snow_3h, 0)) / 25.4 FROM entries
"""

FORECAST_DAILY_SQL = f"""
WITH {ENTRIES_CTE},
days AS (
  SELECT doc_id, request, ((dt AT TIME ZONE 'UTC') + to_seconds(timezone))::DATE AS date, max(temp_max) AS hi,
         min(temp_min) AS lo, sum(coalesce(rain_3h, 0)) AS rain, sum(coalesce(snow_3h, 0)) AS snow,
         list_sort(list_distinct(flatten(list(icons)))) AS icons
  FROM entries GROUP BY ALL)
SELECT doc_id, request, date, strftime(date, '%a') AS weekday, hi * 1.8 - 459.67 AS high_f, lo * 1.8 - 459.67 AS low_f,
       rain / 25.4 AS rain_in, snow / 25.4 AS snow_in,
       CASE WHEN rain > 0 THEN 'R ' || printf('%.1f', round(rain / 25.4, 1)) || '"' ELSE '' END AS rain_label,
       CASE WHEN snow > 0 THEN 'S ' || printf('%.1f', round(snow / 25.4, 1)) || '"' ELSE '' END AS snow_label, icons
FROM days
"""

OBSERVATION_NEST_SQL = """
SELECT id, {'lon': longitude, 'lat': latitude} AS coord,
       [{'id': 0::BIGINT, 'main': condition, 'description': '', 'icon': ''}] AS weather, '' AS base,
       {'temp': temperature, 'feels_like': temperature, 'temp_min': temperature_minimum,
        'temp_max': temperature_maximum, 'pressure': pressure * 10, 'humidity': humidity::BIGINT} AS main,
       visibility, {'speed': wind_speed, 'deg': wind_direction} AS wind,
       CASE WHEN rain IS NOT NULL THEN {'1h': rain, '3h': NULL::DOUBLE} END AS rain,
       CASE WHEN snow IS NOT NULL THEN {'1h': snow, '3h': NULL::DOUBLE} END AS snow,
       epoch(created_at)::BIGINT AS dt,
       {'country': country, 'sunrise': epoch(sunrise)::BIGINT, 'sunset': epoch(sunset)::BIGINT} AS sys,
       timezone, location_name AS name
FROM weather_obs
"""


def _obj(path: str) -> str:
    return f"json_type(payload, '{path}') = 'OBJECT'"


def _precip_struct(name: str) -> str:
    return (
        f"CASE WHEN {_obj('$.' + name)} THEN {{'1h': coalesce({num(f'$.{name}.\"1h\"')}, {num(f'$.{name}.one_hour')}), "
        f"'3h': coalesce({num(f'$.{name}.\"3h\"')}, {num(f'$.{name}.three_hour')})}} END"
    )


_DOC_TYPES = {
    "coord": "STRUCT(lon DOUBLE, lat DOUBLE)",
    "weather": "STRUCT(id BIGINT, main VARCHAR, description VARCHAR, icon VARCHAR)[]",
    "base": "VARCHAR",
    "main": "STRUCT(temp DOUBLE, feels_like DOUBLE, temp_min DOUBLE, temp_max DOUBLE, pressure DOUBLE, humidity BIGINT)",
    "visibility": "DOUBLE",
    "wind": "STRUCT(speed DOUBLE, deg DOUBLE)",
    "rain": 'STRUCT("1h" DOUBLE, "3h" DOUBLE)',
    "snow": 'STRUCT("1h" DOUBLE, "3h" DOUBLE)',
    "dt": "BIGINT",
    "sys": "STRUCT(country VARCHAR, sunrise BIGINT, sunset BIGINT)",
    "timezone": "INT",
    "name": "VARCHAR",
}

_DOC_VALUES = {
    "coord": f"CASE WHEN {_obj('$.coord')} THEN {{'lon': {num('$.coord.lon')}, 'lat': {num('$.coord.lat')}}} END",
    "weather": (
        "CASE WHEN json_type(payload, '$.weather') = 'ARRAY' THEN from_json(json_extract(payload, '$.weather'), "
        "'[{\"id\":\"BIGINT\",\"main\":\"VARCHAR\",\"description\":\"VARCHAR\",\"icon\":\"VARCHAR\"}]') END"
    ),
    "base": text("$.base"),
    "main": (
        f"CASE WHEN {_obj('$.main')} THEN {{'temp': {num('$.main.temp')}, 'feels_like': {num('$.main.feels_like')}, "
        f"'temp_min': {num('$.main.temp_min')}, 'temp_max': {num('$.main.temp_max')}, "
        f"'pressure': {num('$.main.pressure')}, 'humidity': {whole('$.main.humidity')}}} END"
    ),
    "visibility": num("$.visibility"),
    "wind": f"CASE WHEN {_obj('$.wind')} THEN {{'speed': {num('$.wind.speed')}, 'deg': {num('$.wind.deg')}}} END",
    "rain": _precip_struct("rain"),
    "snow": _precip_struct("snow"),
    "dt": whole("$.dt"),
    "sys": (
        f"CASE WHEN {_obj('$.sys')} THEN {{'country': {text('$.sys.country')}, "
        f"'sunrise': {whole('$.sys.sunrise')}, 'sunset': {whole('$.sys.sunset')}}} END"
    ),
    "timezone": int32("$.timezone"),
    "name": text("$.name"),
}

WEATHER_DOCUMENTS_SQL = (
    "SELECT doc_id, landed_at, request, server, true AS parsed, "
    + ", ".join(f"({v})::{_DOC_TYPES[k]} AS {k}" for k, v in _DOC_VALUES.items())
    + f" FROM (SELECT * FROM weather_docs WHERE {is_object()})"
    + " UNION ALL SELECT doc_id, landed_at, request, server, false, "
    + ", ".join(f"NULL::{t}" for t in _DOC_TYPES.values())
    + f" FROM weather_docs WHERE NOT {is_object()}"
)


def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How far temperature forecasts were off, for each location and number of days ahead."""
    return forecasts.forecast_accuracy(_entries(spark, root), read_table(spark, root, "weather_obs"))


FORECAST_ACCURACY_SQL = f"""
WITH {ENTRIES_CTE},
e AS (SELECT doc_id, request, position, epoch(dt)::BIGINT AS t, temp FROM entries WHERE dt IS NOT NULL AND temp IS NOT NULL),
d AS (SELECT *, ((t - min(t) OVER (PARTITION BY doc_id)) // 86400)::INT AS days_ahead FROM e),
m AS (
  SELECT d.*, o.temperature, row_number() OVER (PARTITION BY doc_id, position ORDER BY abs(o.dt - t), o.dt, o.id) AS rn
  FROM d LEFT JOIN weather_obs o ON o.location_name = d.request AND o.dt BETWEEN t - 5400 AND t + 5400)
SELECT request AS location_name, days_ahead, count(*) AS entries, count(temperature) AS matched,
       avg((temp - temperature) * 1.8) AS mean_error_f, avg(abs((temp - temperature) * 1.8)) AS mean_abs_error_f
FROM m WHERE rn = 1 GROUP BY 1, 2
"""


def forecast_correction(spark: SparkSession, root: str, cut: str = "2024-07-01 00:00:00", out: str | None = None) -> DataFrame:
    """Temperature forecasts from ``cut`` on, corrected by what earlier ones and their observations taught.

    What was learned stays in ``<out>/correction`` (a new folder by default) as a
    versioned table; :func:`wxspark.operators.forecasts.correct_forecasts`
    applies it to new forecasts. ``<out>/errors`` has the mean errors before and after.
    """
    out = out or run_folder(spark, "forecast-correction")
    entries, obs = _entries(spark, root), read_table(spark, root, "weather_obs")
    limit = F.lit(cut).cast("timestamp")
    versioned.replace(forecasts.learn_correction(entries.where(F.col("dt") < limit), obs.where(F.timestamp_seconds("dt") < limit)), f"{out}/correction")
    correction = versioned.read_current(spark, f"{out}/correction", forecasts.CORRECTION)
    later = forecasts.correct_forecasts(forecasts.forecast_temperatures(entries.where(F.col("dt") >= limit)), correction)
    forecasts.correction_errors(later, obs).write.mode("overwrite").parquet(f"{out}/errors")
    values = [kelvin_to_fahrenheit(F.col(c)).alias(name) for c, name in (("temp", "forecast_f"), ("corrected", "corrected_f"))]
    return later.select("doc_id", "position", "location_name", F.timestamp_seconds("dt").alias("dt"), *values)


def precip_events(spark: SparkSession, root: str) -> DataFrame:
    """Every spell of rain or snow in the history, with its length and amount."""
    return precipitation.precip_events(read_table(configure(spark), root, "weather_obs"))


PRECIP_EVENTS_SQL = """
WITH o AS (SELECT *, row_number() OVER (PARTITION BY location_name, dt ORDER BY id) AS rn FROM weather_obs),
w AS (SELECT location_name, dt::BIGINT AS dt, greatest(coalesce(rain, 0), 0) + greatest(coalesce(snow, 0), 0) AS amount FROM o WHERE rn = 1),
p AS (SELECT *, dt - lag(dt) OVER (PARTITION BY location_name ORDER BY dt) AS since FROM w WHERE amount > 0),
e AS (SELECT *, count(*) FILTER (WHERE since IS NULL OR since > 3600) OVER (PARTITION BY location_name ORDER BY dt) AS event FROM p)
SELECT location_name, to_timestamp(min(dt) - 3600) AS started_at, to_timestamp(max(dt)) AS ended_at, count(*) AS observations,
       sum(CASE WHEN since <= 3600 THEN amount * since / 3600 ELSE amount END) / 25.4 AS total_in
FROM e GROUP BY location_name, event
"""
