"""Streaming jobs over the landed document tables, run until every landed row is processed.

The landing table is read as a file stream (``availableNow``), so the same
job runs continuously on a landing folder by switching the trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import configure, run_folder
from ..sources.archive import archive_scan
from ..streaming import board, record, throttle
from ..tables import read_table, table_path
from .document_sql import ENTRIES_CTE, FLAT_CTE, REASONS, WINNERS_CTE, is_object, text, throttle_sql, whole
from .history_reports import OBS_SELECT


def _landing(root: str, name: str) -> str:
    # A glob matching the table's file, so the file source treats it as a landing set.
    path = table_path(root, name)
    return path[:-1] + "[" + path[-1] + "]"


def stream_record(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Record the landed current-weather documents into a history table; return the history."""
    return _recorded(spark, root, work, None)


def stream_record_tracked(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """As ``stream_record``, but for the locations of the tracked list only; return the history."""
    return _recorded(spark, root, work, read_table(configure(spark), root, "tracked_locations"))


def _recorded(spark: SparkSession, root: str, work: str | None, tracked: DataFrame | None) -> DataFrame:
    configure(spark)
    work = work or run_folder(spark, "record")
    q = record.stream_record(spark, _landing(root, "weather_docs"), f"{work}/history", f"{work}/quarantine",
                             f"{work}/checkpoint", tracked=tracked)
    q.awaitTermination()
    return archive_scan(spark, f"{work}/history")


def stream_throttle(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Current-weather documents admitted at most once per hour of event time per location."""
    configure(spark)
    work = work or run_folder(spark, "throttle")
    q = throttle.stream_throttle(spark, _landing(root, "weather_docs"), f"{work}/admitted", f"{work}/checkpoint")
    q.awaitTermination()
    out = throttle.read_admitted(spark, f"{work}/admitted", "location")
    return out.select("doc_id", "location", F.col("event_time").alias("dt"), "landed_at")


def stream_forecast_throttle(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Forecasts admitted at most once per hour of forecast time per request label."""
    configure(spark)
    work = work or run_folder(spark, "forecast-throttle")
    q = throttle.stream_forecast_throttle(spark, _landing(root, "forecast_docs"), f"{work}/admitted",
                                          f"{work}/checkpoint")
    q.awaitTermination()
    out = throttle.read_admitted(spark, f"{work}/admitted", "request")
    return out.select("doc_id", "request", F.col("event_time").alias("first_dt"), "landed_at")


def stream_weather_board(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Newest conditions and the newest forecast's first day of every location, from both landed feeds."""
    configure(spark)
    work = work or run_folder(spark, "weather-board")
    feeds = board.stream_weather_board(spark, _landing(root, "weather_docs"), _landing(root, "forecast_docs"), f"{work}/board",
                                       f"{work}/checkpoint")
    for feed in feeds:
        feed.awaitTermination()
    return board.read_board(spark, f"{work}/board")


STREAM_RECORD_SQL = f"WITH {WINNERS_CTE} SELECT {OBS_SELECT} FROM winners"

STREAM_RECORD_TRACKED_SQL = (
    f"WITH {WINNERS_CTE} SELECT {OBS_SELECT} FROM winners WHERE location_name IN (SELECT location_name FROM tracked_locations)"
)

STREAM_THROTTLE_SQL = throttle_sql(
    f"SELECT doc_id, landed_at, coalesce(request, {text('$.name')}) AS location, {whole('$.dt')} AS event_time "
    f"FROM weather_docs WHERE {is_object()} AND {whole('$.dt')} IS NOT NULL",
    "location",
    "dt",
)

STREAM_FORECAST_THROTTLE_SQL = throttle_sql(
    f"SELECT doc_id, landed_at, request, {whole('$.list[0].dt')} AS event_time FROM forecast_docs "
    f"WHERE {is_object()} AND {whole('$.list[0].dt')} IS NOT NULL",
    "request",
    "first_dt",
)

STREAM_WEATHER_BOARD_SQL = f"""
WITH {FLAT_CTE}, {ENTRIES_CTE},
c AS (
  SELECT location_name, created_at AS observed_at, temperature * 1.8 - 459.67 AS temperature_f, condition
  FROM flat WHERE len({REASONS}) = 0 QUALIFY row_number() OVER (PARTITION BY location_name ORDER BY dt DESC, doc_id) = 1),
days AS (
  SELECT doc_id, request, ((dt AT TIME ZONE 'UTC') + to_seconds(timezone))::DATE AS date, min(dt) AS start,
         max(temp_max) * 1.8 - 459.67 AS high_f, min(temp_min) * 1.8 - 459.67 AS low_f
  FROM entries GROUP BY 1, 2, 3 HAVING date IS NOT NULL QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY date) = 1),
f AS (
  SELECT request AS location_name, date AS forecast_date, high_f, low_f
  FROM days JOIN (SELECT DISTINCT doc_id, landed_at FROM forecast_docs) USING (doc_id)
  QUALIFY row_number() OVER (PARTITION BY request ORDER BY start DESC, landed_at DESC, doc_id) = 1)
SELECT location_name, observed_at, temperature_f, condition, forecast_date, high_f, low_f FROM c FULL JOIN f USING (location_name)
"""
