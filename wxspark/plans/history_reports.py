"""History reports over ``weather_obs``: filters, counts, pages, tiers and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import aggregates, history
from ..session import configure
from ..sources.archive import archive_scan as scan
from ..tables import read_table, table_path
from . import defaults as d

OBS_SELECT = ", ".join(schemas.OBS_COLUMNS)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The observation history of the folder, in UTC."""
    configure(spark)
    return read_table(spark, root, "weather_obs")


def history_filter(spark: SparkSession, root: str, name=None, server=None, start_date=None,
                   end_date=None) -> DataFrame:
    """Observations of a location/server/date window, unchanged, repeats included."""
    return history.history_filter(read_history(spark, root), name, server, start_date, end_date)


HISTORY_FILTER_SQL = f"SELECT {OBS_SELECT} FROM weather_obs"


def history_count(spark: SparkSession, root: str, name=None, server=None, start_date=None,
                  end_date=None) -> DataFrame:
    """Number of observations in the window."""
    return history.history_count(read_history(spark, root), name=name, server=server, start_date=start_date,
                                 end_date=end_date)


HISTORY_COUNT_SQL = f"SELECT count(*) AS total FROM weather_obs"


def history_recent(spark: SparkSession, root: str, as_of=d.AS_OF, name=None, server=None) -> DataFrame:
    """The default seven-day history view ending at ``as_of`` midnight."""
    return history.history_recent(read_history(spark, root), as_of, name, server)


HISTORY_RECENT_SQL = (
    f"SELECT {OBS_SELECT} FROM weather_obs WHERE created_at >= TIMESTAMPTZ '2024-03-08 00:00:00+00' "
    "AND created_at <= TIMESTAMPTZ '2024-03-15 00:00:00+00'"
)


PAGE_LIMIT = 10


def history_page(spark: SparkSession, root: str, offset=0, limit=PAGE_LIMIT, name=None, server=None,
                 start_date=None, end_date=None) -> DataFrame:
    """One page of the window in time order, with the total count."""
    return history.history_page(read_history(spark, root), offset, limit, name=name, server=server,
                                start_date=start_date, end_date=end_date)


HISTORY_PAGE_SQL = f"""
WITH f AS (SELECT * FROM weather_obs),
p AS (SELECT row_number() OVER (ORDER BY created_at, id) - 1 AS position, * FROM f)
SELECT position, {OBS_SELECT}, 0::BIGINT AS "offset", 10::BIGINT AS "limit", (SELECT count(*) FROM f) AS total
FROM p WHERE position < 10
"""


def archive_page(spark: SparkSession, root: str, offset=0, limit=None, name=None, server=None,
                 start_date=None, end_date=None) -> DataFrame:
    """Archive rows of the window in global time order from ``offset`` on (no default limit)."""
    configure(spark)
    archive = scan(spark, table_path(root, "weather_obs"))
    return history.archive_page(archive, offset, limit, name=name, server=server, start_date=start_date,
                                end_date=end_date)


ARCHIVE_PAGE_SQL = f"""
SELECT * FROM (SELECT row_number() OVER (ORDER BY created_at, id) - 1 AS position, {OBS_SELECT}
               FROM weather_obs)
"""


def archive_read_count(spark: SparkSession, root: str, offset=0, limit=None, name=None,
                       server=None, start_date=None, end_date=None) -> DataFrame:
    """Rows the archive read command reports for the window after offset and limit."""
    configure(spark)
    archive = scan(spark, table_path(root, "weather_obs"))
    return history.archive_read_count(archive, offset, limit, name=name, server=server, start_date=start_date,
                                      end_date=end_date)


ARCHIVE_READ_COUNT_SQL = (
    "SELECT count(*) AS row_count FROM weather_obs"
)


def archive_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Keys held as more than one distinct row, such as copies from two collectors."""
    return history.key_conflicts(read_history(spark, root))


ARCHIVE_KEY_CONFLICTS_SQL = f"""
WITH r AS (SELECT {OBS_SELECT}, count(*) AS copies FROM weather_obs GROUP BY ALL)
SELECT dt, location_name, count(*) AS distinct_rows, sum(copies)::BIGINT AS total_rows,
       list_sort(list_distinct(list(server))) AS servers
FROM r GROUP BY dt, location_name HAVING count(*) >= 2
"""


def lookup_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Stored observations matching the (dt, label) of some landed current-weather document."""
    from ..sources.documents import weather_documents

    obs = read_history(spark, root)
    docs = weather_documents(read_table(spark, root, "weather_docs")).where(F.col("parsed"))
    keys = docs.select(F.col("dt"), F.coalesce("request", "name").alias("location_name"))
    return history.lookup_by_key(obs, keys.where(F.col("dt").isNotNull() & F.col("location_name").isNotNull()))


def schema_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Rows from before the collector column, read without it and backfilled with 'N/A'."""
    obs = read_history(spark, root)
    legacy = obs.where(F.col("server") == "N/A").drop("server")
    current = obs.where(F.col("server") != "N/A")
    return history.schema_backfill(legacy, current)


SCHEMA_BACKFILL_SQL = f"SELECT {OBS_SELECT} FROM weather_obs"


def location_counts(spark: SparkSession, root: str) -> DataFrame:
    """Observations per location, largest first."""
    return aggregates.location_counts(read_history(spark, root))


LOCATION_COUNTS_SQL = (
    "SELECT location_name, count(*) AS count FROM weather_obs GROUP BY location_name "
    "ORDER BY count DESC, location_name"
)


def location_total(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct locations."""
    return aggregates.location_total(read_history(spark, root))


LOCATION_TOTAL_SQL = "SELECT count(DISTINCT location_name) AS total FROM weather_obs"


def location_total_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct locations (HyperLogLog++, about 1% error)."""
    return aggregates.location_total_approx(read_history(spark, root))


def frequent_locations(spark: SparkSession, root: str, threshold=aggregates.DEFAULT_FREQUENT_THRESHOLD) -> DataFrame:
    """Locations with more than ``threshold`` observations, by name."""
    return aggregates.frequent_locations(read_history(spark, root), threshold)


FREQUENT_LOCATIONS_SQL = (
    "SELECT location_name, count(*) AS count FROM weather_obs GROUP BY location_name HAVING count(*) > 100 "
    "ORDER BY location_name"
)


def monthly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Observations per UTC month."""
    return aggregates.monthly_counts(read_history(spark, root))


MONTHLY_COUNTS_SQL = """
SELECT year(created_at AT TIME ZONE 'UTC')::INT AS year, month(created_at AT TIME ZONE 'UTC')::INT AS month,
       count(*) AS count
FROM weather_obs GROUP BY 1, 2 ORDER BY 1, 2
"""


def series_extent(spark: SparkSession, root: str) -> DataFrame:
    """Chart axis extent of each location's temperature series."""
    return aggregates.series_extent(read_history(spark, root))


SERIES_EXTENT_SQL = """
WITH a AS (SELECT location_name, min(created_at) AS first_time, max(created_at) AS last_time,
                  min(temperature * 1.8 - 459.67) AS lo, max(temperature * 1.8 - 459.67) AS hi
           FROM weather_obs GROUP BY location_name)
SELECT location_name, first_time, last_time, lo - 0.1 * abs(lo) AS y_min, hi + 0.1 * abs(hi) AS y_max FROM a
"""


def location_page(spark: SparkSession, root: str, offset=0, limit=10) -> DataFrame:
    """One page of per-location counts with the number of distinct locations."""
    return aggregates.location_page(read_history(spark, root), offset, limit)


LOCATION_PAGE_SQL = """
WITH c AS (SELECT location_name, count(*) AS count FROM weather_obs GROUP BY location_name),
p AS (SELECT row_number() OVER (ORDER BY count DESC, location_name) - 1 AS position, * FROM c)
SELECT position, location_name, count, 0::BIGINT AS "offset", 10::BIGINT AS "limit",
       (SELECT count(*) FROM c) AS total
FROM p WHERE position < 10
"""

LOOKUP_BY_KEY_SQL = f"""
WITH k AS (
  SELECT DISTINCT TRY_CAST(json_extract(payload, '$.dt') AS BIGINT) AS dt,
         coalesce(request, json_extract_string(payload, '$.name')) AS name
  FROM weather_docs WHERE json_valid(payload) AND json_type(payload) = 'OBJECT')
SELECT {OBS_SELECT} FROM weather_obs o
WHERE EXISTS (SELECT 1 FROM k WHERE k.dt = o.dt AND k.name = o.location_name)
"""


def history_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily high, low, precipitation and conditions of every location's recorded history."""
    return aggregates.history_daily(read_history(spark, root))


HISTORY_DAILY_SQL = """
SELECT location_name, ((created_at AT TIME ZONE 'UTC') + to_seconds(timezone))::DATE AS date,
       max(temperature_maximum) * 1.8 - 459.67 AS high_f, min(temperature_minimum) * 1.8 - 459.67 AS low_f,
       sum((coalesce(rain, 0) + coalesce(snow, 0)) / 25.4) AS precip_in, count(*) AS observations,
       list_sort(list_distinct(list(condition))) AS conditions
FROM weather_obs GROUP BY 1, 2
"""
