"""Aggregates over the observation history.

All of them are hash aggregates with a partial (map-side) step, so a location
holding a large share of the rows is combined inside each task before the
shuffle. Names are compared exactly (case, spaces and Unicode form matter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import ordering
from ..functions.times import wall_time
from ..functions.units import kelvin_to_fahrenheit, precip_inches

DEFAULT_FREQUENT_THRESHOLD = 100


def location_counts(obs: DataFrame) -> DataFrame:
    """Rows per ``location_name``, largest first, then by name (code point order)."""
    return (
        obs.groupBy("location_name")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("location_name"))
    )


def location_total(obs: DataFrame) -> DataFrame:
    """One row, ``total``: the exact number of distinct location names."""
    return obs.agg(F.count_distinct("location_name").alias("total"))


def location_total_approx(obs: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """One row, ``total``: a HyperLogLog++ estimate of the distinct location names.

    One fixed-size sketch per task is merged, so memory does not grow with the
    data; the default 1% relative standard deviation keeps the estimate well
    inside 5% of the exact count.
    """
    return obs.agg(F.approx_count_distinct("location_name", relative_error).cast("bigint").alias("total"))


def frequent_locations(obs: DataFrame, threshold: int = DEFAULT_FREQUENT_THRESHOLD) -> DataFrame:
    """Locations with strictly more than ``threshold`` rows, sorted by name."""
    counts = obs.groupBy("location_name").agg(F.count(F.lit(1)).alias("count"))
    return counts.where(F.col("count") > threshold).orderBy("location_name")


def monthly_counts(obs: DataFrame) -> DataFrame:
    """Rows per UTC (year, month) of ``created_at``, ascending."""
    return (
        obs.groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("year", "month")
    )


def series_extent(obs: DataFrame) -> DataFrame:
    """Per location: first and last time and the padded Fahrenheit range of its series.

    The range is padded by a tenth of each end's magnitude: -10 and 20 give -11 and 22.
    """
    value = kelvin_to_fahrenheit(F.col("temperature"))
    agg = obs.groupBy("location_name").agg(
        F.min("created_at").alias("first_time"),
        F.max("created_at").alias("last_time"),
        F.min(value).alias("_lo"),
        F.max(value).alias("_hi"),
    )
    return agg.select(
        "location_name",
        "first_time",
        "last_time",
        (F.col("_lo") - 0.1 * F.abs(F.col("_lo"))).alias("y_min"),
        (F.col("_hi") + 0.1 * F.abs(F.col("_hi"))).alias("y_max"),
    )


def location_page(obs: DataFrame, offset: int = 0, limit: int = 10) -> DataFrame:
    """One page of ``location_counts`` with ``position``, ``offset``, ``limit`` and ``total``."""
    counts = obs.groupBy("location_name").agg(F.count(F.lit(1)).alias("count"))
    total = counts.count()
    paged = ordering.page(counts, [F.desc("count"), F.asc("location_name")], offset, limit)
    return paged.select(
        "position",
        "location_name",
        "count",
        F.lit(int(offset)).cast("bigint").alias("offset"),
        F.lit(int(limit)).cast("bigint").alias("limit"),
        F.lit(int(total)).cast("bigint").alias("total"),
    )


def history_daily(obs: DataFrame) -> DataFrame:
    """Per location and local day (each row's own UTC offset): high and low in Fahrenheit,
    one-hour precipitation in inches, the number of observations and the distinct conditions.

    A partial aggregate per (location, day); the condition set per day is
    bounded by the distinct conditions seen that day.
    """
    local_date = F.to_date(wall_time(F.col("created_at"), F.col("timezone")))
    return obs.groupBy("location_name", local_date.alias("date")).agg(
        kelvin_to_fahrenheit(F.max("temperature_maximum")).alias("high_f"),
        kelvin_to_fahrenheit(F.min("temperature_minimum")).alias("low_f"),
        F.sum(precip_inches(F.col("rain"), F.col("snow"))).alias("precip_in"),
        F.count(F.lit(1)).alias("observations"),
        F.array_sort(F.collect_set("condition")).alias("conditions"),
    )
