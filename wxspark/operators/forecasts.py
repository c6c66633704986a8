"""How good past forecasts were, judged by what was observed later."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .asof import nearest_in_time

#: How far an observation may be from the time it was forecast for, in seconds.
MATCH_SECONDS = 5_400
DAY_SECONDS = 86_400


def forecast_temperatures(entries: DataFrame) -> DataFrame:
    """Forecast entries with a time and a temperature: ``doc_id, position, location_name, dt`` (epoch seconds), ``temp``."""
    rows = entries.select("doc_id", "position", F.col("request").alias("location_name"), F.unix_seconds("dt").alias("dt"), "temp")
    return rows.where("dt is not null and temp is not null")


def observed_temperatures(obs: DataFrame) -> DataFrame:
    """One temperature for each location and time: of rows that share both, the one with the smallest id."""
    return obs.groupBy("location_name", F.col("dt").cast("bigint").alias("dt")).agg(F.min_by("temperature", "id").alias("temperature"))


def with_observed(forecasts: DataFrame, obs: DataFrame) -> DataFrame:
    """Add ``observed``, the temperature observed nearest to each forecast's time, null if there is none near enough.

    Many forecasts are for the same time, so the search is over different times only.
    """
    times = forecasts.select("location_name", "dt").distinct()
    nearest = nearest_in_time(observed_temperatures(obs), times, ["location_name"], MATCH_SECONDS, F.col("temperature"))
    return forecasts.join(nearest.withColumnRenamed("value", "observed"), ["location_name", "dt"], "left")


def error_f(forecast: Column, observed: Column) -> Column:
    """Forecast minus observed Kelvin, in Fahrenheit degrees."""
    return (forecast - observed) * 1.8


def forecast_accuracy(entries: DataFrame, obs: DataFrame) -> DataFrame:
    """Mean error of temperature forecasts for each location and number of whole days ahead.

    Days count from the first entry of the same document that has a time and a temperature.
    """
    forecasts = forecast_temperatures(entries)
    first = forecasts.groupBy("doc_id").agg(F.min("dt").alias("first"))
    ahead = forecasts.join(first, "doc_id").withColumn("days_ahead", F.floor((F.col("dt") - F.col("first")) / DAY_SECONDS).cast("int"))
    error = error_f(F.col("temp"), F.col("observed"))
    return with_observed(ahead, obs).groupBy("location_name", "days_ahead").agg(
        F.count("*").alias("entries"),
        F.count("observed").alias("matched"),
        F.avg(error).alias("mean_error_f"),
        F.avg(F.abs(error)).alias("mean_abs_error_f"),
    )


#: Pairs of forecast and observation needed to learn a correction; with fewer, forecasts stay as they are.
LEAST_MATCHES = 100
#: Observations that the overall mean counts for in a location's own.
PRIOR_OBSERVATIONS = 5
#: Seconds of a year, the period of the seasons.
YEAR_SECONDS = 31_556_952
CORRECTION = "location_name string, offset double, slope double, season_sin double, season_cos double"


def _season(dt: Column) -> list[Column]:
    angle = dt * (2 * math.pi / YEAR_SECONDS)
    return [F.sin(angle), F.cos(angle)]


def learn_correction(entries: DataFrame, obs: DataFrame) -> DataFrame:
    """What past forecasts and observations say about later ones: a row for each location, and one without a name for all others.

    A forecast is drawn towards what is usual at its location and season, as far
    as a linear regression on the past finds it worth: observed temperature on
    forecast temperature, the location's mean and the season. Its sums are one
    aggregate; only those reach the driver.
    """
    past = observed_temperatures(obs)
    overall = past.agg(F.avg("temperature")).first()[0]
    spark = obs.sparkSession
    if overall is None:
        return spark.createDataFrame([(None, 0.0, 1.0, 0.0, 0.0)], CORRECTION)
    usual = (F.sum("temperature") + PRIOR_OBSERVATIONS * overall) / (F.count("*") + PRIOR_OBSERVATIONS)
    means = past.groupBy("location_name").agg(usual.alias("usual"))
    pairs = with_observed(forecast_temperatures(entries), obs).where("observed is not null").join(means, "location_name")
    # Temperatures are taken from the overall mean, which keeps the sums well-conditioned.
    terms = [F.lit(1.0), F.col("temp") - overall, F.col("usual") - overall, *_season(F.col("dt")), F.col("observed") - overall]
    products = [F.sum(a * b) for i, a in enumerate(terms) for b in terms[i:]]
    sums = iter(pairs.agg(F.array(*products).alias("sums")).first()["sums"])
    square = np.zeros((len(terms), len(terms)))
    for i in range(len(terms)):
        for j in range(i, len(terms)):
            square[i, j] = square[j, i] = next(sums) or 0.0
    weights = np.array([0.0, 1.0, 0.0, 0.0, 0.0])
    if square[0, 0] >= LEAST_MATCHES:
        weights = np.linalg.solve(square[:-1, :-1] + 1e-3 * np.eye(len(weights)), square[:-1, -1])
    base, slope, local, sine, cosine = map(float, weights)
    offset = F.lit(overall + base - slope * overall) + local * (F.col("usual") - overall)
    rest = [F.lit(x).alias(name) for x, name in ((slope, "slope"), (sine, "season_sin"), (cosine, "season_cos"))]
    others = spark.range(1).select(F.lit(None).cast("string").alias("location_name"), F.lit(overall + base - slope * overall).alias("offset"), *rest)
    return means.select("location_name", offset.alias("offset"), *rest).unionByName(others)


def correct_forecasts(forecasts: DataFrame, correction: DataFrame) -> DataFrame:
    """Add ``corrected``, the improved temperature, to :func:`forecast_temperatures`."""
    other = correction.where("location_name is null").first()
    joined = forecasts.join(correction.where("location_name is not null"), "location_name", "left")
    value = {c: F.coalesce(c, F.lit(other[c])) for c in ("offset", "slope", "season_sin", "season_cos")}
    sine, cosine = _season(F.col("dt"))
    better = value["offset"] + value["slope"] * F.col("temp") + value["season_sin"] * sine + value["season_cos"] * cosine
    return joined.select(*forecasts.columns, better.alias("corrected"))


def correction_errors(corrected: DataFrame, obs: DataFrame) -> DataFrame:
    """One row: forecasts with an observation, and their mean absolute error in Fahrenheit before and after correction."""
    errors = [F.avg(F.abs(error_f(F.col(c), F.col("observed")))) for c in ("temp", "corrected")]
    return with_observed(corrected, obs).agg(F.count("observed").alias("matched"), errors[0].alias("before_f"), errors[1].alias("after_f"))
