"""Forecasts corrected by what earlier ones taught."""

from pyspark.sql import functions as F

from wxspark import schemas
from wxspark.operators import forecasts
from wxspark.plans import series_reports


def test_corrected_forecasts_are_better(spark, data_root, work):
    root = f"{data_root}/sf0.1"
    rows = series_reports.forecast_correction(spark, root, out=f"{work}/c")
    errors = spark.read.parquet(f"{work}/c/errors").first()
    assert errors.matched >= 1000 and errors.after_f <= 0.9 * errors.before_f
    assert rows.where("corrected_f is null or isnan(corrected_f)").isEmpty() and rows.where("dt < '2024-07-01'").isEmpty()


def test_without_observations_forecasts_stay(spark):
    entries = spark.createDataFrame([(1, "a", 0, 0, 280.0)], "doc_id long, request string, position int, t long, temp double")
    entries = entries.withColumn("dt", F.timestamp_seconds("t"))
    learned = forecasts.learn_correction(entries, spark.createDataFrame([], schemas.OBS))
    assert forecasts.correct_forecasts(forecasts.forecast_temperatures(entries), learned).first().corrected == 280.0
