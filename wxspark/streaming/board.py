"""The front page's data per location, kept current from both landed feeds.

Each feed is a stream of its own with its own small table, which holds the
newest data per location. A micro-batch is reduced to one row per location and
merged with that table, so the rest of the work is bounded by the number of
locations. The merge keeps the newest row whatever the order of arrival, and a
replayed batch changes nothing. The table is replaced in one step, so readers
always see a whole one (see ``sources.versioned``). The board joins both tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..functions.units import kelvin_to_fahrenheit
from ..operators.history import first_per_key
from ..operators.observations import accepted_observations
from ..operators.series import forecast_daily
from ..sources import versioned
from ..sources.documents import distinct_documents, forecast_entries, weather_documents
from .record import DEFAULT_FILES_PER_TRIGGER, landing_stream

CONDITIONS = "location_name string, age bigint, doc_id bigint, observed_at timestamp, temperature_f double, condition string"
FORECASTS = (
    "location_name string, age bigint, landed_age bigint, doc_id bigint, forecast_date date, high_f double, low_f double"
)


def newest_conditions(docs: DataFrame) -> DataFrame:
    """Of each location's valid documents, the one with the greatest dt, then the smallest ``doc_id``.

    ``age`` is the negated dt, so that the first row in ascending order is the newest.
    """
    rows = accepted_observations(weather_documents(docs)).select(
        "location_name", (-F.col("dt").cast("bigint")).alias("age"), "doc_id", F.col("created_at").alias("observed_at"),
        kelvin_to_fahrenheit(F.col("temperature")).alias("temperature_f"), "condition",
    )
    return first_per_key(rows, ["location_name"], ["age", "doc_id"])


def newest_forecasts(docs: DataFrame) -> DataFrame:
    """Of each label's dated forecasts, the first day of the one that starts last, then landed last, then has the smallest ``doc_id``."""
    entries = forecast_entries(docs)
    days = forecast_daily(entries).where("date IS NOT NULL").groupBy("doc_id", "request").agg(
        F.min(F.struct("date", "high_f", "low_f")).alias("day")
    )
    starts = entries.groupBy("doc_id").agg(F.min("dt").alias("start"))
    landed = distinct_documents(docs.select("doc_id", "landed_at"))
    rows = days.join(starts, "doc_id").join(landed, "doc_id").select(
        F.col("request").alias("location_name"), (-F.unix_micros("start")).alias("age"), (-F.unix_micros("landed_at")).alias("landed_age"),
        "doc_id", F.col("day.date").alias("forecast_date"), "day.high_f", "day.low_f",
    )
    return first_per_key(rows, ["location_name"], ["age", "landed_age", "doc_id"])


def _keep_newest(path: str, schema: str, order: list[str], newest: Callable[[DataFrame], DataFrame]):
    def merge(batch: DataFrame, _batch_id: int) -> None:
        current = versioned.read_current(batch.sparkSession, path, schema)
        versioned.replace(first_per_key(current.unionByName(newest(batch)), ["location_name"], order), path)
    return merge


def stream_weather_board(spark: SparkSession, weather_path: str, forecast_path: str, board_path: str, checkpoint_path: str,
                         max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
                         available_now: bool = True) -> list[StreamingQuery]:
    """Start keeping the board below ``board_path`` current from both landing folders; one query per feed."""
    feeds = [
        ("conditions", weather_path, schemas.WEATHER_DOCS, CONDITIONS, ["age", "doc_id"], newest_conditions),
        ("forecasts", forecast_path, schemas.FORECAST_DOCS, FORECASTS, ["age", "landed_age", "doc_id"], newest_forecasts),
    ]
    started = []
    for name, landing, landed, schema, order, newest in feeds:
        stream = landing_stream(spark, landing, landed, max_files_per_trigger)
        writer = stream.writeStream.option("checkpointLocation", f"{checkpoint_path}/{name}").foreachBatch(
            _keep_newest(f"{board_path}/{name}", schema, order, newest)
        )
        started.append((writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")).start())
    return started


def read_board(spark: SparkSession, board_path: str) -> DataFrame:
    """The board as it is now: a row per location with conditions, a forecast or both."""
    conditions = versioned.read_current(spark, f"{board_path}/conditions", CONDITIONS)
    forecasts = versioned.read_current(spark, f"{board_path}/forecasts", FORECASTS)
    return conditions.join(forecasts, "location_name", "full").select(
        "location_name", "observed_at", "temperature_f", "condition", "forecast_date", "high_f", "low_f"
    )
