"""Per-key throttling of landed feeds in event time.

Per key, the first row is admitted; a later row (in arrival order:
``landed_at``, then ``doc_id``) is admitted only when its event time is at
least ``min_gap_seconds`` after the last *admitted* row's.

One busy key can hold most rows of a feed, so no task takes a key as a whole.
An admitted row is later in event time than every row that arrived before it.
The rows for which that holds are in the same order by arrival and by event
time, and there is at most one for each second. A key with more than a million
of them is dealt in parts, whole days of event time each. Each part is summed up
by the last time it would admit, for every time at which it could start
admitting, and these summaries are followed from part to part. Then each part,
knowing the last admitted time before it, finds its own admitted rows.

The last admitted time of each key is kept beside the stream's checkpoint, with
the time before the batch, so that a replayed batch admits the same rows again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..operators.history import first_per_key
from ..sources import versioned
from .record import DEFAULT_FILES_PER_TRIGGER, landing_stream

MIN_GAP_SECONDS = 3600
DAY_SECONDS = 86_400
# Rows after which a new part of a key begins, with the next day.
PART_ROWS = 1_000_000
# The last admitted time of each key: after the batch that last admitted a row of it, and before that batch.
LAST_ADMITTED = "key string, last bigint, before bigint, batch_id bigint"


def possible_rows(events: DataFrame, last: DataFrame, min_gap_seconds: int = MIN_GAP_SECONDS, part_rows: int = PART_ROWS) -> DataFrame:
    """The rows of a batch ``key, event_time, landed_at, doc_id`` that can be admitted after the times ``last`` of ``key, last``.

    They are later than all rows that arrived before them. Each has its ``part``,
    and ``split`` if its key may have several.
    """
    known = last.select(F.col("key").alias("_key"), "last")
    fresh = events.join(known, F.col("key").eqNullSafe(F.col("_key")), "left")
    fresh = fresh.where(F.col("last").isNull() | (F.col("event_time") >= F.col("last") + min_gap_seconds)).select(*events.columns)
    firsts = first_per_key(fresh, ["key", "event_time"], ["landed_at", "doc_id"])
    firsts = firsts.withColumns({"day": F.expr(f"event_time div {DAY_SECONDS}"), "arrival": F.struct("landed_at", "doc_id")})
    days = firsts.groupBy("key", "day").agg(F.min("arrival").alias("first"), F.count("*").alias("n"))
    of_key = Window.partitionBy("key")
    later_days = of_key.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    earlier_days = of_key.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        F.col("key").alias("_key"), F.col("day").alias("_day"), F.min("first").over(later_days).alias("overtaken"),
        F.floor(F.coalesce(F.sum("n").over(earlier_days), F.lit(0)) / part_rows).alias("part"), (F.sum("n").over(of_key) > part_rows).alias("split"),
    )
    later = Window.partitionBy("key", "day").orderBy(F.desc("event_time")).rowsBetween(Window.unboundedPreceding, -1)
    same_day = firsts.withColumn("_next", F.min("arrival").over(later)).where("_next IS NULL OR arrival < _next")
    left = same_day.join(days, F.col("key").eqNullSafe(F.col("_key")) & (F.col("day") == F.col("_day")))
    return left.where("overtaken IS NULL OR arrival < overtaken").select(*events.columns, "part", "split")


def _following(times: np.ndarray, gap: int) -> np.ndarray:
    """Position of the row admitted after each one; the number of rows where there is none."""
    return np.searchsorted(times, times + gap)


def _summary(gap: int):
    def summarize(rows: pd.DataFrame) -> pd.DataFrame:
        times = np.sort(rows["event_time"].to_numpy())
        following, ends = _following(times, gap), times.copy()
        for i in range(len(times) - 1, -1, -1):
            if following[i] < len(times):
                ends[i] = ends[following[i]]
        # The last admitted time before this part is before its first row, which bounds where admitting can start.
        starts = following[0] + 1
        return pd.DataFrame({"key": rows["key"].iloc[:1].to_numpy(), "part": rows["part"].iloc[:1].to_numpy(), "starts": [times[:starts]], "ends": [ends[:starts]]})
    return summarize


def _parts_in_turn(gap: int):
    def follow(parts: pd.DataFrame) -> pd.DataFrame:
        parts, last, before = parts.sort_values("part"), None, []
        for starts, ends in zip(parts["starts"], parts["ends"]):
            before.append(last)
            start = 0 if last is None else np.searchsorted(starts, last + gap)
            last = int(ends[start]) if start < len(starts) else last
        return pd.DataFrame({"key": parts["key"], "part": parts["part"], "before": pd.array(before, dtype="Int64")})
    return follow


def _admit(gap: int):
    def admit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("event_time")
        times, before = rows["event_time"].to_numpy(), rows["before"].iloc[0]
        following, kept = _following(times, gap), []
        at = 0 if pd.isna(before) else np.searchsorted(times, int(before) + gap)
        while at < len(times):
            kept.append(at)
            at = following[at]
        return rows.iloc[kept].drop(columns=["part", "split", "before"])
    return admit


def throttled(rows: DataFrame, min_gap_seconds: int = MIN_GAP_SECONDS) -> DataFrame:
    """The admitted ones of :func:`possible_rows`, which should be persisted."""
    split = rows.where("split")
    if split.isEmpty():
        rows = rows.withColumn("before", F.lit(None).cast("bigint"))
    else:
        parts = split.groupBy("key", "part").applyInPandas(_summary(min_gap_seconds), "key string, part bigint, starts array<bigint>, ends array<bigint>")
        parts = parts.groupBy("key").applyInPandas(_parts_in_turn(min_gap_seconds), "key string, part bigint, before bigint")
        parts = parts.toDF("_key", "_part", "before")
        rows = rows.join(parts, F.col("key").eqNullSafe(F.col("_key")) & (F.col("part") == F.col("_part")), "left").drop("_key", "_part")
    return rows.groupBy("key", "part").applyInPandas(_admit(min_gap_seconds), "key string, event_time bigint, landed_at timestamp, doc_id bigint")


def weather_events(docs: DataFrame) -> DataFrame:
    """Throttle input from current-weather documents: location is the request label, else the
    payload name (a missing one is a key of its own); rows whose payload does not parse or has
    no dt are dropped."""
    # A payload that is not a JSON object parses to a null dt and is dropped below. The one-element
    # explode keeps the parse one expression, so dt and name come from a single parse.
    parsed = docs.select(
        "doc_id", "landed_at", "request", F.explode(F.array(F.from_json("payload", "dt bigint, name string"))).alias("_j")
    )
    return parsed.select(
        "doc_id", "landed_at", F.coalesce("request", F.col("_j")["name"]).alias("location"),
        F.col("_j")["dt"].alias("event_time"),
    ).where(F.col("event_time").isNotNull())


def forecast_events(docs: DataFrame) -> DataFrame:
    """Throttle input from forecasts: the time is the dt of the first list entry; empty lists skip."""
    j = F.from_json("payload", "list array<struct<dt:bigint>>")
    first_dt = F.get(j["list"], 0)["dt"]
    return docs.select(
        "doc_id", "landed_at", "request", first_dt.alias("event_time")
    ).where(F.col("event_time").isNotNull())


_WEATHER_OUT = "doc_id bigint, landed_at timestamp, location string, event_time bigint"
_FORECAST_OUT = "doc_id bigint, landed_at timestamp, request string, event_time bigint"


def _admit_batch(key: str, output_path: str, state_path: str):
    def admit(batch: DataFrame, batch_id: int) -> None:
        state = versioned.read_current(batch.sparkSession, state_path, LAST_ADMITTED)
        # A batch that is replayed starts from the times before it.
        earlier = state.withColumn("last", F.when(F.col("batch_id") < batch_id, F.col("last")).otherwise(F.col("before")))
        events = batch.select(F.col(key).alias("key"), "event_time", "landed_at", "doc_id")
        possible = possible_rows(events, earlier).persist()
        admitted = throttled(possible).persist()
        try:
            out = admitted.withColumnRenamed("key", key).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(output_path)
            newest = admitted.groupBy("key").agg(F.max("event_time").alias("newest")).withColumnRenamed("key", "_key")
            merged = earlier.join(newest, F.col("key").eqNullSafe(F.col("_key")) & F.col("last").isNotNull(), "full")
            moved = F.col("newest").isNotNull()
            versioned.replace(
                merged.select(
                    F.when(moved, F.col("_key")).otherwise(F.col("key")).alias("key"), F.coalesce("newest", "last").alias("last"),
                    F.when(moved, F.col("last")).otherwise(F.col("before")).alias("before"),
                    F.when(moved, F.lit(batch_id)).otherwise(F.col("batch_id")).cast("bigint").alias("batch_id"),
                ).where("last IS NOT NULL"),
                state_path,
            )
        finally:
            admitted.unpersist()
            possible.unpersist()
    return admit


def _start(events: DataFrame, key: str, output_path: str, checkpoint_path: str, available_now: bool) -> StreamingQuery:
    writer = events.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(
        _admit_batch(key, output_path, f"{checkpoint_path}/last-admitted")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()


def stream_throttle(spark: SparkSession, landing_path: str, output_path: str, checkpoint_path: str,
                    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
                    available_now: bool = True) -> StreamingQuery:
    """Thin the current-weather feed per location to one document per hour of event time."""
    docs = landing_stream(spark, landing_path, schemas.WEATHER_DOCS, max_files_per_trigger)
    return _start(weather_events(docs), "location", output_path, checkpoint_path, available_now)


def stream_forecast_throttle(spark: SparkSession, landing_path: str, output_path: str, checkpoint_path: str,
                             max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
                             available_now: bool = True) -> StreamingQuery:
    """Thin the forecast feed per request label to one forecast per hour of forecast time."""
    docs = landing_stream(spark, landing_path, schemas.FORECAST_DOCS, max_files_per_trigger)
    return _start(forecast_events(docs), "request", output_path, checkpoint_path, available_now)


def read_admitted(spark: SparkSession, output_path: str, key: str) -> DataFrame:
    """The throttle's output folder as ``doc_id, <key>, <time>, landed_at``."""
    ddl = _WEATHER_OUT if key == "location" else _FORECAST_OUT
    return spark.read.schema(ddl).parquet(output_path)
