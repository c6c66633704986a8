"""Continuous recording of landed current-weather documents into the history.

Each micro-batch is parsed, flattened and validated; rejected documents go to a
quarantine table (doc_id, landed_at, request, server, payload, reasons), and accepted ones are inserted when their
(dt, location_name) is not yet in the history. Within a batch the earliest
``landed_at`` (then the smallest ``doc_id``) wins a key. There is no watermark,
so a late row of any age is recorded if its key is new.

Exactly-once: the stream's checkpoint records progress; a replayed batch
inserts nothing twice because the insert is an anti-join against the history,
and the quarantine is written per batch id with dynamic partition overwrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..operators.history import first_per_key
from ..operators.observations import rejected_documents, validated
from ..sources.archive import month_filter, path_exists, read_archive, write_months
from ..sources.documents import weather_documents


# Files per micro-batch by default: bounds a batch (and so any key group in it) as the landing folder grows.
DEFAULT_FILES_PER_TRIGGER = 1000


def landing_stream(spark: SparkSession, path: str, schema: str,
                   max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """A stream of landed Parquet files under ``path`` (a folder or a glob), with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def record_batch(batch: DataFrame, batch_id: int, history_path: str, quarantine_path: str,
                 tracked: DataFrame | None = None) -> None:
    """Record one micro-batch of landed documents (see module docstring).

    With ``tracked`` (a table of ``location_name`` labels), documents of other
    locations are neither recorded nor quarantined: a stream-static semi-join.
    """
    spark = batch.sparkSession
    docs = weather_documents(batch, keep_payload=True)
    if tracked is not None:
        labels = tracked.select(F.col("location_name").alias("_label")).distinct()
        docs = docs.join(labels, F.coalesce("request", "name") == F.col("_label"), "left_semi")
    checked = validated(docs, keep_rejected=True).persist()
    try:
        rejected = rejected_documents(checked).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
            quarantine_path
        )
        accepted = checked.where(F.col("valid")).drop("valid", "reasons", "request", "payload")
        winners = first_per_key(accepted, ["dt", "location_name"], ["landed_at", "doc_id"])
        month = F.year("created_at") * 100 + F.month("created_at")
        bounds = winners.agg(F.min(month).alias("lo"), F.max(month).alias("hi"),
                             F.min("dt").alias("dlo"), F.max("dt").alias("dhi")).first()
        new = winners.select(*schemas.OBS_COLUMNS)
        if path_exists(spark, history_path):
            if bounds["lo"] is None:
                return
            existing = month_filter(read_archive(spark, history_path), bounds["lo"], bounds["hi"])
            existing = existing.where(F.col("dt").between(bounds["dlo"], bounds["dhi"])).select("dt", "location_name")
            new = new.join(existing, ["dt", "location_name"], "left_anti")
        write_months(new, history_path, mode="append")
    finally:
        checked.unpersist()


def stream_record(
    spark: SparkSession,
    landing_path: str,
    history_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
    available_now: bool = True,
    tracked: DataFrame | None = None,
) -> StreamingQuery:
    """Start recording the landing folder into ``history_path`` (month-partitioned Parquet).

    ``tracked`` optionally limits recording to a table of location labels.
    """
    stream = landing_stream(spark, landing_path, schemas.WEATHER_DOCS, max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(
        lambda df, batch_id: record_batch(df, batch_id, history_path, quarantine_path, tracked)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="300 seconds")
    return writer.start()
