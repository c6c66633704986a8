"""Spells of rain and snow."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.units import mm_to_inches

#: An observation's amount fell in so many seconds before it.
REACH_SECONDS = 3_600
#: Seconds of the buckets that a location's history is cut into.
BUCKET_SECONDS = 30 * 86_400


def precip_events(obs: DataFrame) -> DataFrame:
    """Every spell of rain or snow at a location: when it began and ended, and how much fell.

    A wet observation belongs to the event of the one before it if that is at
    most an hour older. Then only the part of its hour since that one counts.

    Rows are put in order within a location's buckets, so that a location with
    much of the history is dealt to many tasks. From one bucket to the next, only
    the last wet time and the last beginning are handed on.
    """
    amount = F.greatest(F.coalesce("rain", F.lit(0.0)), F.lit(0.0)) + F.greatest(F.coalesce("snow", F.lit(0.0)), F.lit(0.0))
    one = obs.groupBy("location_name", "dt").agg(F.min_by(amount, "id").alias("amount"))
    wet = one.where("amount > 0").withColumn("bucket", F.floor(F.col("dt") / BUCKET_SECONDS))
    within = Window.partitionBy("location_name", "bucket").orderBy("dt")
    earlier = Window.partitionBy("location_name").orderBy("bucket")
    before = earlier.rowsBetween(Window.unboundedPreceding, -1)

    last = wet.groupBy("location_name", "bucket").agg(F.max("dt").alias("last")).withColumn("last", F.lag("last").over(earlier))
    rows = wet.join(last, ["location_name", "bucket"]).withColumn("previous", F.coalesce(F.lag("dt").over(within), "last"))
    since = F.col("dt") - F.col("previous")
    rows = rows.withColumn("begins", F.when(since.isNull() | (since > REACH_SECONDS), F.col("dt")))
    begun = rows.groupBy("location_name", "bucket").agg(F.max("begins").alias("begun"))
    begun = begun.withColumn("begun", F.last("begun", ignorenulls=True).over(before))
    rows = rows.join(begun, ["location_name", "bucket"]).withColumn("start", F.coalesce(F.max("begins").over(within), "begun"))
    fell = F.when(F.col("begins").isNotNull(), F.col("amount")).otherwise(F.col("amount") * since / REACH_SECONDS)
    return rows.groupBy("location_name", "start").agg(F.max("dt").alias("end"), F.count("*").alias("observations"), F.sum(fell).alias("total")).select(
        "location_name",
        F.timestamp_seconds(F.col("start") - REACH_SECONDS).alias("started_at"),
        F.timestamp_seconds("end").alias("ended_at"),
        "observations",
        mm_to_inches(F.col("total")).alias("total_in"),
    )
