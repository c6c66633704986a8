"""Joins in time: the newest event before an instant, and the event nearest to one.

Both cut time into buckets, so the rows of one busy key are dealt to many tasks,
and neither pairs a probe with all events of its key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Seconds of one bucket of :func:`newest_before`.
BUCKET_SECONDS = 86_400


def newest_before(events: DataFrame, probes: DataFrame, keys: list[str], tie: str, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """For each probe, the newest event of its ``keys`` at or before its ``at``, as the struct ``event`` (null if none).

    ``events`` have the keys, ``at`` and more columns, which all go into the
    struct; of events at the same instant, the one with the smallest ``tie`` wins.

    Within a bucket, one ordered pass carries the newest event along. A probe
    before its bucket's first event takes the newest one of the last bucket that
    has any, found among one row for each key and bucket.
    """
    bucket = F.floor(F.unix_seconds("at") / bucket_seconds).alias("_bucket")
    event = F.struct("at", *[c for c in events.columns if c not in (*keys, "at")])
    own = events.select(*keys, bucket, "at", event.alias("_event"), F.col(tie).alias("_tie"))
    asked = probes.select(*keys, bucket, "at", F.struct(*[c for c in probes.columns if c not in keys]).alias("_probe"))

    rows = own.unionByName(asked, allowMissingColumns=True)
    order = ["at", F.col("_probe").isNotNull(), F.col("_tie").desc()]
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("_newest", F.last("_event", ignorenulls=True).over(within)).where("_probe is not null")

    last = own.groupBy(*keys, "_bucket").agg(F.min_by("_event", F.struct(-F.unix_micros("at"), "_tie")).alias("_last"))
    # One row for each key and bucket with a probe that is still open.
    open_buckets = found.where("_newest is null").select(*keys, "_bucket").distinct().withColumn("_open", F.lit(True))
    over = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.join(open_buckets, [*keys, "_bucket"], "full").withColumn("_carried", F.last("_last", ignorenulls=True).over(over))
    carried = carried.where("_open").select(*keys, "_bucket", "_carried")
    done = found.join(carried, [*keys, "_bucket"], "left")
    return done.select(*keys, "_probe.*", F.coalesce("_newest", "_carried").alias("event"))


def nearest_in_time(events: DataFrame, times: DataFrame, keys: list[str], within: int, value: Column) -> DataFrame:
    """For each row (keys, ``dt``) of ``times``, the ``value`` of the event nearest to it, at most ``within`` seconds away.

    Both have ``dt`` in epoch seconds, and each key and ``dt`` once. An earlier
    event wins over a later one as near. Times without such an event are left out.
    Buckets are as wide as the reach, so each time meets its own bucket and the
    two beside it.
    """
    bucket = F.floor(F.col("dt") / within)
    near = times.withColumn("_bucket", F.explode(F.array(bucket - 1, bucket, bucket + 1)))
    own = events.select(*keys, bucket.alias("_bucket"), F.col("dt").alias("_at"), value.alias("_value"))
    apart = F.abs(F.col("_at") - F.col("dt"))
    pairs = near.join(own, [*keys, "_bucket"]).where(apart <= within)
    return pairs.groupBy(*keys, "dt").agg(F.min_by("_value", F.struct(apart, "_at")).alias("value"))
