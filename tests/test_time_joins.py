"""The newest event before an instant and the event nearest to one, against comparing every pair."""

import datetime as dt
import random

from pyspark.sql import functions as F

from wxspark.operators import asof


def test_newest_before(spark):
    rng = random.Random(1)
    start = dt.datetime(2024, 1, 1)
    # Key 1 holds most events; the buckets of an hour leave gaps of days, and instants collide.
    when = lambda: start + dt.timedelta(seconds=rng.choice([0, 5 * 86_400]) + 600 * rng.randint(0, 40), microseconds=rng.choice([0, 1]))
    events = [(rng.choice([1, 1, 1, 2]), when(), f"e{i:03}") for i in range(200)] + [(3, start, "only")]
    events += events[:20]
    probes = [(rng.randint(1, 4), when() + dt.timedelta(seconds=rng.choice([0, 0, 1, 90_000])), i) for i in range(150)]
    found = asof.newest_before(
        spark.createDataFrame(events, "k int, at timestamp, id string"), spark.createDataFrame(probes, "k int, at timestamp, n int"), ["k"], "id", bucket_seconds=3600
    )
    got = {x.n: x.event and (x.event["at"], x.event.id) for x in found.collect()}
    for k, at, n in probes:
        before = [(e[1], e[2]) for e in events if e[0] == k and e[1] <= at]
        newest = max((x[0] for x in before), default=None)
        assert got.pop(n) == (min(x for x in before if x[0] == newest) if before else None)
    assert not got


def test_nearest_in_time(spark):
    rng = random.Random(2)
    events = {(rng.choice("aab"), rng.randint(-50, 400) * 100): i for i in range(150)}
    times = {(rng.choice("aabc"), rng.randint(-50, 400) * 50) for _ in range(200)}
    own = spark.createDataFrame([(*k, v) for k, v in events.items()], "k string, dt long, v int")
    found = asof.nearest_in_time(own, spark.createDataFrame(sorted(times), "k string, dt long"), ["k"], 300, F.col("v"))
    got = {(x.k, x.dt): x.value for x in found.collect()}
    for k, t in times:
        near = min(((abs(at - t), at, v) for (key, at), v in events.items() if key == k and abs(at - t) <= 300), default=None)
        assert got.pop((k, t), None) == (near and near[2])
    assert not got
