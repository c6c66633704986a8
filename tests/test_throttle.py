"""The throttle against a plain walk over each key's rows in order of arrival."""

import random

from wxspark.sources import versioned
from wxspark.streaming import throttle

from .builders import ts

EVENTS = "key string, event_time bigint, landed_at timestamp, doc_id bigint"


def _walk(rows, last, gap):
    """Plain version; ``last`` maps each key to its last admitted time and is brought up to date."""
    kept = []
    for key, at, _, doc_id in sorted(rows, key=lambda r: (r[2], r[3])):
        if key not in last or at >= last[key] + gap:
            last[key] = at
            kept.append(doc_id)
    return sorted(kept)


def test_busy_keys_match_plain_walk(spark):
    rng = random.Random(3)
    start = ts("2024-01-15 00:00:00")
    for gap, spread, part_rows in ((3600, 40_000, 100), (3600, 500, 1), (200_000, 40_000, 1), (7, 3, 10**6)):
        # One key has most rows over many days, which land in order but for some hours, and some far too late or early.
        rows = []
        for i in range(1500):
            at = i * 900 - 300_000 + rng.randint(-spread, spread) + rng.choice([0] * 30 + [-500_000, 90_000])
            rows.append((rng.choice(["busy"] * 6 + ["calm", None]), at, start.replace(minute=i // 60, second=i % 60), rng.randint(0, 10**9)))
        rows += rows[:40]
        known, expected = {}, []
        for part in (rows[:500], rows[500:]):
            last = spark.createDataFrame(list(known.items()), "key string, last bigint")
            found = throttle.throttled(throttle.possible_rows(spark.createDataFrame(part, EVENTS), last, gap, part_rows), gap)
            expected = _walk(part, known, gap)
            assert sorted(r.doc_id for r in found.collect()) == expected
        assert expected


def test_replayed_batch_admits_the_same_rows(spark, tmp_path):
    out, state = str(tmp_path / "out"), str(tmp_path / "state")
    admit = throttle._admit_batch("location", out, state)
    landed = ts("2024-01-15 00:00:00")
    batches = [[("a", 0, landed, 1), (None, 50, landed, 2)], [("a", 3600, landed, 3), ("b", 9, landed, 4), (None, 60, landed, 5)], [("a", 7000, landed, 6), ("b", 3609, landed, 7)]]
    for number in (0, 0, 1, 1, 1, 2, 2):
        admit(spark.createDataFrame(batches[number], EVENTS.replace("key", "location")), number)
    assert sorted(r.doc_id for r in throttle.read_admitted(spark, out, "location").collect()) == [1, 2, 3, 4, 7]
    known = versioned.read_current(spark, state, throttle.LAST_ADMITTED).select("key", "last", "before").collect()
    assert {tuple(r) for r in known} == {("a", 3600, 0), ("b", 3609, 9), (None, 50, None)}
