"""Physical places against following every link between positions."""

import random

from wxspark.operators import places

from .builders import obs_df, obs_row


def _groups(points):
    """Plain version: the set of positions that each one reaches."""
    left, groups = set(points), {}
    while left:
        found, edge = set(), [left.pop()]
        while edge:
            at = edge.pop()
            found.add(at)
            near = {p for p in left if abs(p[0] - at[0]) < 0.007 and abs(p[1] - at[1]) < 0.008}
            left -= near
            edge += near
        groups |= {p: min(found) for p in found}
    return groups


def test_places_match_plain_version(spark):
    rng = random.Random(5)
    # Sparse enough for places of all shapes, with gaps of exactly a box, and a long chain across the equator.
    points = [(rng.uniform(40, 40.15), rng.uniform(-74.15, -74)) for _ in range(450)]
    points += [(round(10 + 0.007 * i, 3), 20.0) for i in range(6)] + [(30.0, round(-0.016 + 0.008 * i, 3)) for i in range(6)]
    points += [(-0.05 + 0.0065 * i, 0.0072 * i - 0.05) for i in range(20)] + [(89.9999, 179.9999), (89.9999, -179.9999)]
    # A crowded cell beside another one that only a corner of it reaches.
    points += [(50 + rng.random() * 0.003, 50 + rng.random() * 0.003) for _ in range(300)] + [(50.0095, 50.0105), (50.0095, 49.9922)]
    found = places.places(spark.createDataFrame(points + points[:9], "latitude double, longitude double")).collect()
    got = {(r.latitude, r.longitude): (r.place_latitude, r.place_longitude) for r in found}
    assert len(found) == len(got)
    assert got == _groups(points)


def test_joined_history_has_one_observation_per_dt(spark):
    rows = [obs_row(id="b", location_name="10001"), obs_row(id="a", location_name="New York", latitude=40.755),
            obs_row(id="a", location_name="New York", latitude=40.755), obs_row(id="c", at="2024-01-15 13:00:00"), obs_row(id="d", latitude=41.0)]
    obs = obs_df(spark, rows)
    found = places.joined_history(obs, places.places(obs)).collect()
    assert sorted((r.place_latitude, r.id) for r in found) == [(40.75, "a"), (40.75, "c"), (41.0, "d")]


def test_places_of_empty_tables(spark):
    assert places.places(spark.createDataFrame([], "latitude double, longitude double")).isEmpty()
