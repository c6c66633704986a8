"""History reads, pages, tiers, aggregates and series on small built tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wxspark.functions import ordering
from wxspark.operators import aggregates, history

from .builders import obs_df, obs_row, utc


def test_end_date_counts_only_its_midnight(spark):
    obs = obs_df(spark, [obs_row(at="2024-02-01 00:00:00"), obs_row(at="2024-02-01 00:00:01"),
                         obs_row(at="2024-01-31 23:59:59")])
    got = history.history_filter(obs, start_date="2024-01-01", end_date="2024-02-01")
    assert sorted(r.created_at for r in got.collect()) == [utc("2024-01-31 23:59:59"), utc("2024-02-01 00:00:00")]
    assert history.history_count(obs, end_date="2024-02-01").first().total == 2
    assert history.history_count(obs, name="nowhere").first().total == 0


def test_names_compare_exactly(spark):
    obs = obs_df(spark, [obs_row(location_name="Paris"), obs_row(location_name="paris", at="2024-01-16 00:00:00"),
                         obs_row(location_name="Paris ", at="2024-01-17 00:00:00")])
    assert history.history_filter(obs, name="Paris").count() == 1
    assert aggregates.location_total(obs).first().total == 3


def test_frequent_locations_threshold_is_strict(spark):
    rows = [obs_row(location_name="a", id=f"a{i}", at="2024-01-15 00:00:00") for i in range(100)]
    rows += [obs_row(location_name="b", id=f"b{i}", at="2024-01-15 00:00:00") for i in range(101)]
    got = aggregates.frequent_locations(obs_df(spark, rows)).collect()
    assert [(r.location_name, r["count"]) for r in got] == [("b", 101)]


def test_series_extent_pads_each_end(spark):
    # -10 F and 20 F as Kelvin.
    k = lambda f: (f + 459.67) / 1.8
    obs = obs_df(spark, [obs_row(temperature=k(-10)), obs_row(temperature=k(20), at="2024-01-16 00:00:00")])
    r = aggregates.series_extent(obs).first()
    assert abs(r.y_min - -11) < 1e-9 and abs(r.y_max - 22) < 1e-9


def test_tier_choice(spark):
    assert history.reads_archive("2024-03-15", None)
    assert history.reads_archive("2024-03-15", "2024-02-29")
    assert not history.reads_archive("2024-03-15", "2024-03-01")


def test_tiered_union_adds_unarchived_keys_only(spark):
    archived = obs_df(spark, [obs_row(at="2024-02-10 00:00:00", id="a")])
    hot = obs_df(spark, [obs_row(at="2024-02-10 00:00:00", id="a2", server="west"),
                         obs_row(at="2024-03-05 00:00:00", id="c")])
    got = history.history_tiered_union(hot, archived, "2024-03-15").collect()
    assert sorted((r.id, r.tier) for r in got) == [("a", "archive"), ("c", "hot")]


def test_pages_concatenate_to_the_whole_order(spark, monkeypatch):
    rows = [obs_row(at=f"2024-01-{1 + i % 28:02d} {i % 24:02d}:00:00", id=f"id{i:03d}") for i in range(90)]
    rows += [rows[5], rows[5]]  # identical rows sit together
    obs = obs_df(spark, rows).repartition(5)
    expected = sorted((r["created_at"].replace(tzinfo=None), r["id"]) for r in rows)
    small = [history.history_page(obs, offset=o, limit=10).collect() for o in range(0, 100, 10)]
    got = [(r.created_at, r.id) for page in small for r in page]
    assert got == expected
    assert all(r.total == 92 and r.limit == 10 for page in small for r in page)
    monkeypatch.setattr(ordering, "TOP_K_ROWS", 0)
    big = history.archive_page(obs, offset=7).orderBy("position").collect()
    assert [r.position for r in big] == list(range(7, 92))
    assert [(r.created_at, r.id) for r in big] == expected[7:]
    assert history.history_page(obs, offset=200, limit=10).count() == 0


def test_read_count_applies_offset_and_limit(spark):
    obs = obs_df(spark, [obs_row(at=f"2024-01-{d:02d} 00:00:00", id=str(d)) for d in range(1, 11)])
    assert history.archive_read_count(obs, offset=3).first().row_count == 7
    assert history.archive_read_count(obs, offset=3, limit=5).first().row_count == 5
    assert history.archive_read_count(obs, offset=30).first().row_count == 0


def test_key_conflicts_ignore_exact_copies(spark):
    a = obs_row(id="x", server="east", visibility=None)
    b = obs_row(id="y", server="west")
    obs = obs_df(spark, [a, a, a, obs_row(id="z", at="2024-01-16 00:00:00"), obs_row(id="z", at="2024-01-16 00:00:00"), b])
    got = history.key_conflicts(obs).collect()
    assert len(got) == 1
    assert (got[0].distinct_rows, got[0].total_rows, got[0].servers) == (2, 4, ["east", "west"])


def test_insert_keeps_existing_rows_whatever_the_server(spark):
    target = obs_df(spark, [obs_row(server="east")])
    batch = obs_df(spark, [obs_row(server="west", id="new"), obs_row(at="2024-01-16 00:00:00", id="fresh")])
    batch = batch.withColumn("rank", F.lit(1))
    got = history.history_insert(target, batch, ["rank", "id"]).collect()
    assert [r.id for r in got] == ["fresh"]
    again = history.history_insert(target.unionByName(obs_df(spark, [obs_row(at="2024-01-16 00:00:00", id="fresh")])),
                                   batch, ["rank", "id"])
    assert again.count() == 0


def test_schema_backfill_fills_missing_server(spark):
    obs = obs_df(spark, [obs_row(server="N/A"), obs_row(server="east", at="2024-01-16 00:00:00")])
    legacy = obs.where("server = 'N/A'").drop("server")
    got = history.schema_backfill(legacy, obs.where("server <> 'N/A'"))
    assert sorted(r.server for r in got.collect()) == ["N/A", "east"]


def test_approximate_total_is_within_five_percent(spark):
    obs = spark.range(20000).select(F.concat(F.lit("loc-"), (F.col("id") % 5000).cast("string")).alias("location_name"))
    est = aggregates.location_total_approx(obs).first().total
    assert abs(est - 5000) <= 0.05 * 5000


def test_history_daily_groups_by_local_day(spark):
    # 03:00 UTC at UTC-5 is the previous local day.
    obs = obs_df(spark, [
        obs_row(at="2024-01-15 03:00:00", id="a", temperature_maximum=280.0, temperature_minimum=270.0, rain=12.7),
        obs_row(at="2024-01-15 12:00:00", id="b", temperature_maximum=290.0, temperature_minimum=275.0,
                condition="Rain light rain "),
        obs_row(at="2024-01-15 18:00:00", id="c", temperature_maximum=285.0, temperature_minimum=265.0, snow=12.7),
    ])
    days = {r.date.isoformat(): r for r in aggregates.history_daily(obs).collect()}
    assert set(days) == {"2024-01-14", "2024-01-15"}
    d = days["2024-01-15"]
    assert d.observations == 2 and abs(d.precip_in - 0.5) < 1e-9
    assert abs(d.high_f - (290.0 * 1.8 - 459.67)) < 1e-9 and abs(d.low_f - (265.0 * 1.8 - 459.67)) < 1e-9
    assert d.conditions == ["Clear clear sky ", "Rain light rain "]
    assert abs(days["2024-01-14"].precip_in - 0.5) < 1e-9


def test_rows_for_keys_by_id_and_by_key(spark):
    a = obs_row(id="a")
    obs = obs_df(spark, [a, a, obs_row(id="b", at="2024-01-16 00:00:00")])
    ids = spark.createDataFrame([("a",), ("a",), ("zz",)], "id string")
    assert history.rows_for_keys(obs, ids, ["id"]).count() == 2
    keys = obs.where("id = 'b'").select("dt", "location_name")
    assert [r.id for r in history.rows_for_keys(obs, keys, ["dt", "location_name"]).collect()] == ["b"]


def test_lookup_by_key_returns_each_stored_row_once(spark):
    rows = obs_df(spark, [obs_row(id="a", dt=5), obs_row(id="a", dt=5), obs_row(id="b", dt=6), obs_row(id="c", dt=5, location_name="x")])
    name = obs_row()["location_name"]
    keys = spark.createDataFrame([(5, name), (5, name), (7, name), (None, name)], "dt bigint, location_name string")
    assert [r.id for r in history.lookup_by_key(rows, keys).collect()] == ["a", "a"]
