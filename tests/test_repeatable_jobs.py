"""Jobs run twice, values at the edge of their types, and batches without a valid row."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from wxspark.functions.times import from_epoch
from wxspark.operators import locations
from wxspark.plans import history_reports
from wxspark.sources import archive as arch

from .builders import obs_df, obs_row as obs


def test_merge_keeps_a_row_that_replaces_a_copy_in_the_count(spark, work):
    a, b, c = (obs(id=x, location_name=x) for x in "abc")
    arch.write_months(obs_df(spark, [a, a, b]), f"{work}/t")
    arch.merge_into_archive(spark, f"{work}/t", obs_df(spark, [c]), f"{work}/s1")
    assert sorted(r.id for r in arch.archive_scan(spark, f"{work}/t").collect()) == ["a", "b", "c"]
    arch.merge_into_archive(spark, f"{work}/t", obs_df(spark, [a, b]), f"{work}/s2")
    assert not arch.path_exists(spark, f"{work}/s2"), "an unchanged month is not staged"


def test_merging_needs_both_archives(spark, work):
    arch.write_months(obs_df(spark, [obs()]), f"{work}/t")
    with pytest.raises(FileNotFoundError):
        arch.merge_archives(spark, f"{work}/none", f"{work}/t", f"{work}/s")


def test_an_emptied_month_is_no_longer_stored(spark, work):
    arch.write_months(obs_df(spark, [obs(id="a")]), f"{work}/h")
    assert len(arch.stored_months(spark, f"{work}/h")) == 1
    assert arch.delete_from_archive(spark, f"{work}/h", spark.createDataFrame([("a",)], "id string"), f"{work}/s") == 1
    assert arch.stored_months(spark, f"{work}/h") == set()


def test_empty_input_writes_an_empty_archive(spark, work):
    assert arch.archive_write(obs_df(spark, []), f"{work}/e").count() == 0


def test_jobs_read_everything_by_default(spark, data_root):
    root = f"{data_root}/sf0.001"
    total = history_reports.read_history(spark, root).count()
    assert history_reports.archive_read_count(spark, root).first()[0] == total
    assert history_reports.archive_page(spark, root).count() == total


def test_values_that_no_type_holds(spark):
    far = spark.createDataFrame([(10**13,), (-(2**63),), (0,)], "s long").select(from_epoch(F.col("s")))
    assert [r[0] is None for r in far.collect()] == [True, True, False]
    request = spark.createDataFrame([(1, "000000000012345")], "request_id long, search string")
    assert locations.location_requests_from_text(spark, request).first().zipcode == 12345
