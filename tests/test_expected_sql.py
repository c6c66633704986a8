"""Every job with expected-result SQL beside it returns the rows the SQL states, over the shipped tables."""

from __future__ import annotations

import pytest

from wxspark.plans import location_jobs

from .helpers import assert_same_rows, duck_over, duck_rows, spark_rows


def test_cache_fill_matches_sql_apart_from_new_ids(spark, data_root):
    folder = f"{data_root}/sf0.01"
    df = location_jobs.location_cache_fill(spark, folder)
    cols, expected = duck_rows(duck_over(folder), location_jobs.LOCATION_CACHE_FILL_WITHOUT_IDS_SQL)
    assert df.select("id").distinct().count() == df.count()
    assert_same_rows(spark_rows(df.drop("id")), expected)
