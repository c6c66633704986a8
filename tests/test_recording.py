"""Coverage and audit of the recording loop, and carrying a history to another installation."""

import os
from hashlib import md5

import pytest
from pyspark.sql import functions as F
from wxspark.plans import location_jobs
from wxspark.sources.documents import weather_documents

from .builders import  payload


def test_a_second_cache_fill_adds_nothing(spark, data_root, work):
    root = f"{data_root}/sf0.01"
    first = location_jobs.location_cache_fill(spark, root, cache_path=f"{work}/cache")
    assert first.count() > 0
    assert location_jobs.location_cache_fill(spark, root, as_of="2025-02-01 00:00:00", cache_path=f"{work}/cache").count() == 0
    location_jobs.location_resolve(spark, root, cache_path=f"{work}/cache")
    stored = spark.read.parquet(f"{work}/cache")
    assert stored.count() == first.count() == stored.select(F.countDistinct("id")).first()[0]
