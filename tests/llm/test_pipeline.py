"""All stages in a row over the tables with nulls, repeated rows and repeated keys."""

import os

import corpus_pipeline
from pyspark.sql import functions as F

from wxspark.llm import exact_copies


def test_pipeline_over_odd_tables(spark, data_root):
    root = f"{data_root}/odd" if os.path.isdir(f"{data_root}/odd") else f"{data_root}/sf0.001"
    given = docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root).cache()
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count(), name
        if name != "repeated passages":
            assert kept.exceptAll(docs).isEmpty(), "a filtering stage returns rows as they are"
        docs = kept
    # Most rows are clean, and of whole copies one stays.
    assert docs.count() > 0.5 * exact_copies.drop_exact_copies(given).count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.where("length > 2048").isEmpty() and packed.where("piece = 0").count() == docs.count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()
    empty = given.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, root).count() == 0
