"""From raw documents to training sequences: one stage after the other over the whole corpus.

Each stage takes (spark, docs, root) and returns a DataFrame, which is written
as Parquet and read again as the next one's ``docs``. All but the last return
the columns of the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxspark.llm import exact_copies, near_copies, packing, queries, repeated_words, toxicity
from wxspark.llm.tables import saved


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model, learnt from the ``labels`` table, lets pass."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, root, docs), queries.TOXIC)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that is equal but for white space."""
    return exact_copies.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group linked by five-word shingles at a similarity of 0.8."""
    return near_copies.drop_near_copies(docs, length=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document without the passages of 35 words or more that occur again."""
    return repeated_words.remove_repeated_words(docs, length=35).select("row.*").withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of each piece of a document, with its place in a training sequence of 2048 tokens."""
    return packing.pack(packing.token_pieces(docs, size=2048), size=2048)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of the folder."""
    docs = queries.read(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
