"""The operators applied to the tables of a folder, ``<root>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import benchmark_text, bpe, centroids, exact_copies, main_text, near_copies, near_vectors, packing, repeated_words, suffixes, toxicity, urls

#: Rules for hosts and what lies below them: (host, path, verdict).
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
#: Score from which a text counts as toxic.
TOXIC = 0.3


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def exact_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are equal but for white space, and which of them stays."""
    return exact_copies.exact_copies(read(spark, root, "documents")).drop("row_key")


def toxicity_model(spark: SparkSession, root: str, docs: DataFrame) -> toxicity.Model:
    """Learn from the labelled documents outside the held-out quarter."""
    labels = read(spark, root, "labels").where(~held_out())
    return toxicity.train(toxicity.labelled_texts(docs, labels))


def held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is to be labelled toxic; a quarter of the labels is held out for measuring."""
    docs = read(spark, root, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, root, docs))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "passages")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block each page by its URL."""
    return urls.judge_urls(read(spark, root, "pages"), URL_RULES)


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents connected by nearly equal sets of three-word shingles (Jaccard similarity 0.9)."""
    return near_copies.near_copy_groups(read(spark, root, "documents"), length=3, percent=90).drop("kept", "row_key")


def without_repeated_words(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the passages of 35 words that occur again."""
    done = repeated_words.remove_repeated_words(read(spark, root, "documents"), length=35, digest=True)
    return done.select("row.doc_id", "n_words", "n_removed", "kept_sha256")


def without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the strings of 200 bytes that occur again."""
    done = suffixes.remove_repeated_bytes(read(spark, root, "documents"), length=200)
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(read(spark, root, "documents"), size=2048, keep_ids=False), size=2048)


def byte_level_bpe(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document, encoded to byte-level BPE and decoded again."""
    return bpe.bpe_round_trip(read(spark, root, "documents"), keep_ids=False)


def near_vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings linked by a cosine of 0.9 or more."""
    return near_vectors.near_vector_groups(read(spark, root, "embeddings"), cosine=0.9)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return main_text.main_texts(read(spark, root, "pages"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings around 16 centroids after three rounds."""
    return centroids.cluster_vectors(read(spark, root, "embeddings"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, how many words of theirs, and of which items."""
    found = benchmark_text.benchmark_matches(read(spark, root, "documents"), read(spark, root, "benchmark"))
    items = F.array_sort(F.transform("items", lambda x: x["item"].cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "items",
    )
