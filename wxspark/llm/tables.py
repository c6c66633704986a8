"""Intermediate tables, row keys, and connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import run_folder


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs no recomputation,
    and column pruning, filters and join sizes come from Parquet. A table that a
    result is still read from is left to the clean-up of the checkpoint folder;
    others go by :func:`discard`.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.own_folder = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table that :func:`saved` returned and nothing reads any more."""
    path = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(table.own_folder)
    path.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def row_key(id_col: str, text_col: str) -> Column:
    """A 64-bit key of a row from its id and text.

    It tells apart rows that share an id or have none; whole copies of a row
    share the key and get the same result each.
    """
    return F.xxhash64(F.col(id_col), F.col(text_col))


def keep_rows(docs: DataFrame, keys: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` whose :func:`row_key` is in the ``row_key`` column of ``keys``; of repeated rows, one."""
    rows = docs.select(row_key(id_col, text_col).alias("row_key"), F.struct(*docs.columns).alias("row"))
    return rows.join(keys.select("row_key"), "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")


def components(links: DataFrame) -> DataFrame:
    """Every node of the links (a, b) with ``component``, the smallest node it is connected to.

    Two steps alternate until every component is a star around its smallest
    node: each node links its larger neighbours to the smallest node it sees,
    then its smaller ones. Both are a grouped minimum and a join, never add
    links, and need about as many rounds as the logarithm of the longest chain.
    """
    down = saved(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    while True:
        both = down.union(down.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = both.join(least, "a").where("b > a").select("b", F.least("a", "low").alias("low"))
        larger = saved(larger.distinct().toDF("a", "b"), "larger")
        discard(down)
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").where("b != low").select("b", "low").union(least)
        down = saved(smaller.distinct().toDF("a", "b"), "smaller")
        discard(larger)
        forks = down.groupBy("a").count().where("count > 1").select("a")
        if forks.union(down.select("a").join(down.select(F.col("b").alias("a")), "a", "left_semi")).isEmpty():
            return down.union(down.select("b", "b").distinct()).toDF("node", "component")
