"""Telling most rows without a partner apart before a join, so that only the others are shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of 64 bits that all marks share. At most so many rows are broadcast, whatever the number of keys.
WORDS = 1 << 21


def with_possible(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Add ``_possible``: false only where no row of ``keys`` equals the row in the columns ``on``.

    Each key marks one of 2**27 bits by its hash. A million keys make fewer than
    one in a hundred other rows possible too, so an exact join has to follow.
    The columns must have the same types on both sides.
    """
    key_hash = F.xxhash64(*on)
    word, bit = F.pmod(key_hash, F.lit(WORDS)).alias("_word"), F.shiftrightunsigned(key_hash, 58).cast("int")
    marks = keys.groupBy(word).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
    marked = rows.withColumn("_word", word).join(F.broadcast(marks), "_word", "left")
    return marked.withColumn("_possible", F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))).drop("_word", "_bits")
