"""Comparing the members of groups of any size in tiles of bounded size.

Small groups share a tile. A larger one is dealt to slots, and each pair of
slots is a tile of its own, so no task ever holds more than two slots' members.
Members carry a band, and only members of the same or neighbouring bands need
comparing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members of one slot, at most about.
SLOT = 1_000


def tiled(members: DataFrame, slot: int = SLOT, bands: bool = True) -> DataFrame:
    """Add ``tile`` and ``side`` to (group, node, band, ...), a row for each tile a member takes part in.

    Without ``bands``, all members of a group have the same one.

    Within a tile, members of side 0 and 1 are to be compared with each other;
    where all are of side 2, every pair of the same group is.
    """
    sizes = members.groupBy("group").agg(F.count("*").alias("members"))
    total = sizes.agg(F.coalesce(F.sum("members"), F.lit(0))).first()[0]
    shared = F.struct(F.xxhash64(F.pmod(F.xxhash64("group"), F.lit(total // slot + 1))).alias("tile"), F.lit(2).alias("side"))
    others = F.sequence(F.lit(0), F.col("slots") - 1)

    def tile(low_band, low, high_band, high, side):
        return F.struct(F.xxhash64("group", low_band, low, high_band, high).alias("tile"), side.alias("side"))

    band, own = F.col("band"), F.col("slot")
    same = F.transform(
        others,
        lambda x: tile(band, F.least(own, x), band, F.greatest(own, x), F.when(own == x, 2).when(own < x, 0).otherwise(1)),
    )
    above = F.transform(others, lambda x: tile(band, own, band + 1, x, F.lit(0)))
    below = F.transform(others, lambda x: tile(band - 1, x, band, own, F.lit(1)))
    return (
        members.join(sizes, "group")
        .withColumn("slots", F.ceil(F.col("members") / slot).cast("int"))
        .withColumn("slot", F.pmod(F.xxhash64("node"), F.col("slots")).cast("int"))
        .withColumn("at", F.explode(F.when(F.col("slots") == 1, F.array(shared)).otherwise(F.concat(same, above, below) if bands else same)))
        .select("*", "at.*")
        .drop("members", "slots", "slot", "at")
    )
