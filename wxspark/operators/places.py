"""Physical places behind recorded positions, and the histories joined per place.

Two positions are linked when they lie in the box that the nearest-location
lookup uses. A place is a set of positions that reach each other over links.
Positions are gathered in grid cells of just under half a box, so all positions
of a cell are linked anyway, and so are those of touching cells. Links are thus
sought between cells, and a crowded cell costs no more than an empty one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..session import checkpoint_root
from .history import first_per_key
from .locations import NEAREST_LAT_BOX, NEAREST_LON_BOX

# Two cells together stay below the box, with room for rounding at a cell's edge.
LAT_CELL, LON_CELL = 0.0034, 0.0039
# Cells further apart than this hold no linked positions.
REACH = 3
# Parts in which the positions of a crowded cell are thinned out first.
SLICES = 64

PLACE = ["place_latitude", "place_longitude"]


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``: the smallest node it reaches.

    In turns, each node points its larger neighbours and then its smaller ones
    to the smallest node it knows, until nothing changes. The number of turns
    grows with the logarithm of the longest chain.
    """
    checkpoint_root(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    mark = None
    while True:
        both = edges.union(edges.select("b", "a")).distinct()
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(low, "a").where("b >= a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = smaller.union(low).distinct().checkpoint(eager=True)
        before, mark = mark, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == before:
            return edges.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")


def _cell(row: Column, column: Column) -> Column:
    return F.shiftleft(row, 32) + column


def _outermost(points: DataFrame, keys: list[str]) -> DataFrame:
    """The points that no other point of the same keys exceeds both in ``up`` and in ``side``."""
    ahead = Window.partitionBy(*keys).orderBy(F.desc("up"), F.desc("side")).rowsBetween(Window.unboundedPreceding, -1)
    return points.withColumn("_best", F.max("side").over(ahead)).where("_best IS NULL OR side > _best").drop("_best")


def _diagonal_links(pairs: DataFrame, positions: DataFrame) -> DataFrame:
    """Those of the diagonal cell pairs that hold a linked pair of positions.

    If any positions of two such cells are linked, so are two that lie outermost
    towards the other cell. Only these are compared.
    """
    def towards(own: str, sign: int) -> DataFrame:
        points = pairs.join(positions.withColumnRenamed("cell", own), own)
        points = points.select(
            "a", "b", (F.col("latitude") * sign).alias("up"), (F.col("longitude") * F.col("east") * sign).alias("side"),
            F.pmod(F.xxhash64("latitude", "longitude"), F.lit(SLICES)).alias("slice"),
        )
        return _outermost(_outermost(points, ["a", "b", "slice"]), ["a", "b"]).drop("slice")

    lower, upper = towards("a", 1), towards("b", -1).withColumnsRenamed({"up": "down", "side": "back"})
    linked = (F.abs(F.col("up") + F.col("down")) < NEAREST_LAT_BOX) & (F.abs(F.col("side") + F.col("back")) < NEAREST_LON_BOX)
    return lower.join(upper, ["a", "b"]).where(linked).select("a", "b").distinct()


def places(positions: DataFrame) -> DataFrame:
    """``latitude, longitude`` of every position with its place: the southernmost, then westernmost position of it."""
    checkpoint_root(positions.sparkSession)
    row, column = F.floor(F.col("latitude") / LAT_CELL), F.floor(F.col("longitude") / LON_CELL)
    located = positions.select("latitude", "longitude").distinct().withColumns({"row": row, "column": column})
    located = located.withColumn("cell", _cell(F.col("row"), F.col("column"))).checkpoint(eager=True)
    cells = located.groupBy("cell", "row", "column").agg(
        F.min("latitude").alias("south"), F.max("latitude").alias("north"), F.min("longitude").alias("west"), F.max("longitude").alias("east")
    )
    steps = [(i, j) for i in range(REACH + 1) for j in range(-REACH, REACH + 1) if i or j > 0]
    around = cells.withColumn("step", F.explode(F.array(*[F.struct(F.lit(i).alias("up"), F.lit(j).alias("side")) for i, j in steps])))
    around = around.withColumn("b", _cell(F.col("row") + F.col("step.up"), F.col("column") + F.col("step.side"))).alias("l")
    met = around.join(cells.alias("u"), F.col("b") == F.col("u.cell"))
    up, side = F.col("step.up"), F.col("step.side")
    lat_gap = F.col("u.south") - F.col("l.north")
    lon_gap = F.when(side > 0, F.col("u.west") - F.col("l.east")).otherwise(F.col("l.west") - F.col("u.east"))
    near = ((up < 2) | (lat_gap < NEAREST_LAT_BOX)) & ((F.abs(side) < 2) | (lon_gap < NEAREST_LON_BOX))
    met = met.where(near).select(F.col("l.cell").alias("a"), "b", F.signum(side).alias("east"), ((up > 1) & (F.abs(side) > 1)).alias("diagonal"))
    met = met.checkpoint(eager=True)
    alone = cells.select(F.col("cell").alias("a"), F.col("cell").alias("b"))
    links = [alone, met.where("NOT diagonal").select("a", "b"), _diagonal_links(met.where("diagonal"), located)]
    of_place = located.join(components(reduce(DataFrame.union, links)), F.col("cell") == F.col("node"))
    corner = of_place.groupBy("component").agg(F.min(F.struct("latitude", "longitude")).alias("_p"))
    return of_place.join(corner, "component").select(
        "latitude", "longitude", F.col("_p.latitude").alias(PLACE[0]), F.col("_p.longitude").alias(PLACE[1])
    )


def recorded_names(cache: DataFrame, obs: DataFrame) -> DataFrame:
    """Each position's names and zip codes with the number of cache rows that have them; 0 for recorded names."""
    at = ["latitude", "longitude", "location_name"]
    cached = cache.groupBy(*at, "zipcode").agg(F.count("*").alias("cache_rows"))
    seen = obs.select(*at).distinct().select(*at, F.lit(None).cast("int").alias("zipcode"), F.lit(0).cast("bigint").alias("cache_rows"))
    return cached.unionByName(seen)


def joined_history(obs: DataFrame, place_of: DataFrame) -> DataFrame:
    """The observations of each place as one history: of those with the same dt, the one with the smallest id."""
    located = obs.select(*schemas.OBS_COLUMNS).join(place_of, ["latitude", "longitude"])
    return first_per_key(located, [*PLACE, "dt"], ["id"]).select(*PLACE, *schemas.OBS_COLUMNS)


def location_places(named: DataFrame, place_of: DataFrame, history: DataFrame) -> DataFrame:
    """One row per place: its names, zip codes, cache rows and observations.

    Takes :func:`recorded_names`, :func:`places` and :func:`joined_history`.
    """
    found = named.join(place_of, ["latitude", "longitude"]).groupBy(*PLACE).agg(
        F.array_sort(F.collect_set("location_name")).alias("names"),
        F.array_sort(F.collect_set("zipcode")).alias("zipcodes"),
        F.sum("cache_rows").alias("cache_rows"),
    )
    counts = history.groupBy(*PLACE).agg(F.count("*").alias("observations"))
    return found.join(counts, PLACE, "left").select(
        F.col(PLACE[0]).alias("latitude"), F.col(PLACE[1]).alias("longitude"), "names", "zipcodes", "cache_rows",
        F.coalesce("observations", F.lit(0)).alias("observations"),
    )
