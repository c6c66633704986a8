"""Joining texts whose sets of word shingles overlap, by Jaccard similarity.

Candidates: each set gets the same number of keys, however large it is, and each
key is made of several min-hashes. Sets similar enough to be linked share a key
but for a chance of :data:`MISS`. Texts connected by keys form groups.

Within a group, texts are compared in tiles banded by set size: hashed bitmaps
bound each overlap from above, and only pairs that may still pass have their
sorted shingles intersected. A large group is dealt to many tiles. A few of its
texts visit them all and tie its copies together; after that, only texts
outside the group's largest cluster have to visit the other tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .arrays import LOWER_CODES, Spans, mix, texts, words
from .tables import components, discard, keep_rows, row_key, saved

BITS = 512
#: Keys of a set, and the chance that two sets just similar enough share none of them.
KEYS, MISS = 48, 1e-9
#: Shingles in one tile, about; a text takes room for its own and :data:`BITS` more.
ROOM = 4_000_000
#: Bits that mark which texts are looked at again; a few megabytes, however many texts there are.
MARKS = 1 << 26
#: Texts of each size band of a large group that visit all its tiles, about.
ANCHORS = 16


def shingles(text: np.ndarray, length: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``length`` words; all words in one run if there are fewer."""
    hashes = words(text, LOWER_CODES)[2]
    if len(hashes) >= length:
        return np.unique(Spans(hashes).windows(length))
    return Spans(hashes).of(np.zeros(1, int), np.full(1, len(hashes))) if len(hashes) else hashes


@cache
def multipliers(percent: int) -> np.ndarray:
    """A row of odd numbers for each key: as many min-hashes as :data:`MISS` allows at this similarity, 12 at most."""
    shared = 1 - MISS ** (1 / KEYS)
    each = max(1, int(math.log(shared) / math.log(min(percent, 91) / 100)))
    return np.random.default_rng(11).integers(0, 1 << 31, (KEYS, each), np.uint32) * np.uint32(2) + np.uint32(1)


def min_hash_keys(own: np.ndarray, percent: int) -> np.ndarray:
    """The keys of a set of shingles; sets at least ``percent`` % similar nearly always share one."""
    factors = multipliers(percent)
    high = (own >> np.uint64(32)).astype(np.uint32)
    least = np.full(factors.size, (1 << 32) - 1, np.uint32)
    for at in range(0, len(high), 1024):
        np.minimum(least, (factors.reshape(-1, 1) * high[at : at + 1024]).min(axis=1), out=least)
    placed = mix(least + (np.arange(len(least), dtype=np.uint64) << np.uint64(32)))
    return mix(placed.reshape(factors.shape).sum(axis=1, dtype=np.uint64))


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted arrays of distinct values have at least this Jaccard similarity."""
    a, b = (a, b) if len(a) <= len(b) else (b, a)
    both = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return 100 * both >= percent * (len(a) + len(b) - both)


def tile_links(tile: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a tile; a pair already in one cluster isn't compared again.

    Visitors are compared with the others, not among themselves.
    """
    tile = tile.sort_values(["group", "n", "node"])
    sets = [np.frombuffer(x, np.uint64) for x in tile["shingles"]]
    node, visits, n = (tile[c].to_numpy() for c in ("node", "visits", "n"))
    cluster = pd.factorize(tile["cluster"])[0]
    flags = np.zeros((len(sets), BITS), bool)
    for i, own in enumerate(sets):
        flags[i, own & np.uint64(BITS - 1)] = True
    bitmaps = np.packbits(flags, axis=1).view(np.uint64)
    # Groups lie one after the other, each by size: the sets small enough to match the i-th end at upto[i].
    group = pd.factorize(tile["group"])[0].astype(np.int64) << 40
    upto = np.searchsorted(group + n, group + n * 100 // percent, side="right")
    links = []
    for i in range(len(sets)):
        j = np.arange(i + 1, upto[i])
        j = j[(cluster[j] != cluster[i]) & ~(visits[j] & visits[i])]
        apart = np.bitwise_count(bitmaps[j] ^ bitmaps[i]).sum(axis=1, dtype=np.int64)
        # Each bit that differs takes a shingle that only one of the two sets has.
        overlap = (n[j] + n[i] - apart) // 2
        for k in j[100 * overlap >= percent * (n[j] + n[i] - overlap)].tolist():
            if cluster[k] != cluster[i] and similar(sets[i], sets[k], percent):
                cluster[cluster == cluster[k]] = cluster[i]
                links.append((node[i], node[k]))
    return links


def dealt(members: DataFrame, percent: int, room: int) -> DataFrame:
    """Add ``band``, ``home`` (the text's tile), ``large`` and ``anchor`` to (node, group, n, ...).

    Small groups share a tile. A large one has tiles of its own for each band of
    set sizes, and similar sets are in the same or neighbouring bands.
    """
    banded = members.withColumn("band", F.floor(F.log("n") / math.log(100 / min(percent, 99))).cast("int"))
    bands = banded.groupBy("group", "band").agg(F.sum(F.col("n") + BITS).alias("size"), F.count("*").alias("texts"))
    groups = bands.groupBy("group").agg(F.sum("size").alias("whole"))
    total = groups.agg(F.coalesce(F.sum("whole"), F.lit(0))).first()[0]
    large = F.col("whole") > room
    slot = F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / room))
    shared = F.xxhash64(F.pmod(F.xxhash64("group"), F.lit(total // room + 1)))
    return (
        banded.join(bands.join(groups, "group"), ["group", "band"])
        .withColumn("large", large)
        .withColumn("home", F.when(large, F.xxhash64("group", "band", slot)).otherwise(shared))
        .withColumn("anchor", large & (F.pmod(F.xxhash64("node", F.lit(1)), F.ceil(F.col("texts") / ANCHORS)) == 0))
        .drop("size", "texts", "whole")
    )


def visiting(visitors: DataFrame, texts_once: DataFrame) -> DataFrame:
    """A row for each tile of its group, other than its home, that a visitor may find similar sets in."""
    homes = texts_once.where("large").select("group", F.col("band").alias("near"), F.col("home").alias("tile")).distinct()
    near = visitors.withColumn("near", F.explode(F.array(*(F.col("band") + i for i in (-1, 0, 1)))))
    return near.join(homes, ["group", "near"]).where("tile != home").drop("near")


def linked_texts(gathered: DataFrame, percent: int, room: int) -> DataFrame:
    """(node, component) of the similar sets within the groups of (node, group, n, shingles, and what :func:`dealt` adds)."""

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(tile_links(tile, percent), columns=["a", "b"], dtype="int64")

    def links(tiles: DataFrame) -> DataFrame:
        columns = tiles.select("tile", "group", "node", "n", "shingles", "cluster", "visits")
        return saved(columns.groupBy("tile").applyInPandas(compare, "a long, b long"), "similar")

    def side(visits: bool, cluster: Column) -> dict[str, Column]:
        return {"visits": F.lit(visits), "cluster": cluster}

    anchors = visiting(gathered.where("anchor"), gathered)
    at_home = gathered.withColumn("tile", F.col("home"))
    found = links(at_home.unionByName(anchors).withColumns(side(False, F.col("node"))))
    clusters = components(found)

    # Of a large group, what lies outside its largest cluster meets the texts of all other tiles.
    placed = gathered.where("large").select("node", "group", "n").join(clusters, "node", "left")
    placed = saved(placed.select("node", "group", "n", F.coalesce("component", "node").alias("cluster")), "clusters")
    sizes = placed.groupBy("group", "cluster").agg(F.count("*").alias("texts"))
    main = sizes.groupBy("group").agg(F.max(F.struct("texts", "cluster")).alias("main")).select("group", "main.cluster")
    outside = placed.join(main, ["group", "cluster"], "left_anti")
    parts = outside.groupBy("group").agg(F.ceil(F.sum(F.col("n") + BITS) / room).alias("parts"))
    part = F.pmod(F.xxhash64("node", F.lit(2)), F.col("parts"))
    visitors = visiting(gathered.join(outside.select("node", "cluster"), "node"), gathered).join(parts, "group")
    visitors = visitors.withColumn("tile", F.xxhash64("tile", part)).withColumn("visits", F.lit(True))
    hosts = gathered.join(placed.select("node", "cluster"), "node").join(parts, "group")
    hosts = hosts.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    hosts = hosts.withColumn("tile", F.xxhash64("home", "part")).withColumn("visits", F.lit(False)).drop("part")
    across = links(hosts.unionByName(visitors))
    return clusters if across.isEmpty() else components(found.union(across))


def sharing_keys(sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect all sets of (node, keys) with a key in common.

    Sets of one batch are linked to the smallest of them at once, which alone
    looks for the key elsewhere. So keys are shuffled once, and one that very
    many sets share has a row for each batch at most.
    """

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("keys").flatten().to_numpy()
            nodes = np.repeat(batch.column("node").to_numpy(), batch.column("keys").value_lengths().to_numpy())
            order = np.lexsort((nodes, keys))
            keys, nodes = keys[order], nodes[order]
            first = np.ones(len(keys), bool)
            first[1:] = keys[1:] != keys[:-1]
            least = nodes[first][np.cumsum(first) - 1]
            pairs = np.unique(np.stack((least, nodes), axis=1)[least != nodes], axis=0)
            # A link that is settled gets a key of its own, so that it stays alone.
            alone = mix(mix(pairs[:, 0].astype(np.uint64)) ^ pairs[:, 1].astype(np.uint64)).view(np.int64)
            columns = [np.concatenate(x) for x in ((keys[first], alone), (nodes[first], pairs[:, 0]), (nodes[first], pairs[:, 1]))]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["key", "node", "other"])

    tied = sets.select("node", "keys").mapInArrow(tie, "key long, node long, other long")
    hub = F.min("node").over(Window.partitionBy("key"))
    links = tied.withColumn("hub", hub).where("node != hub or node != other")
    return links.select(F.explode(F.array(F.struct(F.col("node").alias("a"), F.col("hub").alias("b")), F.struct(F.col("other").alias("a"), F.col("node").alias("b")))).alias("link")).select("link.*")


def likely_rows(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows (row, text) whose key may be among those of ``wanted``, so that few other texts are shuffled to find out.

    Keys are marked in a bitmap of :data:`MARKS` bits, which all executors get.
    """
    part = MARKS // 64
    places = wanted.select(F.pmod("row", F.lit(MARKS)).alias("place")).repartition(64, F.floor(F.col("place") / part))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            place = batch.column("place").to_numpy()
            for number in np.unique(place // part).tolist():
                parts.setdefault(number, np.zeros(part, bool))[place[place // part == number] % part] = True
        yield pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int64()), pa.array([np.packbits(x).tobytes() for x in parts.values()], pa.binary())], ["part", "bits"])

    bits = np.zeros((64, part // 8), np.uint8)
    for x in places.mapInArrow(mark, "part long, bits binary").collect():
        bits[x["part"]] = np.frombuffer(x["bits"], np.uint8)
    shared = rows.sparkSession.sparkContext.broadcast(bits.ravel())

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("row").to_numpy() % MARKS
            yield batch.filter(pa.array((shared.value[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1).astype(bool)))

    return rows.mapInArrow(keep, rows.schema)


def near_copy_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 5, percent: int = 80, room: int = ROOM
) -> DataFrame:
    """Group texts linked by a Jaccard similarity of at least ``percent`` % of their ``length``-word shingles.

    Words are runs without white space, A-Z in lower case. Returns a row for each
    row of the input: its id, ``n_shingles``, ``component_id``, the smallest id
    reachable through links, ``kept``, whether the row is the one with that id, and
    ``row_key`` (:func:`.tables.row_key`). Texts with equal sets are one node of
    the graph.

    A null, empty or blank text has no shingles, links with nothing and is kept.
    Rows without an id take part; a group with no id at all has a null
    component_id. Rows that share an id count one by one; repeated rows are kept
    or not together.
    """
    keyed = docs.select(row_key(id_col, text_col).alias("row"), F.col(text_col).alias("text"), F.col(id_col).alias("id"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, nodes, keys = [], [], []
            for text in texts(batch.column("text")):
                own = shingles(text, length)
                counts.append(len(own))
                nodes.append(int(mix(mix(own).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0]))
                keys.append(min_hash_keys(own, percent).view(np.int64) if len(own) else None)
            columns = [batch.column("row"), batch.column("id"), pa.array(counts, pa.int64()), pa.array(nodes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "id", "n", "node", "keys"])

    kind = keyed.schema["id"].dataType.simpleString()
    sets = saved(keyed.mapInArrow(describe, f"row long, id {kind}, n long, node long, keys array<long>"), "sets")
    # Each different set once: a key that occurs twice then links two of them.
    different = saved(sets.where("n > 0").select("node", "row", "n", "keys").dropDuplicates(["node"]), "different")
    groups = components(sharing_keys(different))
    members = saved(dealt(different.drop("keys").join(groups.withColumnRenamed("component", "group"), "node"), percent, room), "members")
    discard(different)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = pa.array([shingles(text, length).tobytes() for text in texts(batch.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), own], [*names, "shingles"])

    names = members.drop("row").columns
    texts_once = likely_rows(keyed.select("row", "text"), members).join(members, "row").dropDuplicates(["node"]).select(*names, "text")
    kinds = ", ".join(f"{x.name} {x.dataType.simpleString()}" for x in members.drop("row").schema)
    gathered = saved(texts_once.mapInArrow(gather, f"{kinds}, shingles binary"), "shingles")
    linked = linked_texts(gathered, percent, room)
    discard(gathered)

    placed = sets.drop("keys").join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = F.min(F.struct(F.isnull("id"), "id", "row")).alias("first")
    placed = placed.join(placed.where("n > 0").groupBy("component").agg(first), "component", "left")
    linked = F.col("n") > 0
    return placed.select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when(linked, F.col("first.id")).otherwise(F.col("id")).alias("component_id"),
        (~linked | (F.col("row") == F.col("first.row"))).alias("kept"),
        F.col("row").alias("row_key"),
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group that :func:`near_copy_groups` finds, with all its columns."""
    return keep_rows(docs, near_copy_groups(docs, id_col, text_col, length, percent).where("kept"), id_col, text_col)
