"""Linking embeddings by cosine through E8 lattice hashing.

Each table projects the unit vectors to two blocks of eight random directions
and decodes each block to the nearest point of the E8 lattice. Vectors close to
each other mostly fall into the same cell or into the one next to it, which is
probed too. Vectors that share a cell have their cosine computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import mix
from .tables import components, saved
from .tiles import SLOT, tiled

TABLES = 16
#: Lattice blocks of a table.
BLOCKS = 2
#: Length of the unit vectors before decoding; a larger one makes smaller cells.
SCALE = 1.6


def nearest_even(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest integer points with an even sum, and the second nearest."""
    near = np.rint(x)
    error = x - near
    order = np.argsort(-np.abs(error), axis=-1)
    step = np.where(error < 0, -1.0, 1.0)

    def moved(places: np.ndarray) -> np.ndarray:
        out = near.copy()
        for place in places.T:
            np.put_along_axis(out, place[..., None], np.take_along_axis(out + step, place[..., None], -1), -1)
        return out

    one, other = moved(order[..., :1].reshape(len(x), -1)), moved(order[..., 1:2].reshape(len(x), -1))
    two = moved(order[..., :2].reshape(len(x), -1))
    odd = (near.sum(-1) % 2 != 0)[..., None]
    return np.where(odd, one, near), np.where(odd, other, two)


def lattice_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 point of each row, doubled to be whole, and a neighbouring one close to the row."""
    options = np.stack([*nearest_even(x), *(y + 0.5 for y in nearest_even(x - 0.5))])
    order = np.argsort(((options - x) ** 2).sum(-1), axis=0)
    rows = np.arange(len(x))
    return tuple((2 * options[order[i], rows]).astype(np.int64) for i in (0, 1))


def cells(vectors: np.ndarray, seed: int = 7) -> np.ndarray:
    """Keys of the cells of unit vectors: those of each table's own cell, then of its nearest neighbours."""
    random = np.random.default_rng(seed)
    keys = []
    for table in range(TABLES):
        parts = []
        for _ in range(BLOCKS):
            directions = random.standard_normal((vectors.shape[1], 8)) / 8**0.5 * SCALE
            own, other = lattice_points(vectors @ directions + random.random(8))
            parts.append([mix((p.view(np.uint64) * mix(np.arange(1, 9, dtype=np.uint64))).sum(-1, dtype=np.uint64)) for p in (own, other)])
        for picks in ((0, 0), (1, 0), (0, 1)):
            own = sum(parts[b][pick] * np.uint64(2 * b + 1) for b, pick in enumerate(picks))
            keys.append(mix(own + np.uint64(table)))
    return np.stack(keys, axis=1)


def near_vector_groups(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9, slot: int = SLOT
) -> DataFrame:
    """Link vectors whose cosine, in double precision, is at least ``cosine``.

    Returns a row for each row of the input: its id, ``n_links`` (other rows
    linked directly), ``component_id`` (the smallest id reachable by links) and
    ``kept``, whether that is the row's own. Equal vectors are compared once and
    counted as often as they occur. A vector that is null, empty, zero or has a
    null or non-finite component links with nothing. So do vectors of different
    lengths. A row without an id takes part, and is never kept.
    """
    value = F.col(vector_col).cast("array<double>")
    sound = F.exists(value, lambda x: x != 0) & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = saved(vectors.select(F.col(id_col).alias("id"), F.when(sound, value).alias("vector")).withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector"))), "vectors")
    classes = rows.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.first("vector").alias("vector"))

    def hash_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = batch.to_pandas()
            for _, own in table.groupby(table["vector"].map(len)):
                unit = np.stack(own["vector"])
                unit = unit / np.abs(unit).max(1, keepdims=True)
                own = own.assign(cells=list(cells(unit / np.linalg.norm(unit, axis=1, keepdims=True)).view(np.int64)))
                yield pa.RecordBatch.from_pandas(own, schema=schema, preserve_index=False)

    schema = pa.schema([("node", pa.int64()), ("copies", pa.int64()), ("vector", pa.list_(pa.float64())), ("cells", pa.list_(pa.int64()))])
    hashed = saved(classes.mapInArrow(hash_cells, "node long, copies long, vector array<double>, cells array<long>"), "cells")
    dealt = hashed.select("node", F.explode(F.array_distinct("cells")).alias("group"))
    shared = dealt.join(dealt.groupBy("group").count().where("count > 1").drop("count"), "group")
    members = tiled(shared.withColumn("band", F.lit(0)), slot, bands=False).join(hashed, "node")

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"a": [], "b": [], "links": []}, dtype="int64")]
        for _, own in tile.groupby(["group", tile["vector"].map(len)]):
            out.append(compare_cell(own.sort_values("node"), cosine))
        return pd.concat(out)

    found = saved(members.groupBy("tile").applyInPandas(compare, "a long, b long, links long"), "found")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    linked = components(found.where("a != b").select("a", "b"))
    placed = rows.drop("vector").join(classes.select("node", "copies"), "node", "left").join(counts, "node", "left").join(linked, "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    smallest = placed.where("component is not null").groupBy("component").agg(F.min("id").alias("smallest"))
    done = placed.join(smallest, "component", "left").withColumn("component_id", F.coalesce("smallest", "id"))
    return done.select(
        F.col("id").alias(id_col),
        (F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))).alias("n_links"),
        "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"),
    )


def compare_cell(own: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links counted for each vector of a cell (a = b), and links that connect all partners.

    A pair that shares several cells is counted in the one with the smallest key.
    """
    unit = np.stack(own["vector"])
    unit = unit / np.abs(unit).max(1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    side, node, copies, keys = own["side"].to_numpy(), own["node"].to_numpy(), own["copies"].to_numpy(), np.stack(own["cells"])
    near = unit @ unit.T >= cosine
    near &= (side[:, None] == 2) | (side[:, None] != side)
    np.fill_diagonal(near, False)
    a, b = np.nonzero(near)
    here = own["group"].iloc[0]
    # Keys of one kind are compared: own cells with own and neighbouring ones, table by table.
    first = np.ones(len(a), bool)
    per = keys.shape[1] // TABLES
    for start in range(0, len(a), 1 << 16):
        x, y = keys[a[start : start + (1 << 16)]], keys[b[start : start + (1 << 16)]]
        for table in range(TABLES):
            for i in range(table * per, (table + 1) * per):
                for j in range(table * per, (table + 1) * per):
                    first[start : start + (1 << 16)] &= (x[:, i] != y[:, j]) | (x[:, i] >= here)
    counted = np.bincount(a[first], copies[b[first]], len(own)).astype(np.int64)
    links, cluster = [(node, node, counted)], np.arange(len(own))
    for i in range(len(own)):
        others = np.unique(cluster[np.flatnonzero(near[i])])
        for other in others[others != cluster[i]]:
            k = int(np.flatnonzero(near[i] & (cluster == other))[0])
            links.append((node[[i]], node[[k]], np.zeros(1, np.int64)))
            cluster[cluster == other] = cluster[i]
    return pd.DataFrame({name: np.concatenate(x) for name, x in zip(("a", "b", "links"), zip(*links, strict=True), strict=True)})
