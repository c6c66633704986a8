"""Substring deduplication by bytes: suffix arrays of shards, merged by binary search.

Stretches of windows that may occur elsewhere (:mod:`.windows`) are cut out of
the texts and dealt to shards so that equal windows meet. Each shard sorts all
suffixes of its pieces by Larsson-Sadakane refinement, and the common prefixes
of neighbours, found as Kasai's algorithm does, show which windows repeat. The
pieces of a gram that is too common for one shard spread over several, whose
sorted windows are then merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import CODES, Spans, texts
from .tables import row_key, saved
from .windows import covered, find_stretches, runs_of, split_stretches, with_places

#: Bytes of the short grams that pair up stretches.
GRAM = 40
#: Pieces in a shard, at most about; each is some hundred bytes long.
SHARD_PIECES = 2_000
#: Symbols that the first sort key packs: 9 bits each.
PACKED = 7


def suffix_array(symbols: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order.

    ``packed`` holds the first ``PACKED`` symbols of each suffix in one number.
    From there the sorted depth doubles: a suffix whose rank is still shared is
    placed among its equals by the rank of the suffix that begins where the
    sorted depth ends. Suffixes with a rank of their own are left alone.
    """
    n = len(symbols)
    order = np.argsort(packed)
    first = packed[order]
    new = np.concatenate(([True], first[1:] != first[:-1]))
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    depth = PACKED
    while True:
        alone = new & np.concatenate((new[1:], [True]))
        slots = np.flatnonzero(~alone)
        if not len(slots):
            return order
        own = order[slots]
        ahead = own + depth
        key = np.where(ahead < n, rank[np.minimum(ahead, n - 1)] + 1, 0)
        key += rank[own] * (n + 1)
        by = np.argsort(key)
        own, key = own[by], key[by]
        order[slots] = own
        new[slots] = np.concatenate(([True], key[1:] != key[:-1]))
        rank[own] = np.maximum.accumulate(np.where(new[slots], slots, 0))
        depth *= 2


def common_prefixes(symbols: np.ndarray, packed: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix, the one before it in sorted order (-1: none) and their common prefix.

    A common prefix is one shorter than that of the suffix a symbol earlier
    wherever the two are preceded by the same symbol. So only the other places
    are compared, a packed group of symbols at a time.
    """
    n = len(symbols)
    before = np.empty(n, np.int64)
    before[order] = np.concatenate(([-1], order[:-1]))
    same = np.zeros(n, bool)
    same[1:] = (before[1:] > 0) & (symbols[:-1] == symbols[before[1:] - 1])
    starts = np.flatnonzero(~same)
    found = np.zeros(len(starts), np.int64)
    live = np.flatnonzero(before[starts] >= 0)
    for key, step in ((packed, PACKED), (symbols, 1)):
        left = live
        while len(left):
            a, b = starts[left] + found[left], before[starts[left]] + found[left]
            left = left[(np.maximum(a, b) < n) & (key[np.minimum(a, n - 1)] == key[np.minimum(b, n - 1)])]
            found[left] += step
    last = np.cumsum(~same) - 1
    return before, found[last] - (np.arange(n) - starts[last])


def pack(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pieces in one array with a 0 after each (bytes count from 1), the packed symbols, and each piece's start."""
    flat = np.frombuffer(b"\0".join([*pieces, b""]), np.uint8).astype(np.int64) + 1
    ends = np.cumsum([len(x) + 1 for x in pieces])
    flat[ends - 1] = 0
    padded = np.concatenate((flat, np.zeros(PACKED, np.int64)))
    packed = np.zeros(len(flat), np.int64)
    for i in range(PACKED):
        packed = (packed << 9) | padded[i : i + len(flat)]
    return flat, packed, np.concatenate(([0], ends[:-1]))


def repeated_in_shard(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the pieces in the joined text, and which of its suffixes begin with a repeated window."""
    symbols, packed, starts = pack(pieces)
    before, common = common_prefixes(symbols, packed, suffix_array(symbols, packed))
    again = common >= length
    again[before[again]] = True
    return starts, again


def repeated_windows(texts_by_row: DataFrame, length: int, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Spans (row, first, windows) of byte windows that occur more than once in (row, text)."""
    found = find_stretches(texts_by_row, lambda text: CODES[text], length, min(GRAM, length))
    spans, forks = split_stretches(found)
    sizes = forks.groupBy("gram").agg(F.count("*").alias("n"))
    total = forks.count()
    # A common gram gets shards of its own; the others share theirs.
    shards = F.ceil(F.col("n") / shard_pieces)
    hot = F.col("n") > shard_pieces
    own = F.xxhash64("gram", F.pmod(F.xxhash64("stretch"), shards))
    placed = forks.join(sizes, "gram").select(
        "row", "first", "windows", "gram", (F.col("copies") == 1).alias("alone"),
        F.when(hot, own).otherwise(F.pmod(F.xxhash64("gram"), F.lit(total // shard_pieces + 1))).alias("shard"),
        F.when(hot, shards).otherwise(0).alias("slices"),
    )

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, text, own in zip(batch.column("row").to_pylist(), texts(batch.column("text")), batch.column("places").to_pylist(), strict=True):
                for x in own:
                    piece = text[x["first"] : x["first"] + x["windows"] + length - 1].tobytes()
                    out.append({"row": row, "piece": piece, **x})
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=schema)

    schema = pa.schema(
        [("row", pa.int64()), ("first", pa.int32()), ("windows", pa.int32()), ("gram", pa.int64()), ("alone", pa.bool_()),
         ("shard", pa.int64()), ("slices", pa.int64()), ("piece", pa.binary())]
    )
    kind = "row long, first int, windows int, gram long, alone boolean, shard long, slices long, piece binary"
    pieces = saved(with_places(texts_by_row, placed).mapInArrow(cut_out, kind), "pieces")

    def sort_shard(shard: pd.DataFrame) -> pd.DataFrame:
        starts, again = repeated_in_shard(shard["piece"].tolist(), length)
        out = [np.zeros((0, 3), np.int64)]
        for row, first, windows, alone, at in zip(shard["row"], shard["first"], shard["windows"], shard["alone"], starts.tolist(), strict=True):
            if alone:
                begin, count = runs_of(again[at : at + windows])
                out.append(np.stack((np.full(len(begin), row), begin + first, count), axis=1))
        return pd.DataFrame(np.concatenate(out), columns=["row", "first", "windows"])

    def list_windows(shard: pd.DataFrame) -> pd.DataFrame:
        """The shard's windows in sorted order, cut into ranges that all shards of the gram share."""
        prints, rows, firsts = [], [], []
        for row, first, windows, alone, piece in zip(shard["row"], shard["first"], shard["windows"], shard["alone"], shard["piece"], strict=True):
            prints.append(Spans(CODES[np.frombuffer(piece, np.uint8)]).windows(length))
            rows.append(np.full(windows, row))
            firsts.append(np.arange(first, first + windows) if alone else np.full(windows, -1))
        prints, rows, firsts = np.concatenate(prints), np.concatenate(rows), np.concatenate(firsts)
        order = np.argsort(prints)
        slices = int(shard["slices"].iloc[0])
        bounds = np.searchsorted(prints[order], np.arange(1, slices, dtype=np.uint64) * np.uint64(2**64 // slices))
        parts = [p for p in enumerate(np.split(order, bounds)) if len(p[1])]
        return pd.DataFrame(
            {"gram": shard["gram"].iloc[0], "slice": [i for i, _ in parts]}
            | {name: [x[p].tobytes() for _, p in parts] for name, x in (("prints", prints), ("rows", rows), ("firsts", firsts))}
        )

    def merge(lists: pd.DataFrame) -> pd.DataFrame:
        """Windows of one range that lie in several shards: each list is searched for those seen before."""
        prints = [np.frombuffer(x, np.uint64) for x in lists["prints"]]
        seen, shared = np.zeros(0, np.uint64), [np.zeros(0, np.uint64)]
        for own in prints:
            at = np.searchsorted(seen, own)
            both = own[seen[np.minimum(at, len(seen) - 1)] == own] if len(seen) else own[:0]
            shared.append(both)
            seen = np.sort(np.concatenate((seen, own)), kind="stable")
        shared = np.unique(np.concatenate(shared))
        out = [np.zeros((0, 3), np.int64)]
        for own, rows, firsts in zip(prints, lists["rows"], lists["firsts"], strict=True):
            firsts = np.frombuffer(firsts, np.int64)
            hit = np.isin(own, shared) & (firsts >= 0)
            out.append(np.stack((np.frombuffer(rows, np.int64)[hit], firsts[hit], np.ones(hit.sum(), np.int64)), axis=1))
        return pd.DataFrame(np.concatenate(out), columns=["row", "first", "windows"])

    result = "row long, first int, windows int"
    hot_windows = pieces.where("slices > 0").groupBy("shard").applyInPandas(
        list_windows, "gram long, slice int, prints binary, rows binary, firsts binary"
    )
    return (
        spans.union(pieces.groupBy("shard").applyInPandas(sort_shard, result))
        .union(hot_windows.groupBy("gram", "slice").applyInPandas(merge, result))
    )


def remove_repeated_bytes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Remove every byte in a string of ``length`` UTF-8 bytes that also starts anywhere else.

    Strings are judged on the input, within and across texts, never over the end
    of one. Returns a row for each row of the input: its id, ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the remaining bytes,
    which may begin or end inside a character.

    A null text counts as empty; one of fewer than ``length`` bytes stays as it
    is. A repeated row is a repeat of its text. Rows may lack an id or share it.
    """
    keyed = docs.select(row_key(id_col, text_col).alias("row"), F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    spans = repeated_windows(keyed.select("row", "text"), length, shard_pieces)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, places in zip(texts(batch.column("text")), batch.column("places").to_pylist(), strict=True):
                gone = covered(places, length, len(text)) if places else None
                runs = () if gone is None else runs_of(gone)[1]
                out.append((len(text), int(sum(runs)), len(runs), (text if gone is None else text[~gone]).tobytes()))
            counts = [pa.array(x, pa.int64()) for x in list(zip(*out, strict=True))[:3]] if out else [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *counts, pa.array([x[3] for x in out], pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept"]
            )

    kind = keyed.schema["id"].dataType.simpleString()
    done = with_places(keyed, spans, "left").mapInArrow(cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    return done.withColumnRenamed("id", id_col)
