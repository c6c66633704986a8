"""Finding benchmark items in training texts, with suffix arrays over the training texts.

Each task sorts the suffixes of a shard of documents by their words and looks
every suffix of the benchmark up in them by binary search. What lies together
in one text and one item is a longer verbatim match. Documents aren't shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import LOWER_CODES, texts, words
from .toxicity import GAP

#: Words of a shard, about. A longer document is cut into overlapping shards.
SHARD = 1 << 20
#: Characters of the benchmark sent to the executors at once; a larger one is searched in several passes.
BLOCK = 32_000_000


@dataclass
class Suffixes:
    """Suffixes of benchmark items that begin a whole window.

    ``windows`` has the different ones by length, as rows of word hashes; the
    ``item`` and ``start`` of row i are at ``begins[i]`` to ``begins[i + 1]``.
    """

    ids: list
    windows: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def item_suffixes(items: list[tuple], length: int) -> Suffixes:
    """The suffixes of items (id, text): a window of ``length`` words each, or the whole item if that is shorter."""
    numbers, by_length = {}, {}
    for (item, _), text in zip(items, texts(pa.array([x[1] for x in items], pa.string())), strict=True):
        own = words(text, LOWER_CODES, GAP)[2]
        if len(own):
            size = min(length, len(own))
            number = numbers.setdefault(item, len(numbers))
            by_length.setdefault(size, []).append((np.lib.stride_tricks.sliding_window_view(own, size), number))
    windows = []
    for found in by_length.values():
        rows = np.concatenate([x for x, _ in found])
        item = np.concatenate([np.full(len(x), number) for x, number in found])
        start = np.concatenate([np.arange(len(x)) for x, _ in found])
        different, which, counts = np.unique(rows, axis=0, return_inverse=True, return_counts=True)
        order = np.argsort(which.ravel(), kind="stable")
        windows.append((different, np.concatenate(([0], np.cumsum(counts))), item[order], start[order]))
    return Suffixes(list(numbers), windows)


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Where the suffixes begin, sorted by at least their first ``depth`` symbols: ranks of spans twice as long each time."""
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    order, step = np.argsort(rank), 1
    while step < depth:
        pair = rank * (len(rank) + 1)
        pair[:-step] += rank[step:] + 1
        order = np.argsort(pair)
        pair = pair[order]
        rank[order] = np.concatenate(([0], np.cumsum(pair[1:] != pair[:-1])))
        step *= 2
    return order


def search(symbols: np.ndarray, order: np.ndarray, wanted: np.ndarray, after: bool) -> np.ndarray:
    """For each row of ``wanted``, how many suffixes begin with less, or with less or the same (``after``)."""
    padded = np.concatenate((symbols, np.zeros(wanted.shape[1], symbols.dtype)))
    low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(order))
    rows, columns = np.arange(len(wanted)), np.arange(wanted.shape[1])
    while (low < high).any():
        middle = np.minimum((low + high) // 2, len(order) - 1)
        found = padded[order[middle][:, None] + columns]
        first = (found != wanted).argmax(axis=1)
        a, b = found[rows, first], wanted[rows, first]
        before = (a < b) | (a == b) & after
        low, high = np.where((low < high) & before, middle + 1, low), np.where((low < high) & ~before, middle, high)
    return low


def spread(counts: np.ndarray) -> np.ndarray:
    """0 to n - 1 for each count n, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def occurrences(symbols: np.ndarray, suffixes: Suffixes, shard: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Windows in a sequence of symbols: length, then place, item and start in the item of each occurrence."""
    widest = max((x[0].shape[1] for x in suffixes.windows), default=1)
    for at in range(0, len(symbols), shard):
        own = symbols[at : at + shard + widest - 1]
        order = suffix_array(own, widest)
        for wanted, begins, item, start in suffixes.windows:
            low, high = search(own, order, wanted, False), search(own, order, wanted, True)
            counts = high - low
            place = order[np.repeat(low, counts) + spread(counts)]
            which = np.repeat(np.arange(len(wanted)), counts)
            place, which = place[place < shard], which[place < shard]
            uses = np.diff(begins)[which]
            use = np.repeat(begins[which], uses) + spread(uses)
            yield wanted.shape[1], at + np.repeat(place, uses), item[use], start[use]


def longest_matches(length: int, place: np.ndarray, item: np.ndarray, start: np.ndarray, owner: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """(owner, item, words, place, start in the item) of the longest match of each item with each owner.

    Windows that follow each other in both the item and the text are one match.
    """
    order = np.lexsort((place, place - start, item, owner))
    place, item, start, owner = (x[order] for x in (place, item, start, owner))
    new = np.ones(len(place), bool)
    new[1:] = (np.diff(place) != 1) | (np.diff(start) != 1) | (np.diff(item) != 0) | (np.diff(owner) != 0)
    first = np.flatnonzero(new)
    size = np.diff(first, append=len(place)) + length - 1
    best = np.lexsort((place[first], -size, item[first], owner[first]))
    head = first[best]
    keep = np.ones(len(best), bool)
    keep[1:] = (np.diff(item[head]) != 0) | (np.diff(owner[head]) != 0)
    for i, x in zip(head[keep].tolist(), size[best][keep].tolist(), strict=True):
        yield int(owner[i]), int(item[i]), x, int(place[i]), int(start[i])


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    length: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    shard: int = SHARD,
    block: int = BLOCK,
) -> DataFrame:
    """Find every run of ``length`` words that a document shares with a benchmark item.

    Words are runs of ASCII letters, digits and other than ASCII characters, A-Z
    in lower case. An item with fewer words counts as a whole. Returns a row for
    each row of ``docs``: its id, ``n_words``, ``n_hit`` (words inside a match),
    ``hits`` (runs of such words as (start, stop)) and ``items``: the longest
    match of each item found, as (item, words, start, item_start).

    Null, empty and wordless texts and items match nothing. Items that share an
    id are one item, and repeated documents have a row each.
    """
    given = benchmark.select(F.col(item_col).alias("item"), F.coalesce(item_text_col, F.lit("")).alias("text"))
    blocks = given.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0] // block + 1
    item_kind = given.schema["item"].dataType.simpleString()
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kinds = {
        "id": own.schema["id"].dataType.simpleString(),
        "text": "string",
        "n_words": "long",
        "hits": "array<struct<start:long,stop:long>>",
        "items": f"array<struct<item:{item_kind},words:long,start:long,item_start:long>>",
    }
    own = own.select("id", "text", *(F.lit(None).cast(kinds[x]).alias(x) for x in ("n_words", "hits", "items")))

    for number in range(blocks):
        part = given.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == number).collect()
        shared = docs.sparkSession.sparkContext.broadcast(item_suffixes([tuple(x) for x in part], length))
        last = number == blocks - 1

        def find(batches: Iterator[pa.RecordBatch], shared=shared, last: bool = last) -> Iterator[pa.RecordBatch]:
            suffixes = shared.value

            def look(symbols: list[np.ndarray]) -> Iterator[tuple[list[dict], list[dict]]]:
                """The hits and items of texts given as word hashes; a symbol no word has ends each text."""
                ends = np.cumsum([len(x) + 1 for x in symbols])
                flat = np.concatenate([y for x in symbols for y in (x, np.zeros(1, np.uint64))])
                cover, items = np.zeros(len(flat) + 1, np.int64), [{} for _ in symbols]
                begins = ends - [len(x) + 1 for x in symbols]
                for size, place, item, start in occurrences(flat, suffixes, shard):
                    np.add.at(cover, place, 1)
                    np.add.at(cover, place + size, -1)
                    owner = np.searchsorted(ends, place, side="right")
                    for own, which, count, at, item_start in longest_matches(size, place, item, start, owner):
                        if which not in items[own] or items[own][which]["words"] < count:
                            items[own][which] = {"item": suffixes.ids[which], "words": count, "start": at - int(begins[own]), "item_start": item_start}
                bounds = np.flatnonzero(np.diff(np.cumsum(cover) > 0, prepend=False, append=False)).reshape(-1, 2)
                runs = [[] for _ in symbols]
                for own, (a, b) in zip(np.searchsorted(ends, bounds[:, 0], side="right").tolist(), bounds.tolist(), strict=True):
                    runs[own].append({"start": a - int(begins[own]), "stop": b - int(begins[own])})
                return zip(runs, (list(x.values()) for x in items), strict=True)

            for batch in batches:
                counts, found, waiting, size = [], [], [], 0
                for text in texts(batch.column("text")):
                    waiting.append(words(text, LOWER_CODES, GAP)[2])
                    counts.append(len(waiting[-1]))
                    size += counts[-1]
                    if size >= shard:
                        found += look(waiting)
                        waiting, size = [], 0
                found += look(waiting) if waiting else []
                earlier = zip(batch.column("hits").to_pylist(), batch.column("items").to_pylist(), strict=True)
                found = [(merged(a, x or []), b + (y or [])) for (a, b), (x, y) in zip(found, earlier, strict=True)]
                columns = [batch.column("id"), pa.nulls(len(batch), pa.string()) if last else batch.column("text"), pa.array(counts, pa.int64())]
                columns += [pa.array([x[i] for x in found], batch.schema.field(name).type) for i, name in enumerate(("hits", "items"))]
                yield pa.RecordBatch.from_arrays(columns, list(kinds))

        own = own.mapInArrow(find, ", ".join(f"{name} {kind}" for name, kind in kinds.items()))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, x: total + x["stop"] - x["start"])
    return own.select(F.col("id").alias(id_col), "n_words", hit.alias("n_hit"), "hits", "items")


def merged(a: list[dict], b: list[dict]) -> list[dict]:
    """Runs of either list, as runs that don't touch."""
    if not a or not b:
        return a or b
    runs: list[dict] = []
    for x in sorted(a + b, key=lambda x: x["start"]):
        if runs and x["start"] <= runs[-1]["stop"]:
            runs[-1]["stop"] = max(runs[-1]["stop"], x["stop"])
        else:
            runs.append(dict(x))
    return runs


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, length: int = 10, text_col: str = "text") -> DataFrame:
    """The documents that share no run of ``length`` words with a benchmark item, as they are."""
    whole = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text"))
    return benchmark_matches(whole, benchmark, length, id_col="row").where("n_hit = 0").select("row.*")
