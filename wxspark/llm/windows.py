"""Windows of a fixed length that occur more than once in a corpus, found without listing every window.

The windows of a text fall into stretches: consecutive windows whose smallest
short gram is the same. Equal windows have the same smallest gram, so only
stretches that share it need comparing, and there is one stretch for dozens of
windows. Where all stretches of a gram are equal, every window in them is
repeated. Where they differ, single windows decide, which is left to the caller.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import Spans, texts
from .tables import saved

#: Symbols of a text that are handled at once; longer texts are cut into overlapping parts.
PART = 1 << 20
STRETCHES = "row long, first int, windows int, gram long, stretch long"


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[: len(values) - (width - step)], values[width - step :]) if step < width else values


def runs_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of true flags."""
    bounds = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return bounds[::2], bounds[1::2] - bounds[::2]


def stretches(symbols: np.ndarray, length: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """First window, count of windows, smallest gram and hash of each stretch.

    Windows that repeat within the part of the text at hand come too, with gram 0.
    """
    for at in range(0, max(len(symbols) - length + 1, 0), PART):
        part = symbols[at : at + PART + length - 1]
        spans = Spans(part)
        least = smallest(spans.windows(gram), length - gram + 1) | np.uint64(1)
        first = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
        count = np.diff(first, append=len(least))
        yield first + at, count, least[first], spans.of(first, first + count + length - 1)
        windows = spans.windows(length)
        order = np.sort(windows)
        again = order[1:][order[1:] == order[:-1]]
        if len(again):
            first, count = runs_of(np.isin(windows, again))
            yield first + at, count, np.zeros(len(first), np.uint64), np.zeros(len(first), np.uint64)


def find_stretches(texts_by_row: DataFrame, symbols: Callable[[np.ndarray], np.ndarray], length: int, gram: int) -> DataFrame:
    """The stretches of every text of (row, text), as a saved table."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("row", pa.int64()), ("first", pa.int32()), ("windows", pa.int32()), ("gram", pa.int64()), ("stretch", pa.int64())])
        for batch in batches:
            found = [
                (np.full(len(part[0]), row), *part)
                for row, text in zip(batch.column(0).to_pylist(), texts(batch.column(1)), strict=True)
                for part in stretches(symbols(text), length, gram)
            ]
            if found:
                row, first, count, grams, stretch = (np.concatenate(x) for x in zip(*found, strict=True))
                columns = (row, first.astype(np.int32), count.astype(np.int32), grams.view(np.int64), stretch.view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], schema=schema)

    return saved(texts_by_row.mapInArrow(find, STRETCHES), "stretches")


def split_stretches(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repeated spans (row, first, windows), and the stretches whose windows still need comparing.

    The second table has one place (row, first, windows) for each different
    stretch of a gram that has several, with ``copies``, how often it occurs.
    All grouping is by counts and minima, so that a gram or a stretch in a large
    part of the texts is combined in each task before it is sent.
    """
    grams = (
        found.where("gram != 0")
        .groupBy("gram")
        .agg(F.count("*").alias("n"), F.min("stretch").alias("low"), F.max("stretch").alias("high"))
        .where("n > 1")
        .select("gram", (F.col("low") == F.col("high")).alias("alike"))
    )
    shared = saved(found.join(grams, "gram"), "shared")
    forks = saved(
        shared.where("not alike")
        .groupBy("gram", "stretch")
        .agg(F.count("*").alias("copies"), F.min(F.struct("row", "first", "windows")).alias("place"))
        .select("gram", "stretch", "copies", "place.*"),
        "forks",
    )
    copied = shared.where("not alike").join(forks.where("copies > 1").select("gram", "stretch"), ["gram", "stretch"], "left_semi")
    spans = [x.select("row", "first", "windows") for x in (found.where("gram = 0"), shared.where("alike"), copied)]
    return spans[0].union(spans[1]).union(spans[2]), forks


def with_places(texts_by_row: DataFrame, places: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``places``, the list of a text's rows in the second table; lists are as long as the text at most."""
    fields = [c for c in places.columns if c != "row"]
    lists = places.groupBy("row").agg(F.collect_list(F.struct(*fields)).alias("places"))
    return texts_by_row.join(lists, "row", how)


def covered(places: list[dict] | None, length: int, size: int) -> np.ndarray:
    """Which of ``size`` symbols lie in one of the windows of the places."""
    ends = np.zeros(size + 1, np.int64)
    if places:
        first = np.array([x["first"] for x in places])
        np.add.at(ends, first, 1)
        np.add.at(ends, first + np.array([x["windows"] for x in places]) + length - 1, -1)
    return np.cumsum(ends[:-1]) > 0
