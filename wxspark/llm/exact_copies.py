"""Exact deduplication by composable polynomial fingerprints.

A text's fingerprint is a polynomial in its bytes modulo two primes. Chunks are
hashed on their own, and the hash of two neighbours is that of the first,
shifted by the length of the second, plus that of the second. So a huge text is
hashed in blocks on many executors. Texts with equal fingerprints are then
compared chunk by chunk with the one of them that stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrays import WHITE, texts
from .tables import keep_rows, row_key, saved

PRIMES = (2**31 - 1, 2**31 - 19)
BASES = (1_000_003, 998_244_353)
CHUNK = 4096
#: Bytes of a text from which it is hashed in blocks of this size by several tasks.
BLOCK = 8 << 20


@cache
def places() -> tuple[np.ndarray, ...]:
    """The value of each place of a chunk, for each prime."""
    out = []
    for prime, base in zip(PRIMES, BASES, strict=True):
        powers = [1]
        while len(powers) < CHUNK:
            powers.append(powers[-1] * base % prime)
        out.append(np.array(powers[::-1], np.int64))
    return tuple(out)


def combine(first: tuple[int, int], second: tuple[int, int], length: int) -> tuple[int, int]:
    """The hashes of two joined strings from those of each and the length of the second."""
    parts = zip(first, second, BASES, PRIMES, strict=True)
    return tuple((a * pow(base, length, prime) + b) % prime for a, b, base, prime in parts)


def fingerprint(data: bytes) -> tuple[int, int]:
    """Both hashes of a string: all chunks at once, then combined."""
    count = -(-len(data) // CHUNK)
    # Zeros in front don't change a polynomial's value.
    chunks = np.frombuffer(data.rjust(count * CHUNK, b"\0"), np.uint8).reshape(count, CHUNK).astype(np.int64)
    hashes = [(chunks @ place % prime).tolist() for place, prime in zip(places(), PRIMES, strict=True)]
    whole = (0, 0)
    for part in zip(*hashes, strict=True):
        whole = combine(whole, part, CHUNK)
    return whole


def squeezed(text: Column) -> Column:
    return F.translate(text, WHITE.decode(), "").cast("binary")


def blocks(data: Column, size: int) -> Column:
    """A binary value in blocks, with their numbers: an array of (i, block)."""
    numbers = F.sequence(F.lit(0), F.floor(F.greatest(F.octet_length(data) - 1, F.lit(0)) / size).cast("int"))
    return F.transform(numbers, lambda i: F.struct(i.alias("i"), F.substring(data, i * size + 1, F.lit(size)).alias("block")))


def fingerprints(keyed: DataFrame, block: int) -> DataFrame:
    """``size`` (bytes without white space), ``print`` and ``sha256`` of every text of (row, id, text)."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, digests = [], [], []
            for text in texts(batch.column("text")):
                data = text.tobytes().translate(None, WHITE)
                a, b = fingerprint(data)
                sizes.append(len(data))
                prints.append(a << 31 | b)
                digests.append(hashlib.sha256(data).hexdigest())
            new = [pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()), pa.array(digests, pa.string())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("row", "id", "points")), *new], names)

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, i, data in zip(*(batch.column(c).to_pylist() for c in ("row", "i", "block")), strict=True):
                shift = combine((1, 1), (0, 0), len(data))
                out.append((row, i, len(data), *fingerprint(data), *shift))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out, strict=True)] or [pa.array([], pa.int64())] * 7, parts)

    names = ["row", "id", "points", "size", "print", "sha256"]
    parts = ["row", "i", "size", "a", "b", "shift_a", "shift_b"]
    length = F.coalesce(F.octet_length("text"), F.lit(0))
    points = keyed.withColumn("points", F.coalesce(F.length("text"), F.lit(0)).cast("long"))
    kind = keyed.schema["id"].dataType.simpleString()
    small = points.where(length <= block).mapInArrow(whole, f"row long, id {kind}, points long, size long, print long, sha256 string")
    large = points.where(length > block).withColumn("data", squeezed(F.col("text")))
    spread = large.dropDuplicates(["row"]).select("row", F.explode(blocks(F.col("data"), block)).alias("x")).select("row", "x.*")
    hashed = spread.repartition("row", "i").mapInArrow(part, ", ".join(f"{c} long" for c in parts))

    def fold(name: str, prime: int) -> Column:
        shifted = lambda whole, x: (whole * x[f"shift_{name}"] + x[name]) % prime
        return F.aggregate("parts", F.lit(0).cast("long"), shifted)

    joined = (
        hashed.groupBy("row")
        .agg(F.sum("size").alias("size"), F.array_sort(F.collect_list(F.struct("i", "a", "b", "shift_a", "shift_b"))).alias("parts"))
        .select("row", "size", F.shiftleft(fold("a", PRIMES[0]), 31).bitwiseOR(fold("b", PRIMES[1])).alias("print"))
    )
    huge = large.select("row", "id", "points", F.sha2("data", 256).alias("sha256")).join(joined, "row")
    return small.union(huge.select(names))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block: int = BLOCK) -> DataFrame:
    """Group the texts that are equal without their white space, and choose the one of each group that stays.

    It is the row whose text, as it is, has the most characters, then the one
    with the smallest id. Returns a row for each row of the input: its id,
    ``keep_id`` (the id of the row that stays), ``group_size``, ``kept``,
    ``text_sha256`` (of the text without white space) and ``row_key``, which
    :func:`.tables.row_key` gives for the row.

    A null text counts as empty, and all empty or blank texts are equal. Of
    repeated rows one is kept. A row without an id stays only if no copy has one.
    """
    keyed = docs.select(row_key(id_col, text_col).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rest = saved(fingerprints(keyed, block).withColumn("number", F.monotonically_increasing_id()), "fingerprints")
    placed = None
    while True:
        best = F.min(F.struct(-F.col("points"), F.isnull("id"), "id", "row", "number"))
        groups = saved(rest.groupBy("size", "print").agg(F.count("*").alias("group_size"), best.alias("best")), "groups")
        groups = groups.select("size", "print", "group_size", F.col("best.id").alias("keep_id"), F.col("best.row").alias("keeper"), F.col("best.number").alias("keep"))
        joined = rest.join(groups, ["size", "print"])
        differ = saved(different(keyed, joined.where("group_size > 1")), "different")
        if differ.isEmpty():
            placed = joined if placed is None else placed.unionByName(joined)
            break
        # Different texts with one fingerprint: those equal to the keeper are settled, the others form groups of their own.
        settled = joined.drop("group_size").join(differ, "row", "left_anti")
        settled = settled.join(settled.groupBy("keep").agg(F.count("*").alias("group_size")), "keep")
        placed = settled if placed is None else placed.unionByName(settled)
        rest = saved(rest.join(differ, "row", "left_semi"), "rest")
    return placed.select(
        F.col("id").alias(id_col), "keep_id", "group_size", (F.col("number") == F.col("keep")).alias("kept"),
        F.col("sha256").alias("text_sha256"), F.col("row").alias("row_key"),
    )


def different(keyed: DataFrame, members: DataFrame) -> DataFrame:
    """Rows of (row, keeper) whose text differs from that of their keeper, compared chunk by chunk."""
    pairs = members.where("row != keeper").select("row", "keeper").distinct()
    wanted = pairs.union(pairs.select(F.col("keeper").alias("row"), "keeper").distinct())
    chunks = (
        keyed.select("row", "text")
        .join(wanted, "row")
        .select("row", "keeper", F.explode(blocks(squeezed(F.coalesce("text", F.lit(""))), 1 << 20)).alias("x"))
        .select("row", "keeper", "x.*")
    )
    of_keeper = chunks.where("row = keeper").dropDuplicates(["keeper", "i"]).select("keeper", "i", F.col("block").alias("other"))
    return chunks.where("row != keeper").join(of_keeper, ["keeper", "i"]).where("block != other").select("row").distinct()


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that :func:`exact_copies` keeps, with all their columns."""
    return keep_rows(docs, exact_copies(docs, id_col, text_col).where("kept"), id_col, text_col)
