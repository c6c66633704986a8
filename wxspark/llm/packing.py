"""Packing tokenized documents into fixed-length sequences: best-two-fit.

A sequence takes the longest piece that fits until none does. If it isn't full,
its smallest piece gives way to two others that fill the wider gap better.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .bpe import PATTERN
from .tables import saved
from .tokens import ChunkIds

#: Pieces packed by one task: enough that lengths of every size are at hand.
GROUP_PIECES = 20_000
#: Chunks remembered by one Python worker are up to twice as many.
REMEMBERED = 25_000
#: Tokens that a task holds before it passes them on, about.
HELD = 1 << 20
#: Characters that are letters, numbers, white space or neither in every Unicode version in use.
SETTLED = "\0-\u024f\u2000-\u206f"


def best_two_fit(lengths: list[int], size: int) -> Iterator[list[int]]:
    """Pack items of 1 to ``size`` into bins; yields the item numbers of each bin.

    The lengths still at hand are bits of one number, and of another that holds
    them backwards: shifted over each other, they show every pair with a given sum.
    """
    items: list[list[int]] = [[] for _ in range(size + 1)]
    for i, length in enumerate(lengths):
        items[length].append(i)
    there = sum(1 << length for length in range(size + 1) if items[length])
    back = sum(1 << (size - length) for length in range(size + 1) if items[length])

    def take(length: int) -> int:
        nonlocal there, back
        item = items[length].pop()
        if not items[length]:
            there ^= 1 << length
            back ^= 1 << (size - length)
        return item

    while there:
        own, gap, length = [], size, size
        while fits := there & ((2 << gap) - 1):
            length = fits.bit_length() - 1
            own.append(take(length))
            gap -= length
        if gap and there:
            for total in range(length + gap, length, -1):
                pairs = there & (back >> (size - total))
                if total % 2 == 0 and pairs >> (total // 2) & 1 and len(items[total // 2]) < 2:
                    pairs ^= 1 << (total // 2)
                if pairs:
                    one = pairs.bit_length() - 1
                    smallest = own.pop()
                    own += [take(one), take(total - one)]
                    if not items[length]:
                        there |= 1 << length
                        back |= 1 << (size - length)
                    items[length].append(smallest)
                    break
        yield own


def rank_encoder(tokenizer: str) -> tuple[tiktoken.Encoding, re.Pattern] | None:
    """A faster encoder with the vocabulary of a tokenizer file, and what a text may not hold for it.

    Only for byte-level BPE with the usual split pattern and ids in order of the merges.
    """
    with open(tokenizer, encoding="utf-8") as file:
        facts = json.load(file)
    model, split = facts["model"], facts["pre_tokenizer"] or {}
    if model.get("type") != "BPE" or facts["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
        return None
    merged = [model["vocab"]["".join(x) if isinstance(x, list) else x.replace(" ", "", 1)] for x in model["merges"]]
    if merged != sorted(merged) or len(merged) + 256 != len(model["vocab"]):
        return None
    # The file writes bytes that don't print as the characters after U+00FF, in order.
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [i for i in range(256) if i not in printed]
    byte_of = {chr(i): i for i in printed} | {chr(256 + i): x for i, x in enumerate(others)}
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in model["vocab"].items()}
    special = "|".join(re.escape(x["content"]) for x in facts["added_tokens"])
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), re.compile(f"[^{SETTLED}]" + f"|{special}" * bool(special))


@cache
def worker_encoder(tokenizer: str) -> Callable[[str], np.ndarray]:
    """The token ids of a text by a tokenizer file, for all tasks of a Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = Tokenizer.from_file(tokenizer)
    chunks = ChunkIds(lambda text: encoder.encode(text, add_special_tokens=False).ids, REMEMBERED)
    ranks = rank_encoder(tokenizer)
    if not ranks:
        return lambda text: np.array(encoder.encode(text, add_special_tokens=False).ids, np.int32)
    faster, other = ranks
    return lambda text: chunks.of(text) if other.search(text) else faster.encode_to_numpy(text, disallowed_special=()).astype(np.int32)


def token_pieces(
    docs: DataFrame, tokenizer: str | None = None, size: int = 2048, end: int = 0, id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = True
) -> DataFrame:
    """Tokenize every text, add the id ``end``, and cut it into pieces of at most ``size`` tokens.

    Only longer documents are cut, and only their first piece is shorter. Returns
    a row for each piece: the document's id, ``piece`` (from 0), ``start``,
    ``length``, ``ids_crc32`` (of little-endian 32-bit ids) and, with
    ``keep_ids``, ``ids``. A null or empty text gives one piece with the end
    alone. ``tokenizer`` is a file of the tokenizers library that every executor
    can read, by default the 50k byte-level one in the folder of TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    names = ["id", "piece", "start", "length", "ids_crc32", "ids"]

    def pieces_of(ids: pa.Array, rows: list[int], found: list[np.ndarray]) -> pa.RecordBatch:
        out = []
        for row, own in zip(rows, found, strict=True):
            bounds = [0, *range(len(own) % size or size, len(own) + 1, size)]
            out += [(row, i, a, b - a, zlib.crc32(own[a:b])) for i, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False))]
        row, number, start, length, check = np.array(out, np.int64).T
        kept = pa.nulls(len(out), pa.list_(pa.int32()))
        if keep_ids:
            kept = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(length))).astype(np.int32), np.concatenate(found))
        columns = [ids.take(pa.array(row)), pa.array(number.astype(np.int32)), *map(pa.array, (start, length, check)), kept]
        return pa.RecordBatch.from_arrays(columns, names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = worker_encoder(tokenizer)
        for batch in batches:
            rows, found, held = [], [], 0
            for i, text in enumerate(batch.column("text")):
                rows.append(i)
                found.append(np.append(encode(text.as_py() or ""), np.int32(end)).astype("<i4"))
                held += len(found[-1])
                if held > HELD:
                    yield pieces_of(batch.column("id"), rows, found)
                    rows, found, held = [], [], 0
            if rows:
                yield pieces_of(batch.column("id"), rows, found)

    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = own.schema["id"].dataType.simpleString()
    pieces = own.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long, ids array<int>")
    return (pieces if keep_ids else pieces.drop("ids")).withColumnRenamed("id", id_col)


def pack(pieces: DataFrame, size: int = 2048, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``size``.

    Their lengths are dealt to groups of about ``group_pieces`` at random, each
    packed by one task; the rows themselves are joined to their places after
    that. A group wastes at most part of its last sequences.
    """
    pieces = saved(pieces.withColumn("pack_row", F.monotonically_increasing_id()), "pieces")
    groups = pieces.count() // group_pieces + 1
    dealt = pieces.select("pack_row", "length", F.pmod(F.xxhash64("pack_row"), F.lit(groups)).alias("pack_group"))

    def fill(group: pa.Table) -> pa.Table:
        sequence, offset = np.zeros(len(group), np.int64), np.zeros(len(group), np.int64)
        lengths = group.column("length").to_pylist()
        number = group.column("pack_group")[0].as_py() << 32
        for own in best_two_fit(lengths, size):
            at = 0
            for i in own:
                sequence[i], offset[i] = number, at
                at += lengths[i]
            number += 1
        return pa.table({"pack_row": group.column("pack_row"), "sequence_id": sequence, "offset": offset})

    placed = saved(dealt.groupBy("pack_group").applyInArrow(fill, "pack_row long, sequence_id long, offset long"), "placed")
    return pieces.join(placed, "pack_row").drop("pack_row")
