"""Byte-level BPE encoding and decoding with a hierarchical-bitmap queue of merges.

The mergeable pairs of a piece wait in one bucket per rank. Bitmaps say which
buckets hold any, and one above them which bitmaps do, so the next rank is found
by two find-first-set steps, however long the piece is. Pairs that a merge has broken
stay in their bucket and are skipped when their turn comes.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterator
from functools import cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import ChunkIds

#: The split pattern that the public rank files are made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

BITS = [1 << i for i in range(256)]
#: Chunks remembered by one Python worker are up to twice as many.
REMEMBERED = 750_000


class Bpe:
    """An encoder and decoder for a file of ranks: a Base64 token and its rank a line."""

    def __init__(self, ranks_file: str, pattern: str = PATTERN):
        with open(ranks_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.bytes = [self.ranks[bytes([i])] for i in range(256)]
        self.pairs = {(a, b): self.ranks.get(bytes([a, b])) for a in range(256) for b in range(256)}
        self.split = regex.compile(pattern).findall
        #: Buckets of waiting pairs by rank, and a bit for each filled one, 256 to a word. All are empty between pieces.
        self.waiting: dict[int, list[int]] = {}
        self.words = [0] * (len(self.tokens) // 256 + 1)
        self.ids = ChunkIds(self.encode_text, REMEMBERED)

    def encode_text(self, text: str) -> list[int] | array:
        # One word of plain letters, with or without a space before it, is one piece.
        if text.isascii() and text[1:].isalpha() and (text[0] == " " or text[0].isalpha()):
            return self.encode_piece(text.encode())
        pieces = self.split(text)
        if len(pieces) == 1:
            return self.encode_piece(text.encode())
        # A piece is a chunk too: with other punctuation after it, it may be known already.
        return array("i", b"".join(map(self.ids.__getitem__, pieces)))

    def encode_piece(self, piece: bytes) -> list[int]:
        """Merge the pair of lowest rank, the leftmost first, until no pair has a rank."""
        rank_of, waiting, words = self.ranks.get, self.waiting, self.words
        rank = rank_of(piece)
        if rank is not None:
            return [rank]
        size, filled = len(piece), 0
        # A linked list of parts, by their first byte: their ids, where each ends, where the one before begins,
        # and the rank of the pair that each forms with the next.
        ids = list(map(self.bytes.__getitem__, piece))
        end, before = list(range(1, size + 1)), list(range(-1, size - 1))
        pair = [*map(self.pairs.__getitem__, zip(piece, piece[1:], strict=False)), None]
        for start, rank in enumerate(pair):
            if rank is None:
                continue
            if rank in waiting:
                waiting[rank].append(start)
            else:
                waiting[rank] = [start]
                words[rank >> 8] |= BITS[rank & 255]
                filled |= BITS[rank >> 8]
        while filled:
            high = (filled & -filled).bit_length() - 1
            word = words[high]
            merged = high << 8 | (word & -word).bit_length() - 1
            bucket = waiting[merged]
            if len(bucket) > 1:
                at = heappop(bucket)
            else:
                at = bucket[0]
                del waiting[merged]
                words[high] = word = word & (word - 1)
                if not word:
                    filled &= filled - 1
            # A stale entry: its part was merged away, or forms another pair by now.
            if pair[at] != merged:
                continue
            second = end[at]
            stop = end[second]
            ids[at], end[at], end[second], pair[at], pair[second] = merged, stop, 0, None, None
            if stop < size:
                before[stop] = at
                pair[at] = rank_of(piece[at : end[stop]])
            left = before[at]
            if at:
                pair[left] = rank_of(piece[left:stop])
            for start in (at, left) if at else (at,):
                rank = pair[start]
                if rank is None:
                    continue
                if rank in waiting:
                    heappush(waiting[rank], start)
                else:
                    waiting[rank] = [start]
                    words[rank >> 8] |= BITS[rank & 255]
                    filled |= BITS[rank >> 8]
        return [own for own, stop in zip(ids, end, strict=True) if stop]

    def encode(self, text: str) -> np.ndarray:
        return self.ids.of(text)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@cache
def worker_bpe(ranks_file: str) -> Bpe:
    """One encoder for all tasks of a Python worker, with the chunks it remembers."""
    return Bpe(ranks_file)


def bpe_round_trip(
    docs: DataFrame, ranks_file: str | None = None, id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = True
) -> DataFrame:
    """Encode every text, and decode it again.

    Returns a row for each row of the input: its id, ``n_tokens``, ``ids_sha256``
    (of the decimal ids joined by a space), ``decoded_sha256`` (of the decoded
    bytes) and, with ``keep_ids``, ``ids``. A null text counts as empty and has no
    tokens. The file of ranks must be readable on every executor; by default it is
    the 50k one in the folder that TOKENIZER_DIR names.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = worker_bpe(ranks_file)
        decimal = [str(i) for i in range(len(bpe.tokens))]
        for batch in batches:
            counts, digests, decoded, kept = [], [], [], []
            for text in batch.column("text"):
                ids = bpe.encode(text.as_py() or "")
                counts.append(len(ids))
                digests.append(hashlib.sha256(" ".join(map(decimal.__getitem__, ids.tolist())).encode()).hexdigest())
                decoded.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
                kept.append(ids if keep_ids else None)
            columns = [pa.array(counts, pa.int64()), pa.array(digests, pa.string()), pa.array(decoded, pa.string()), pa.array(kept, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"])

    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = own.schema["id"].dataType.simpleString()
    done = own.mapInArrow(encode, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string, ids array<int>")
    return (done if keep_ids else done.drop("ids")).withColumnRenamed("id", id_col)
