"""Cutting texts into short chunks whose byte-level BPE tokens don't depend on their surroundings.

The split pattern ends a token before every space or line break that stands
alone between other characters. So a text can be cut there, and the tokens of
common chunks, mostly single words, are looked up instead of computed.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable

import numpy as np

#: White space that the pattern doesn't simply cut at, and the mark that chunks are cut by.
ODD = re.compile(r"[^\S \n]|\s\s|\0")
#: The longest chunk that is remembered.
LONGEST = 64


class ChunkIds(dict):
    """Token ids of chunks, as packed 32-bit integers, computed by ``encode`` when first asked for.

    At most twice ``remembered`` chunks are kept, at some 250 bytes each: the new
    ones, and those before them, of which the ones still in use become new again.
    """

    def __init__(self, encode: Callable[[str], list[int]], remembered: int):
        super().__init__()
        self.encode = encode
        self.remembered = remembered
        self.older: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        ids = self.older.get(chunk)
        if ids is None:
            ids = array("i", self.encode(chunk)).tobytes()
        if len(chunk) <= LONGEST:
            if len(self) >= self.remembered:
                self.older = dict(self)
                self.clear()
            self[chunk] = ids
        return ids

    def of(self, text: str) -> np.ndarray:
        """The token ids of a text."""
        if ODD.search(text):
            return np.array(self.encode(text), np.int32)
        chunks = text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")
        return np.frombuffer(b"".join(map(self.__getitem__, chunks)), np.int32)
