"""Texts of an Arrow column as NumPy arrays, and 64-bit hashes of their words and spans.

White space is the six characters space, tab, line feed, vertical tab, form feed
and carriage return. In UTF-8 none of them is part of a longer character, so
texts are handled as bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE = b" \t\n\x0b\x0c\r"
IS_WHITE = np.isin(np.arange(256), np.frombuffer(WHITE, np.uint8))
#: Bytes of a text whose words are hashed at once; a longer text is cut at white space.
PIECE = 1 << 20
BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random-looking value for each byte; LOWER_CODES has that of a-z for A-Z too.
CODES = mix(np.arange(1, 257, dtype=np.uint64))
LOWER_CODES = CODES.copy()
LOWER_CODES[ord("A") : ord("Z") + 1] = CODES[ord("a") : ord("z") + 1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, PIECE + 1)
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


class Spans:
    """Hashes of spans of a sequence of 64-bit symbols, by prefix sums; equal spans hash alike."""

    def __init__(self, symbols: np.ndarray):
        self.up, self.down = powers(len(symbols) + 1)
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * self.up[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.down[start] + (stop - start).astype(np.uint64))

    def windows(self, length: int) -> np.ndarray:
        """The hash of each window of ``length`` symbols."""
        return mix((self.sums[length:] - self.sums[:-length]) * self.down[: len(self.sums) - length])


def texts(column: pa.Array) -> Iterator[np.ndarray]:
    """The bytes of each text of a column; a null gives none."""
    binary = column.fill_null("").cast(pa.large_string()) if column.null_count else column.cast(pa.large_string())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[binary.offset : binary.offset + len(binary) + 1].tolist() if len(binary) else [0]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    for start, stop in zip(bounds, bounds[1:], strict=False):
        yield flat[start:stop]


def words(
    data: np.ndarray, codes: np.ndarray = CODES, gap: np.ndarray = IS_WHITE, cuts: tuple[int, ...] = ()
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word (run without ``gap`` bytes) of a text.

    With ``cuts``, hashes has a column for each cut, of at most so many bytes of the word.
    """
    parts, at = [], 0
    while at < len(data) or not parts:
        stop = at + PIECE
        if stop < len(data):
            white = np.flatnonzero(gap[data[at:stop]])
            stop = at + int(white[-1]) + 1 if len(white) else stop
            while not len(white) and stop < len(data):
                white = np.flatnonzero(gap[data[stop : stop + PIECE]])
                stop += int(white[0]) + 1 if len(white) else PIECE
        piece = data[at:stop]
        bounds = np.flatnonzero(np.diff(~gap[piece], prepend=False, append=False))
        starts, ends = bounds[::2], bounds[1::2]
        spans = Spans(codes[piece])
        hashes = np.stack([spans.of(starts, np.minimum(ends, starts + x)) for x in cuts], axis=1) if cuts else spans.of(starts, ends)
        parts.append((starts + at, ends + at, hashes))
        at = stop
    return parts[0] if len(parts) == 1 else tuple(np.concatenate(x) for x in zip(*parts, strict=True))
