"""Vectorised views of text columns inside Arrow-batched tasks.

A task gets its texts as Arrow arrays.  These helpers read the UTF-8 bytes in
place with numpy: they find the words of whole texts and give every word a
64-bit hash, so operators on words, shingles and lines need no Python object
per word.  Texts are handled in slices of a few megabytes, at least one whole
text at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
SEGMENT_BYTES = 1 << 18
FACTOR = 0x9E3779B97F4A7C15

#: The white space that separates words: a space and the control characters 9 to 13.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: What separates words of letters and digits: all other ASCII characters.  Other alphabets' bytes are word parts.
IS_BREAK = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(FACTOR))
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]
#: Accented Latin letters count alike in either case too: their second bytes differ by 32.
FOLDED_VALUES = LOWER_VALUES.copy()
FOLDED_VALUES[0x80:0x9F] = BYTE_VALUES[0xA0:0xBF]


class Powers:
    """Powers of an odd factor and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SEGMENT_BYTES + 1)
            inverse = pow(FACTOR, -1, 1 << 64)
            self.up, self.down = (
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, f, np.uint64)]), dtype=np.uint64)
                for f in (FACTOR, inverse))
        return self.up, self.down


POWERS = Powers()


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, offsets)`` of row ranges of about ``limit`` bytes; a null text counts as empty.

    ``offsets`` has one entry more than the range has rows and starts at 0.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        end = min(end, len(texts))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, counts)``: byte ranges of all words, and the number of words of each text."""
    inside = np.empty(len(data) + 1, bool)
    np.logical_not(breaks[data], out=inside[:-1])
    inside[-1] = False
    before = np.empty(len(data) + 1, bool)
    before[0] = False
    before[1:] = inside[:-1]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first, last = inside & ~before, before & ~inside
    cuts = np.unique(cuts)
    first[cuts] = inside[cuts]  # a word never runs on into the next text
    last[cuts] = before[cuts]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of each byte range; ranges are in order and don't overlap.  ``values`` may fold letters' case."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, low + SEGMENT_BYTES, "right")))
        high = int(ends[j - 1])
        up, down = POWERS.upto(high - low + 1)
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * up[:high - low], out=total[1:])
        s, e = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (total[e] - total[s]) * down[s]
        i = j
    return mix(out ^ (ends - starts).astype(np.uint64))


def windows(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(positions, hashes)`` of all windows of ``size`` words that lie within one text."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(FACTOR) + hashes[k:k + n]
    left = np.repeat(np.cumsum(counts), counts)[:n] - np.arange(n)  # words from here to the end of the text
    at = np.flatnonzero(left >= size)
    return at, mix(out[at])


def plain_words(text: str) -> np.ndarray:
    """Hashes of the words of letters and digits of one text, whatever their case."""
    data = np.frombuffer(text.encode(), np.uint8)
    starts, ends, _ = find_words(data, np.array([0, len(data)]), IS_BREAK)
    return hash_ranges(data, starts, ends, FOLDED_VALUES)
