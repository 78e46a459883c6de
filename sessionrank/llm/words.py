"""Words of whole Arrow text columns as numpy arrays.

Texts are read as UTF-8 bytes in slices of about :data:`SLICE_BYTES`, so memory
stays bounded however many rows a batch holds; one longer text is a slice of
its own. Words and word sequences are compared by 64-bit polynomial hashes,
computed for all positions of a slice at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_SPACES = [0x20, *range(0x09, 0x0E)]
_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all of them."""
    x = x.astype(np.uint64, copy=True)
    x += np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def unit(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit values to floats in (0, 1)."""
    return ((mix(x, seed) >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


class _Powers:
    """Powers of an odd number modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self, base: np.uint64):
        self.base = base
        self.inverse = np.uint64(pow(int(base), -1, 2**64))
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, SLICE_BYTES + 1)
            for name, base in (("up", self.base), ("down", self.inverse)):
                powers = np.full(size, base, np.uint64)
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))
        return self.up[:n], self.down[:n]


_BYTES, _WORDS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def _byte_codes(kind: str) -> np.ndarray:
    """A number for each byte value; 0 for bytes outside words."""
    codes = mix(np.arange(256, dtype=np.uint64), 1) | np.uint64(1)
    if kind != "plain":
        codes[65:91] = codes[97:123]
    if kind == "folded":
        word = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
        codes[~word] = 0
    codes[_SPACES] = 0
    return codes


_CODES = {kind: _byte_codes(kind) for kind in ("plain", "folded", "lexical")}
_LETTERS = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_STOPS = np.array([chr(b) in ",.;:!?" for b in range(256)])


@dataclass
class Words:
    """The words of several texts: byte positions, hashes, and where each text's words begin."""

    data: np.ndarray  # UTF-8 bytes of all texts
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray  # words of text i: bounds[i] to bounds[i + 1]

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets of its rows; null rows are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if len(offsets) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about ``size`` bytes, one row at least."""
    _, offsets = text_bytes(batch.column(batch.schema.get_field_index(column)))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def find_words(column: pa.Array, kind: str = "plain") -> Words:
    """Split every text of a column into words and hash them.

    ``plain`` words are runs without ASCII white space. ``folded`` words ignore
    ASCII case and are runs of ASCII letters, digits and non-ASCII characters.
    ``lexical`` words are plain ones that ignore ASCII case and end where a
    stop (one of ``,.;:!?``) follows an ASCII letter; the stop begins the next.
    """
    data, offsets = text_bytes(column)
    codes = _CODES[kind][data]
    inside = codes != 0
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True  # a word never runs from one text into the next
    if kind == "lexical":
        first[1:-1] |= _LETTERS[data[:-1]] & _STOPS[data[1:]]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & ~(before & ~first[:-1]))
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & ~(after & ~first[1:])) + 1
    if len(starts):
        up, down = _BYTES.to(len(data))
        hashes = mix(np.add.reduceat(codes * up, starts) * down[starts])
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def sequences(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words, by its first word."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    up, down = _WORDS.to(len(hashes))
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up, out=total[1:])
    return mix((total[length:] - total[:-length]) * down[:count])


def spans(hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A hash for each run of words given by its first word and its length."""
    up, down = _WORDS.to(len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:-1], out=total[1:])
    return mix((total[starts + lengths] - total[starts]) * down[starts])


def byte_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each run of bytes, white space included."""
    codes = mix(np.arange(256, dtype=np.uint64), 2) | np.uint64(1)
    up, down = _BYTES.to(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def beginnings(found: Words, length: int) -> np.ndarray:
    """A hash for the first ``length`` bytes of each word, ASCII case ignored."""
    return byte_spans(_LOWER[found.data], found.starts, np.minimum(found.starts + length, found.ends))
