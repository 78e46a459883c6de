"""Token ids of whole texts, with every distinct word of a slice encoded once."""

from __future__ import annotations

from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from sessionrank.llm import words

# Encoded words that a task remembers; beyond it, the task starts afresh.
REMEMBERED_WORDS = 500_000


def gather(flat: np.ndarray, lengths: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Concatenate the runs ``chosen`` from ``flat``, which holds runs of the given lengths."""
    starts = np.cumsum(lengths) - lengths
    size = lengths[chosen]
    return flat[np.repeat(starts[chosen] - np.cumsum(size) + size, size) + np.arange(size.sum())]


class WordEncoder:
    """Encodes texts word by word, for tokenizers that never join words across white space.

    ``encode`` turns a list of words into a list of id lists; ``kind`` is the
    kind of words (see :func:`sessionrank.llm.words.find_words`).
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], kind: str = "plain"):
        self.encode, self.kind = encode, kind
        self.known: dict[int, bytes] = {}

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the column's texts, and each text's bounds in them."""
        found = words.find_words(column, self.kind)
        distinct, first, place = np.unique(found.hashes, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        keys = distinct.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        data = found.data.tobytes()
        spelled = [data[a:b].decode() for a, b in zip(found.starts[first[new]].tolist(), found.ends[first[new]].tolist(), strict=True)]
        for i, ids in zip(new, self.encode(spelled), strict=True):
            self.known[keys[i]] = array("I", ids).tobytes()
        parts = [self.known[key] for key in keys]
        lengths = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        ids = gather(np.frombuffer(b"".join(parts), np.uint32), lengths, place)
        return ids, np.concatenate([[0], np.cumsum(lengths[place])])[found.bounds]
