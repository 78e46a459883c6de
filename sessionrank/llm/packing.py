"""Pack tokenized documents into training sequences of a fixed length.

Pieces are dealt evenly into groups by hash, and each group is packed on its
own: first best fit, longest piece first, then a local search. The search takes
the emptiest sequence and exchanges its pieces for smaller ones of other
underfull sequences (one for one, two for one, one for two) or moves them there.
Every exchange makes a fuller sequence fuller and so increases the sum of
squared fills, until the emptiest sequence has nothing left. It stops when a
group uses as few sequences as its tokens need, or when it has tried to empty
every underfull sequence.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import combinations
from pathlib import Path
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionrank.llm import tables, tokens, words

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
# Pieces packed together. A group wastes less than one sequence at best, so
# larger groups waste less; this many pack in seconds and a few megabytes.
GROUP_PIECES = 20_000


def _pieces(vocabulary: str, capacity: int, keep_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        for batch in batches:
            for part in words.slices(batch):
                ids, bounds = encoder(part.column("text"))
                docs, places, starts, lengths, checks, kept = [], [], [], [], [], []
                for doc, low, high in zip(part.column("doc_id").to_pylist(), bounds[:-1], bounds[1:], strict=True):
                    own = np.append(ids[low:high], np.uint32(END_OF_DOCUMENT)).astype("<u4")
                    for place, start in enumerate(range(0, len(own), capacity)):
                        piece = own[start : start + capacity]
                        docs.append(doc)
                        places.append(place)
                        starts.append(start)
                        lengths.append(len(piece))
                        checks.append(crc32(piece))
                        if keep_ids:
                            kept.append(piece)
                columns = [pa.array(docs, pa.int64()), pa.array(places, pa.int32())]
                columns += [pa.array(x, pa.int64()) for x in (starts, lengths, checks)]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if keep_ids:
                    columns.append(pa.array(kept, pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return rows


def _word_encoder(vocabulary: str) -> Callable[[list[str]], list[list[int]]]:
    """Ids of words by a lower-casing ``tokenizers`` vocabulary.

    Words of ASCII letters are lower-cased here and go to a copy of the
    tokenizer without normalization and splitting, which takes half the time.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(vocabulary)
    whole.encode_special_tokens = True
    bare = Tokenizer.from_str(json.dumps(json.loads(vocabulary) | {"normalizer": None, "pre_tokenizer": None, "added_tokens": []}))

    def encode(spelled: list[str]) -> list[list[int]]:
        simple = [word.isascii() and word.isalpha() for word in spelled]
        plain = bare.encode_batch_fast([w.lower() for w, s in zip(spelled, simple, strict=True) if s], add_special_tokens=False)
        other = whole.encode_batch_fast([w for w, s in zip(spelled, simple, strict=True) if not s], add_special_tokens=False)
        plain, other = iter(plain), iter(other)
        return [next(plain if s else other).ids for s in simple]

    return encode


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> tokens.WordEncoder:
    """The vocabulary's encoder, which a Python process keeps with the words it knows from task to task."""
    return tokens.WordEncoder(_word_encoder(vocabulary), "lexical")


def tokenized_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = False
) -> DataFrame:
    """Each document's token ids, closed by id 0 and cut only where they exceed ``capacity``.

    ``docs`` needs ``doc_id`` and ``text``; a null text is empty and gives one
    piece that holds the closing id. Strings that look like special tokens are
    ordinary text. Returns ``doc_id``, ``piece``, ``start`` and ``length`` in
    tokens, ``ids_crc32`` of the ids as little-endian 32-bit numbers, and the
    ``ids`` themselves if ``keep_ids``. ``tokenizer_file`` is a ``tokenizers``
    file that lower-cases and whose tokens never span white space.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_pieces(Path(tokenizer_file).read_text(encoding="utf-8"), capacity, keep_ids), schema)


class _Packer:
    """Sequences of one group, by index; each is a list of piece numbers."""

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.bins: list[list[int]] = []
        self.space: list[int] = []

    def best_fit(self) -> None:
        """Longest piece first, each into the fullest sequence that has room for it."""
        by_space: list[list[int]] = [[] for _ in range(self.capacity + 1)]
        some = 0  # bit s is set if a sequence has space s
        for piece in sorted(range(len(self.lengths)), key=lambda i: -self.lengths[i]):
            size = self.lengths[piece]
            room = some >> size
            if room:
                space = size + (room & -room).bit_length() - 1
                at = by_space[space].pop()
                if not by_space[space]:
                    some ^= 1 << space
                self.bins[at].append(piece)
            else:
                at, space = len(self.bins), self.capacity
                self.bins.append([piece])
                self.space.append(0)
            self.space[at] = space - size
            if space > size:
                by_space[space - size].append(at)
                some |= 1 << (space - size)

    def parcels(self, at: int) -> Iterator[tuple[int, ...]]:
        """What a sequence can give in one exchange: nothing, a piece, or two. Equal lengths count once."""
        yield ()
        alike: dict[int, list[int]] = {}
        for piece in self.bins[at]:
            alike.setdefault(self.lengths[piece], []).append(piece)
        for pieces in alike.values():
            yield (pieces[0],)
            if len(pieces) > 1:
                yield (pieces[0], pieces[1])
        for one, other in combinations(alike.values(), 2):
            yield (one[0], other[0])

    def size(self, parcel: tuple[int, ...]) -> int:
        return sum(self.lengths[i] for i in parcel)

    def improve(self) -> None:
        """Empty the emptiest sequences by exchanges while more are in use than the tokens need."""
        least = -(-sum(self.lengths) // self.capacity)
        surplus = len(self.bins) - least
        if surplus <= 0:
            return
        offers: list[tuple[int, int, int, int, tuple[int, ...]]] = []  # reach, size, sequence, its version, parcel
        version = [0] * len(self.bins)

        def offer(at: int) -> None:
            if self.space[at] > 0:
                for parcel in self.parcels(at):
                    size = self.size(parcel)
                    insort(offers, (size + self.space[at], size, at, version[at], parcel))

        order = sorted((i for i in range(len(self.bins)) if self.space[i] > 0), key=lambda i: self.space[i])
        for at in order:
            for parcel in self.parcels(at):
                size = self.size(parcel)
                offers.append((size + self.space[at], size, at, 0, parcel))
        offers.sort()
        while order and surplus > 0:
            out = order.pop()
            version[out] += 1  # its own offers no longer count
            while self.bins[out]:
                found = self._exchange(out, offers, version)
                if found is None:
                    break
                offer(found)
            if self.bins[out]:
                offer(out)  # it has more room now, for those still to come
            else:
                surplus -= 1

    def _exchange(self, out: int, offers: list, version: list[int]) -> int | None:
        """Make the exchange that leaves another sequence fullest; return that sequence."""
        best = None
        for parcel in sorted(self.parcels(out), key=self.size, reverse=True):
            size = self.size(parcel)
            if not size:
                continue
            at = bisect_left(offers, (size,))
            while at < len(offers) and (best is None or offers[at][0] - size < best[0]):
                reach, given, other, stamp, back = offers[at]
                if version[other] != stamp:
                    del offers[at]
                elif given < size and len(parcel) + len(back) < 4 and self.space[other] < self.space[out] + size - given:
                    best = (reach - size, other, parcel, back)
                else:
                    at += 1
            if best and best[0] == 0:
                break
        if best is None:
            return None
        left, other, parcel, back = best
        moved = self.size(parcel) - self.size(back)
        self.bins[out] = [i for i in self.bins[out] if i not in parcel] + list(back)
        self.bins[other] = [i for i in self.bins[other] if i not in back] + list(parcel)
        self.space[out] += moved
        self.space[other] = left
        version[other] += 1
        return other


def pack_lengths(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> list[list[int]]:
    """Piece numbers of each sequence; no length may exceed ``capacity``."""
    packer = _Packer(lengths, capacity)
    packer.best_fit()
    packer.improve()
    return [pieces for pieces in packer.bins if pieces]


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece its place: ``sequence_id`` and ``offset``, gapless from 0.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``).
    Other columns are not kept; join them by ``doc_id`` and ``piece``.
    """
    total = pieces.count()
    groups = max(1, round(total / GROUP_PIECES))

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], ignore_index=True)
        packed = pack_lengths(rows["length"].tolist(), capacity)
        order = np.fromiter((i for one in packed for i in one), np.int64, len(rows))
        number = np.repeat(np.arange(len(packed)), [len(one) for one in packed])
        rows = rows.iloc[order]
        before = rows["length"].cumsum() - rows["length"]
        first = before.groupby(number).transform("min")
        return pd.DataFrame(
            {
                "doc_id": rows["doc_id"],
                "piece": rows["piece"],
                "sequence_id": (int(key[0]) << 32) + number,
                "offset": before - first,
            }
        )

    return (
        pieces.select("doc_id", "piece", "length", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).alias("part"))
        .groupBy("part")
        .applyInPandas(pack, "doc_id long, piece int, sequence_id long, offset long")
    )


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Tokenize whole documents and place every piece in a sequence of at most ``capacity`` tokens."""
    pieces = tables.stored(tokenized_pieces(docs, tokenizer_file, capacity, keep_ids), "pieces")
    return pieces.join(pack_pieces(pieces, capacity), ["doc_id", "piece"])


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document of ``documents`` packed; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(tables.read(spark, tables_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
