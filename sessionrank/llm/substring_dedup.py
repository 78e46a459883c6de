"""Find and remove passages that occur more than once, by a relative Lempel-Ziv parse.

The collection is its own reference. It is indexed by blocks that the text itself
delimits: each window of 35 words is anchored at its smallest word sequence, and
consecutive windows with one anchor form a block. A long repeated passage is thus
cut alike wherever it occurs, and its blocks meet by one hash each. The index names
two documents for each block, the ones with the smallest and the largest id.

Each document is then parsed from left to right into factors. A factor takes in
block after block for as long as one reference document holds them all. Beyond its
last whole block, where only a block's anchor is found elsewhere, the block's windows
are compared one by one, so a factor ends at the exact word. Every factor is a window
long at least and is a repeated passage. A word belongs to one if, and only if, a
window around it occurs again, as far as 64-bit hashes can tell.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionrank.llm import tables, words

WINDOW_WORDS = 35
ANCHOR_WORDS = 12


class _Blocks:
    """Blocks and windows of the texts of an Arrow column."""

    def __init__(self, column: pa.Array, window: int):
        found = self.words = words.find_words(column)
        anchors = words.sequences(found.hashes, min(ANCHOR_WORDS, window))
        reach = window - min(ANCHOR_WORDS, window) + 1
        self.windows = words.sequences(found.hashes, window)
        least = _running_minimum(anchors, reach)
        owner = found.owner()
        complete = np.arange(len(least)) + window <= np.repeat(found.bounds[1:], np.diff(found.bounds))[: len(least)]
        opens = np.ones(len(least), bool)
        opens[1:] = (least[1:] != least[:-1]) | (anchors[: len(least) - 1] == least[:-1]) | ~complete[:-1]
        opens &= complete
        self.complete = complete
        self.start = np.flatnonzero(opens)
        closes = complete.copy()
        closes[:-1] &= opens[1:] | ~complete[1:]
        self.size = np.flatnonzero(closes) + 1 - self.start
        self.anchor = least[self.start]
        self.span = words.spans(found.hashes, self.start, self.size + window - 1)
        self.text = owner[self.start]

    def windows_of(self, chosen: np.ndarray) -> np.ndarray:
        """Positions of all windows of the chosen blocks, block after block."""
        size = self.size[chosen]
        return np.repeat(self.start[chosen] - np.cumsum(size) + size, size) + np.arange(size.sum())


def _running_minimum(values: np.ndarray, reach: int) -> np.ndarray:
    """Minimum of each run of ``reach`` neighbours, by its first position."""
    if len(values) < reach:
        return values[:0]
    least, width = values, 1
    while width * 2 <= reach:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    rest = reach - width
    return np.minimum(least[: len(least) - rest], least[rest:]) if rest else least


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _index(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each document's distinct blocks with their number of occurrences in it."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                blocks = _Blocks(part.column("text"), window)
                order = np.lexsort((blocks.span, blocks.text))
                text, span = blocks.text[order], blocks.span[order]
                new = np.ones(len(order), bool)
                new[1:] = (text[1:] != text[:-1]) | (span[1:] != span[:-1])
                at = np.flatnonzero(new)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(text[at])),
                        _signed(blocks.anchor[order][at]),
                        _signed(span[at]),
                        pa.array(np.diff(np.append(at, len(order))).astype(np.int32)),
                    ],
                    names=["doc_id", "anchor", "span", "times"],
                )

    return rows


def _open_blocks(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The windows of the blocks asked for in ``spans``, with the block they stand in."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                blocks = _Blocks(part.column("text"), window)
                wanted = part.column("spans")
                owner = np.repeat(np.arange(part.num_rows), np.diff(wanted.offsets.to_numpy()))
                asked = wanted.flatten().to_numpy().view(np.uint64)
                chosen = np.flatnonzero(_find(blocks.text, blocks.span, owner, asked) >= 0)
                _, first = np.unique(words.mix(blocks.text[chosen]) ^ blocks.span[chosen], return_index=True)
                chosen = chosen[first]
                size = blocks.size[chosen]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(np.repeat(blocks.text[chosen], size))),
                        _signed(np.repeat(blocks.span[chosen], size)),
                        _signed(blocks.windows[blocks.windows_of(chosen)]),
                    ],
                    names=["doc_id", "span", "window"],
                )

    return rows


def _find(text: np.ndarray, value: np.ndarray, owner: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where ``wanted`` has each value for the text it stands in; -1 if nowhere."""
    if len(wanted) == 0:
        return np.full(len(value), -1)
    keys, own = words.mix(owner) ^ wanted, words.mix(text) ^ value
    order = np.argsort(keys)
    at = order[np.minimum(np.searchsorted(keys, own, sorter=order), len(order) - 1)]
    return np.where(keys[at] == own, at, -1)


@dataclass
class _Factors:
    """Factors of several texts in order: their text, first window, window after the last, and reference."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    reference: np.ndarray


def _parse(blocks: _Blocks, repeated: pa.ListArray) -> _Factors:
    """Factor texts greedily, given the blocks and windows of each that the index holds."""
    marks = repeated.flatten()
    mark, first, last = (marks.field(name).to_numpy() for name in ("mark", "first", "last"))
    owner = np.repeat(np.arange(len(repeated)), np.diff(repeated.offsets.to_numpy()))
    # The entry of the index that each window matches, in a whole block or alone
    match = np.full(len(blocks.windows), -1)
    text = blocks.words.owner()[: len(match)]
    single = np.flatnonzero(blocks.complete)
    match[single] = _find(text[single], blocks.windows[single], owner, mark.view(np.uint64))
    whole = _find(blocks.text, blocks.span, owner, mark.view(np.uint64))
    chosen = np.flatnonzero(whole >= 0)
    match[blocks.windows_of(chosen)] = np.repeat(whole[chosen], blocks.size[chosen])

    # Runs of windows that the same two documents hold
    at = np.flatnonzero(match >= 0)
    held = np.stack([text[at], first[match[at]], last[match[at]]])
    opens = np.ones(len(at), bool)
    opens[1:] = (np.diff(at) > 1) | (held[:, 1:] != held[:, :-1]).any(axis=0)
    runs = np.flatnonzero(opens)
    ends = at[np.append(runs[1:], len(at))[: len(runs)] - 1] + 1
    factors: list[tuple[int, int, int, int]] = []
    factor_text, start, end, common = -1, 0, 0, set()
    for run_text, run_start, run_end, *pair in zip(*held[:1, runs].tolist(), at[runs].tolist(), ends.tolist(), *held[1:, runs].tolist(), strict=True):
        longer = common.intersection(pair) if (run_text, run_start) == (factor_text, end) else None
        if not longer:
            if common:
                factors.append((factor_text, start, end, min(common)))
            factor_text, start, longer = run_text, run_start, set(pair)
        end, common = run_end, longer
    if common:
        factors.append((factor_text, start, end, min(common)))
    return _Factors(*np.array(factors, np.int64).reshape(-1, 4).T)


def _list(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The factors of each text, in words."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                blocks = _Blocks(part.column("text"), window)
                factors = _parse(blocks, part.column("repeated"))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(factors.text)),
                        pa.array(factors.start - blocks.words.bounds[factors.text]),
                        pa.array(factors.end - factors.start + window - 1),
                        pa.array(factors.reference),
                    ],
                    names=["doc_id", "start", "n_words", "reference_id"],
                )

    return rows


def _cut(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Texts without the words of their factors."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                blocks = _Blocks(part.column("text"), window)
                found = blocks.words
                factors = _parse(blocks, part.column("repeated"))
                # +1 where a factor begins and -1 where it ends
                change = np.zeros(len(found.hashes) + 1, np.int64)
                np.add.at(change, factors.start, 1)
                np.add.at(change, factors.end + window - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                removed = np.add.reduceat(np.append(gone, False), np.minimum(found.bounds[:-1], len(gone)), dtype=np.int64)
                removed[np.diff(found.bounds) == 0] = 0
                texts = part.column("text").to_pylist()
                _, offsets = words.text_bytes(part.column("text"))
                for i in np.flatnonzero(removed):
                    low, high = found.bounds[i], found.bounds[i + 1]
                    starts = np.append(found.starts[low:high], offsets[i + 1]) - offsets[i]
                    keep = np.repeat(np.append(True, ~gone[low:high]), np.diff(starts, prepend=0))
                    texts[i] = found.data[offsets[i] : offsets[i + 1]][keep].tobytes().decode()
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array(texts, pa.string()), pa.array(np.diff(found.bounds)), pa.array(removed)],
                    names=["row", "text", "n_words", "n_removed"],
                )

    return rows


def _reference(docs: DataFrame, window: int) -> DataFrame:
    """``doc_id`` and the entries of the index that it matches.

    An entry is the hash of a block or window that occurs more than once anywhere,
    and two documents that hold it. A document refers to itself only if no other holds it.
    """
    blocks = tables.stored(
        docs.mapInArrow(_index(window), "doc_id long, anchor long, span long, times int"), "reference-blocks"
    )
    shared = (
        blocks.groupBy("anchor")
        .agg(F.sum("times").alias("found"), (F.min("span") != F.max("span")).alias("varies"))
        .where("found > 1")
        .select("anchor", "varies")
    )
    met = tables.stored(blocks.join(shared, "anchor"), "shared-blocks")
    holders = F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    spans = met.groupBy("span").agg(F.sum("times").alias("found"), *holders, F.first("varies").alias("varies"))
    spans = tables.stored(spans, "spans")
    whole = met.join(spans.where("found > 1").select("span", "first", "last"), "span").withColumnRenamed("span", "mark")

    asked = spans.where("varies").groupBy(F.col("first").alias("doc_id")).agg(F.collect_list("span").alias("spans"))
    opened = docs.join(asked, "doc_id").select("doc_id", "text", "spans")
    opened = opened.mapInArrow(_open_blocks(window), "doc_id long, span long, window long")
    opened = tables.stored(opened.join(spans.select("span", "found"), "span"), "boundary-windows")
    again = opened.groupBy("window").agg(F.sum("found").alias("total"), *holders).where("total > 1").drop("total")
    edges = opened.where("found = 1").join(again, "window").withColumnRenamed("window", "mark")

    others = (
        F.when(F.col("first") == F.col("doc_id"), F.col("last")).otherwise(F.col("first")).alias("first"),
        F.when(F.col("last") == F.col("doc_id"), F.col("first")).otherwise(F.col("last")).alias("last"),
    )
    entries = whole.select("doc_id", "mark", *others).union(edges.select("doc_id", "mark", *others))
    return entries.groupBy("doc_id").agg(F.collect_list(F.struct("mark", "first", "last")).alias("repeated"))


def _texts() -> tuple[Column, Column]:
    return (
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Where each document repeats another: ``doc_id``, ``start``, ``n_words`` and ``reference_id``.

    A passage begins at word ``start``, counted from 0. Each of its windows of
    ``window`` words also stands in the document ``reference_id``, which is the
    document itself only if a part of the passage occurs in no other. Where the
    reference changes, the next passage begins within the last window of the one
    before. Words and ``docs`` are as for :func:`remove_repeated_passages`.
    """
    texts = docs.select(*_texts())
    marked = texts.join(_reference(texts, window), "doc_id").select("doc_id", "text", "repeated")
    return marked.mapInArrow(_list(window), "doc_id long, start long, n_words long, reference_id long")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the words of passages that occur more than once.

    Words are runs of characters other than ASCII white space, compared
    unchanged. A word goes if one of the windows of ``window`` words around it
    occurs at any other place, in the same document or another; every
    occurrence goes, the first included. ``docs`` needs ``doc_id`` (unique) and
    ``text``; null texts are empty. All rows and columns stay, with white space
    between kept words as it was; ``n_chars``, if there is one, follows the
    text. ``n_words`` and ``n_removed`` are added and replace columns of these
    names. Documents shorter than a window stay as they are.
    """
    texts_of = _texts()
    others = [F.col(f"`{name}`") for name in docs.columns if name != "text"]
    whole = docs.select(F.struct(*others).alias("row"), *texts_of)
    marked = whole.join(_reference(docs.select(*texts_of), window), "doc_id", "left").select(
        "row", "text", F.coalesce("repeated", F.array().cast("array<struct<mark:long,first:long,last:long>>")).alias("repeated")
    )
    schema = StructType([whole.schema["row"]]).add("text", "string").add("n_words", "long").add("n_removed", "long")
    cut = marked.mapInArrow(_cut(window), schema)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    kept = [changed.get(n, F.col(f"row.`{n}`")).alias(n) for n in docs.columns if n not in ("n_words", "n_removed")]
    return cut.select(*kept, "n_words", "n_removed")


def kept_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from each document of ``documents``, and a digest of those kept.

    ``kept_sha256`` is the SHA-256 of the kept words joined by single spaces.
    """
    cut = remove_repeated_passages(tables.read(spark, tables_dir, "documents").select("doc_id", "text"))
    kept = F.btrim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
