"""Near-duplicate documents by weighted MinHash signatures made from darts.

A document is a bag of word shingles, each weighted by its number of
occurrences. Every shingle owns an endless strip of regions (one per doubling
of the weight) into which darts fall at random but reproducible ranks. The
darts under the document's weights are dealt to the signature's coordinates
and each coordinate keeps its earliest one. The number of darts looked at
depends on the signature, not on the total weight, so long documents cost
little more than reading them. Two documents agree on a coordinate with the
probability of their weighted Jaccard similarity.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionrank.llm import tables, words
from sessionrank.llm.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# A pair at the similarity limit shares no band with a probability of 0.00007.
BANDS = 24
BAND_ROWS = 5


def shingle_bags(found: words.Words, length: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, shingle hash and count of each distinct shingle of each text.

    A text shorter than a shingle has one shingle of all its words; a text
    without words has none.
    """
    counts = np.diff(found.bounds)
    owner = found.owner()
    whole = words.sequences(found.hashes, length)
    last = np.repeat(found.bounds[1:], counts)[: len(whole)]
    inside = np.arange(len(whole)) + length <= last
    short = np.flatnonzero((counts > 0) & (counts < length))
    text = np.concatenate([owner[: len(whole)][inside], short])
    shingle = np.concatenate([whole[inside], words.spans(found.hashes, found.bounds[short], counts[short])])
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
    at = np.flatnonzero(new)
    return text[at], shingle[at], np.diff(np.append(at, len(text)))


def dart_signatures(
    text: np.ndarray, element: np.ndarray, weight: np.ndarray, texts: int, size: int
) -> np.ndarray:
    """A row of ``size`` values for each of ``texts`` weighted sets.

    ``text``, ``element`` and ``weight`` list the members of the sets. Equal
    sets have equal rows. The row of an empty set is all zero.
    """
    signatures = np.zeros((texts, size), np.uint64)
    total = np.bincount(text, weight, texts)
    todo = np.flatnonzero(total > 0)
    limit = np.zeros(texts)
    limit[todo] = size * (log(size) + 2) / total[todo]
    while len(todo):
        wanted = np.zeros(texts, bool)
        wanted[todo] = True
        mine = wanted[text]
        owner, rank, dart = _darts(text[mine], element[mine], weight[mine], limit)
        cell = owner * size + (words.mix(dart, 5) % np.uint64(size)).astype(np.int64)
        order = np.lexsort((rank, cell))
        cell, dart = cell[order], dart[order]
        first = np.ones(len(cell), bool)
        first[1:] = cell[1:] != cell[:-1]
        signatures.reshape(-1)[cell[first]] = dart[first] | np.uint64(1)
        todo = todo[(signatures[todo] == 0).any(axis=1)]  # too few darts: look further up
        limit[todo] *= 2
    return signatures


def _darts(
    text: np.ndarray, element: np.ndarray, weight: np.ndarray, limit: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, rank and id of the darts under each element's weight and each text's rank limit."""
    found = []
    low, high, region = 0.0, 1.0, 0
    while len(text):
        at, area = np.arange(len(text)), words.mix(element, 11 + region)
        rank, dart = np.zeros(len(text)), area
        while len(at):
            dart = words.mix(dart, 3)
            rank = rank - np.log(words.unit(dart, 1)) / (high - low)
            near = rank <= limit[text[at]]
            at, rank, dart = at[near], rank[near], dart[near]
            under = low + (high - low) * words.unit(dart, 2) <= weight[at]
            found.append((text[at[under]], rank[under], dart[under]))
        heavier = weight > high
        text, element, weight = text[heavier], element[heavier], weight[heavier]
        low, high, region = high, high * 2, region + 1
    return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact weighted Jaccard similarity of two bags given as sorted distinct shingles and counts."""
    _, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][at_a], b[1][at_b]).sum()
    return float(shared / max(a[1].sum() + b[1].sum() - shared, 1))


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.slices(batch):
            found = words.find_words(part.column(1), "folded")
            text, shingle, count = shingle_bags(found)
            rows = dart_signatures(text, shingle, count, part.num_rows, BANDS * BAND_ROWS)
            bands = np.zeros((part.num_rows, BANDS), np.uint64)
            for k in range(BAND_ROWS):
                bands = words.mix(bands ^ rows[:, k::BAND_ROWS], k)
            # Bands of different places never meet.
            bands = (bands & ~np.uint64(31)) | np.arange(BANDS, dtype=np.uint64)
            used = np.diff(found.bounds) > 0
            flat = pa.array(bands[used].reshape(-1).view(np.int64))
            offsets = np.concatenate([[0], np.cumsum(used * BANDS)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(pa.array(offsets), flat)], names=["doc_id", "bands"]
            )


def _bags(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    text, shingle, count = shingle_bags(words.find_words(column, "folded"))
    cut = np.searchsorted(text, np.arange(len(column) + 1))
    return [(shingle[i:j], count[i:j]) for i, j in zip(cut[:-1], cut[1:], strict=True)]


def _similarities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the texts of pairs; bags of recent first texts are kept, since many pairs share theirs."""
    kept: OrderedDict[int, tuple[np.ndarray, np.ndarray]] = OrderedDict()
    for batch in batches:
        for part in words.slices(batch, "text_b"):
            found = []
            for i, (key, bag) in enumerate(zip(part.column("a").to_pylist(), _bags(part.column("text_b")), strict=True)):
                if key not in kept:
                    kept[key] = _bags(part.column("text_a").slice(i, 1))[0]
                    if len(kept) > 64:
                        kept.popitem(last=False)
                found.append(similarity(kept[key], bag))
            yield pa.RecordBatch.from_arrays(
                [part.column("a"), part.column("b"), pa.array(found, pa.float64())], names=["a", "b", "similarity"]
            )


def _compare(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Exact similarity of pairs (``a``, ``b``) of documents."""
    left = docs.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = docs.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    joined = pairs.join(right, "b").join(left, "a")
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(_similarities, "a long, b long, similarity double")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``group_id`` for every document; near copies share a group.

    A group is a set of documents connected by pairs whose bags of five-word
    shingles have a weighted Jaccard similarity of 0.8 or more; its id is its
    smallest ``doc_id``. Case and punctuation do not count. ``docs`` needs
    ``doc_id`` (unique) and ``text``; other columns are ignored. Documents
    without words, null texts included, form groups of their own.

    Equal texts are first reduced to one document, so a text copied a million
    times is compared once. Within a band, every document is compared with the
    band's leader, the member that meets the most documents over all its
    bands: among copies edited one by one, this is the text they all come
    from. Then only pairs from components that are still apart are compared,
    and of these only pairs that share one of their rarest shingles, as all
    similar ones do. A band full of near copies therefore costs about one
    comparison for each of them, and no link is lost.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    text_key = [F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(7), "text").alias("h2")]
    has_text = F.coalesce(F.trim("text"), F.lit("")) != ""
    ids = docs.where(has_text).select("doc_id", *text_key)
    firsts = ids.groupBy("h1", "h2").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    copies = tables.stored(
        ids.join(firsts.where("copies > 1"), ["h1", "h2"]).where("doc_id != first").select("doc_id", "first"), "copies"
    )

    signed = docs.mapInArrow(_bands, "doc_id long, bands array<long>")
    banded = tables.stored(
        signed.join(copies.select("doc_id"), "doc_id", "left_anti").select("doc_id", F.explode("bands").alias("band")),
        "bands",
    )
    crowded = tables.stored(_with_leaders(banded), "crowded")
    pairs = crowded.where("doc_id != leader").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct()
    compared = tables.stored(_compare(pairs, docs), "compared")
    links = compared.where(F.col("similarity") >= SIMILARITY).select("a", "b")
    found = tables.stored(connected_components(links), "groups")

    apart = _apart(crowded, found, docs)
    more = tables.stored(_compare(apart, docs).where(F.col("similarity") >= SIMILARITY).select("a", "b"), "links")
    if not more.isEmpty():
        tree = found.select(F.col("component").alias("a"), F.col("node").alias("b"))
        found = connected_components(tree.union(more))

    groups = found.select(F.col("node").alias("first"), "component")
    of_copies = copies.join(groups, "first", "left").select("doc_id", F.coalesce("component", "first").alias("group_id"))
    members = of_copies.union(found.select("node", "component"))
    return (
        docs.select("doc_id")
        .join(members, "doc_id", "left")
        .select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))
    )


def _with_leaders(banded: DataFrame) -> DataFrame:
    """``band``, ``doc_id`` and ``leader`` for the members of bands that hold two documents or more.

    Leaders follow one order of all documents, so of two documents always the
    same one leads, whichever bands they share.
    """
    sizes = banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    shared = tables.stored(banded.join(sizes, "band"), "shared")
    met = shared.groupBy("doc_id").agg(F.sum("members").alias("met"))
    leaders = (
        shared.join(met, "doc_id")
        .groupBy("band")
        .agg((-F.max(F.struct("met", (-F.col("doc_id")).alias("id")))["id"]).alias("leader"))
    )
    return shared.join(leaders, "band").select("band", "doc_id", "leader")


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shingle of a text; a repeat counts as another shingle."""
    for batch in batches:
        for part in words.slices(batch):
            text, shingle, count = shingle_bags(words.find_words(part.column("text"), "folded"))
            text, shingle = np.repeat(text, count), np.repeat(shingle, count)
            nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
            size = np.bincount(text, minlength=part.num_rows)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").take(pa.array(text)),
                    part.column("component").take(pa.array(text)),
                    pa.array(size[text]),
                    pa.array(words.mix(shingle ^ words.mix(nth, 13)).view(np.int64)),
                ],
                names=["doc_id", "component", "size", "shingle"],
            )


def _apart(crowded: DataFrame, found: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs that may be similar among documents whose bands hold several components.

    Two bags of ``m`` and ``n`` shingles that are similar enough share at least
    ``(m + n) * SIMILARITY / (1 + SIMILARITY)`` of them. With all shingles in
    one order, rarest first, such bags therefore meet within their first few.
    Copies with edits of their own begin with shingles that nobody else has,
    so a large group of them makes few pairs.
    """
    groups = found.select(F.col("node").alias("doc_id"), "component")
    members = crowded.join(groups, "doc_id", "left").select("band", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    mixed = members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    loose = members.join(mixed.where("low != high").select("band"), "band").select("doc_id", "component").distinct()
    shingles = tables.stored(
        docs.join(loose, "doc_id")
        .select("doc_id", "component", "text")
        .mapInArrow(_occurrences, "doc_id long, component long, size long, shingle long"),
        "shingles",
    )
    uses = shingles.groupBy("shingle").agg(F.count("*").alias("uses")).where("uses > 1")
    commonest_first = Window.partitionBy("doc_id").orderBy(F.desc("uses"), F.desc("shingle"))
    before = F.col("size") - F.row_number().over(commonest_first)
    first = tables.stored(
        shingles.join(uses, "shingle")
        .withColumn("before", before)
        .where(F.col("before") <= F.col("size") * (1 - SIMILARITY) + 1e-6)
        .select("shingle", "doc_id", "component", "size", "before"),
        "first-shingles",
    )
    shared = (F.col("size_a") + F.col("size_b")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6
    return (
        _meetings(first)
        .where((F.col("before_a") <= F.col("size_a") - shared) & (F.col("before_b") <= F.col("size_b") - shared))
        .select(F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b"))
        .distinct()
    )


def _meetings(first: DataFrame) -> DataFrame:
    """Pairs of documents of different components that share a shingle, some of them in both orders.

    Of two such documents, one lies outside the shingle's largest component. Only those
    look for others, so a large component is never joined with itself.
    """
    sizes = first.groupBy("shingle", "component").agg(F.count("*").alias("members"))
    largest = sizes.groupBy("shingle").agg(F.max(F.struct("members", "component"))["component"].alias("largest"))
    outside = first.join(largest, "shingle").where(F.col("component") != F.col("largest"))
    named = lambda rows, side: rows.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in first.columns if c != "shingle"))
    return named(outside, "a").join(named(first, "b"), "shingle").where(F.col("component_a") != F.col("component_b"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that come first in their group of near copies, all columns kept."""
    first = near_duplicate_groups(docs).where("doc_id = group_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document of the ``documents`` table with its group of near copies."""
    return near_duplicate_groups(tables.read(spark, tables_dir, "documents"))
