"""Document fingerprints from the terms that tell documents apart.

Very common terms say little about a document, very rare ones are often typing
errors or names that an edit changes. A fingerprint therefore uses only terms
within a band of inverse document frequency, the lexicon. A document's distinct
lexicon terms are sorted and hashed, once whole and once for each of many
random subsets of the lexicon. Copies agree on all hashes; an edit changes only
those whose subset holds an edited term.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionrank.llm import ordering, tables, travelling, words

# The band, as shares of all documents. The lower bound also bounds the lexicon:
# it has at most (distinct terms of a mean document / lower bound) terms.
LEAST_SHARE, MOST_SHARE = 0.001, 0.1
# Random subsets come in groups that keep one lexicon term in so many. Small
# subsets compare long documents, large ones short documents.
SUBSET_KEEPS = (16, 64, 256, 1024)
SUBSETS_EACH = 16
SUBSETS = len(SUBSET_KEEPS) * SUBSETS_EACH
# Subsets that must hold a term of either document before their group counts.
LEAST_SUBSETS = 4

# Text in a range of neighbouring documents, on average.
RANGE_BYTES = 32 << 20


def _terms(found: words.Words) -> np.ndarray:
    """Words as 32-bit numbers; the few that collide count as one term."""
    return (found.hashes >> np.uint64(32)).astype(np.uint32)


def _distinct(text: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique((text.astype(np.uint64) << np.uint64(32)) | term)
    return (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _document_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of a batch's documents each term occurs."""
    for batch in batches:
        found = []
        for part in words.slices(batch):
            text = words.find_words(part.column("text"), "folded")
            found.append(_distinct(text.owner(), _terms(text))[1])
        terms, counts = np.unique(np.concatenate([np.zeros(0, np.uint32), *found]), return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms.view(np.int32)), pa.array(counts.astype(np.int32))], names=["term", "found"]
        )


def band_lexicon(docs: DataFrame, least: float = LEAST_SHARE, most: float = MOST_SHARE) -> np.ndarray:
    """Sorted terms found in at least two documents and a share of all between the bounds."""
    total = docs.count()
    rows = (
        docs.select("text")
        .mapInArrow(_document_terms, "term int, found int")
        .groupBy("term")
        .agg(F.sum("found").alias("found"))
        .where(F.col("found").between(max(2, least * total), max(2, most * total)))
        .select("term")
        .toArrow()
    )
    return np.sort(rows["term"].to_numpy().view(np.uint32))


class Fingerprinter:
    """Fingerprints of texts under a lexicon, as strings of hexadecimal digits.

    The first 16 digits stand for all lexicon terms, then 4 for each random
    subset; ``0000`` means that the text has no term in it. A text without
    lexicon terms is hashed by all its terms, and one without words by nothing.
    """

    def __init__(self, lexicon: np.ndarray):
        self.lexicon = lexicon
        keeps = np.repeat(SUBSET_KEEPS, SUBSETS_EACH)
        held = [np.flatnonzero(words.unit(lexicon, 100 + i) < 1 / keep) for i, keep in enumerate(keeps)]
        place = np.concatenate(held)
        order = np.argsort(place, kind="stable")
        self.subset = np.repeat(np.arange(SUBSETS), [len(x) for x in held])[order]
        self.first = np.searchsorted(place[order], np.arange(len(lexicon) + 1))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[lexicon >> np.uint32(12)] = True

    def __call__(self, column: pa.Array) -> list[str]:
        found = words.find_words(column, "folded")
        term, owner = _terms(found), found.owner()
        near = self.maybe[term >> np.uint32(12)]
        text, kept = _distinct(owner[near], term[near])
        place = np.searchsorted(self.lexicon, kept)
        real = place < len(self.lexicon)
        real[real] = self.lexicon[place[real]] == kept[real]
        text, kept, place = text[real], kept[real], place[real]
        without = np.ones(len(column), bool)
        without[text] = False
        other = without[owner]
        whole = np.zeros(len(column), np.uint64)
        for owners, terms in ((text, kept), _distinct(owner[other], term[other])):
            self._add(whole, owners, terms)
        size = self.first[place + 1] - self.first[place]
        at = np.repeat(self.first[place] - np.cumsum(size) + size, size) + np.arange(size.sum())
        parts = np.zeros(len(column) * SUBSETS, np.uint64)
        self._add(parts, np.repeat(text, size) * SUBSETS + self.subset[at], np.repeat(kept, size))
        short = np.where(parts > 0, (parts >> np.uint64(48)) | np.uint64(1), 0).astype(">u2").reshape(-1, SUBSETS)
        return [a.tobytes().hex() + b.tobytes().hex() for a, b in zip(whole.astype(">u8"), short, strict=True)]

    @staticmethod
    def _add(cells: np.ndarray, cell: np.ndarray, terms: np.ndarray) -> None:
        """Hash the sorted terms of each cell."""
        if len(cell):
            order = np.lexsort((terms, cell))
            cell, terms = cell[order], terms[order]
            first = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
            cells[cell[first]] = words.spans(words.mix(terms), first, np.diff(np.append(first, len(cell))))


def likeness(a: str, b: str) -> float:
    """How alike two documents are by their fingerprints, from 0 to 1.

    Within a group of subsets, it is the share of equal hashes among subsets
    that hold a term of either document; the group that sees most likeness
    counts. If no group can tell, documents are alike only if all terms agree.
    """
    if a[:16] == b[:16]:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(one[16:]), np.uint16).reshape(-1, SUBSETS_EACH) for one in (a, b))
    some = ((x > 0) | (y > 0)).sum(axis=1)
    equal = ((x == y) & (x > 0)).sum(axis=1)
    told = some >= LEAST_SUBSETS
    return float((equal[told] / some[told]).max(initial=0.0))


def fingerprint(docs: DataFrame, lexicon: np.ndarray | None = None) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of each whole text.

    ``docs`` needs ``doc_id`` and ``text``; null texts are empty. Without a
    ``lexicon``, that of ``docs`` is used.
    """
    printer = Fingerprinter(band_lexicon(docs) if lexicon is None else lexicon)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(printer(part.column("text")))], names=["doc_id", "fingerprint"]
                )

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(rows, "doc_id long, fingerprint string")


def with_next(docs: DataFrame) -> DataFrame:
    """Each document beside the one with the next smaller ``doc_id``; the smallest is followed by the largest.

    Texts are packed (see :mod:`sessionrank.llm.travelling`): ``packed`` and
    ``size``, ``next_packed`` and ``next_size``. The ids are put in order first,
    without texts, and cut into ranges of equally many documents. Texts then cross
    the network once, to their range, which also gets the document after its last.
    """
    count, size = docs.agg(F.count(F.lit(1)), F.sum(F.octet_length("text").cast("long"))).first()
    each = max(1, count * RANGE_BYTES // max(1, size or 0))
    ids = docs.where("doc_id is not null").select("doc_id", F.lit(0).alias("all"))
    order = ordering.numbered(ids, "all", [F.desc("doc_id")], "document-order")
    firsts = order.where((F.col("place") - 1) % each == 0).select("doc_id").distinct().toArrow()["doc_id"].to_numpy()
    firsts = np.sort(firsts)  # the largest id of each range
    heads = pa.table({"doc_id": np.roll(firsts, 1), "range": np.arange(len(firsts))})

    def in_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in travelling.pack(batches):
            own = batch.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy()
            yield batch.append_column("range", pa.array(np.searchsorted(firsts, own)))

    own = docs.select("doc_id", "text").mapInArrow(in_ranges, "doc_id long, packed binary, size long, range long")
    guests = docs.join(F.broadcast(docs.sparkSession.createDataFrame(heads, "doc_id long, range long")), "doc_id")
    guests = guests.select("doc_id", "range", "text").mapInArrow(travelling.pack, "doc_id long, range long, packed binary, size long")
    rows = own.withColumn("guest", F.lit(False)).unionByName(guests.withColumn("guest", F.lit(True)))
    within = Window.partitionBy("range").orderBy("guest", F.desc("doc_id"))
    return (
        rows.withColumns({f"next_{name}": F.lead(name).over(within) for name in ("packed", "size")})
        .where("not guest")
        .drop("range", "guest")
    )


def _edited(printer: Fingerprinter) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = travelling.texts(part)
                following = travelling.texts(part, "next_packed", "next_size")
                edited = []
                for text, other in zip(texts.to_pylist(), following.to_pylist(), strict=True):
                    half = len(text) // 2
                    edited.append(text[: len(text) - half] + other[:half])
                prints = [printer(column) for column in (texts, pa.array(edited, pa.large_string()), following)]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([len(text) for text in texts.to_pylist()], pa.int64()),
                        pa.array([sha256(text.encode()).hexdigest() for text in edited]),
                        *map(pa.array, prints[:2]),
                        *(pa.array([likeness(*pair) for pair in zip(prints[0], x, strict=True)]) for x in prints[1:]),
                    ],
                    names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
                )

    return rows


def edit_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fingerprints of ``documents`` react to edits.

    Each text is compared with a copy whose last half is replaced by the
    beginning of the next document, and with that document itself.
    """
    docs = tables.read(spark, tables_dir, "documents").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    printer = Fingerprinter(band_lexicon(docs))
    return with_next(docs).mapInArrow(
        _edited(printer),
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double",
    )
