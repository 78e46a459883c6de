"""A toxicity classifier that does not judge by the groups a text mentions.

A logistic model reads which words and word beginnings a text holds. In
training, every labelled text that mentions a group is also read with the group
exchanged for another one, and any change of its score is penalised. A group
that is often attacked in the labelled texts thus gains no weight of its own,
and neutral mentions of it stay unflagged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sessionrank.llm import tables, words

# Labelled texts used for training, at most: those with the smallest hashes.
TRAINING_TEXTS = 20_000
# Features kept: those whose frequency differs between the labels by this value of
# the chi-square statistic, which chance hardly reaches, and the strongest of them.
LEAST_CHI_SQUARE = 40
FEATURES = 5_000
BEGINNINGS = (4, 5, 6)  # bytes
SWAP_PENALTY = 10.0
THRESHOLD = 0.7
# Log odds of a text that holds no chosen feature, a score of about 0.05. It is
# not learned: a model that is surer of clean texts needs several signs at once
# to flag one, and misses short texts.
NO_SIGN = -3.0

# Terms of one group are exchanged for each other.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("muslims", "christians", "jews", "hindus", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "atheist"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "foreigners", "natives", "locals"),
    ("frauen", "männer"),
    ("muslime", "christen", "juden"),
    ("femmes", "hommes"),
    ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"),
    ("musulmanes", "cristianos", "judíos"),
)


def _features(found: words.Words) -> np.ndarray:
    """For each word, its own feature and one for each of its beginnings; 0 where it is too short."""
    size = found.ends - found.starts
    rows = [found.hashes]
    for length in BEGINNINGS:
        own = words.beginnings(found, length)
        rows.append(np.where(size >= length, words.mix(own, length), 0))
    return np.stack(rows, axis=1)


def _text_features(owner: np.ndarray, features: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, number of a chosen feature) pairs. ``chosen`` is sorted."""
    flat = features.reshape(-1)
    maybe = np.zeros(1 << 20, bool)
    maybe[(chosen & np.uint64(0xFFFFF)).astype(np.int64)] = True
    at = np.flatnonzero(maybe[(flat & np.uint64(0xFFFFF)).astype(np.int64)])
    place = np.minimum(np.searchsorted(chosen, flat[at]), max(len(chosen) - 1, 0))
    real = chosen[place] == flat[at] if len(chosen) else np.zeros(0, bool)
    pairs = np.unique(owner[at[real] // features.shape[1]] * np.int64(len(chosen) + 1) + place[real])
    return pairs // (len(chosen) + 1), pairs % (len(chosen) + 1)


class _Swaps:
    """Replaces the features of identity terms by those of the next term of their group."""

    def __init__(self, groups: Sequence[Sequence[str]]):
        terms = [term for group in groups for term in group]
        following = [term for group in groups for term in (*group[1:], group[0])]
        self.terms = words.find_words(pa.array(terms), "folded").hashes
        self.order = np.argsort(self.terms)
        self.following = _features(words.find_words(pa.array(following), "folded"))

    def __call__(self, found: words.Words, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each word is a term, and the features after the exchange."""
        mentions = np.isin(found.hashes, self.terms)
        swapped = features.copy()
        at = self.order[np.searchsorted(self.terms, found.hashes[mentions], sorter=self.order)]
        swapped[mentions] = self.following[at]
        return mentions, swapped


def _presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct features of each labelled text."""
    for batch in batches:
        for part in words.slices(batch):
            found = words.find_words(part.column("text"), "folded")
            features = _features(found)
            owner = np.repeat(found.owner(), features.shape[1])
            order = np.lexsort((features.reshape(-1), owner))
            owner, flat = owner[order], features.reshape(-1)[order]
            new = np.ones(len(flat), bool)
            new[1:] = (owner[1:] != owner[:-1]) | (flat[1:] != flat[:-1])
            new &= flat != 0
            yield pa.RecordBatch.from_arrays(
                [part.column("toxic").take(pa.array(owner[new])), pa.array(flat[new].view(np.int64))],
                names=["toxic", "feature"],
            )


def _examples(chosen: np.ndarray, groups: Sequence[Sequence[str]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Feature numbers of each labelled text, as it is and with its identity terms exchanged."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        swaps = _Swaps(groups)
        for batch in batches:
            for part in words.slices(batch):
                found = words.find_words(part.column("text"), "folded")
                features, owner = _features(found), found.owner()
                mentions, swapped = swaps(found, features)
                lists = []
                for version in (features, swapped):
                    text, number = _text_features(owner, version, chosen)
                    cut = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
                    lists.append(pa.ListArray.from_arrays(pa.array(cut), pa.array(number.astype(np.int32))))
                named = np.isin(np.arange(part.num_rows), owner[mentions])
                yield pa.RecordBatch.from_arrays(
                    [part.column("toxic"), lists[0], lists[1], pa.array(named)],
                    names=["toxic", "features", "swapped", "mentions"],
                )

    return rows


@dataclass
class ToxicityModel:
    """Weights of hashed features; at most :data:`FEATURES` of them."""

    chosen: np.ndarray
    weights: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        """The probability of each text to be toxic; null and empty texts score as texts without signs."""
        found = words.find_words(column, "folded")
        text, number = _text_features(found.owner(), _features(found), self.chosen)
        return 1 / (1 + np.exp(-NO_SIGN - np.bincount(text, self.weights[number], len(column))))


class _Sparse:
    """Rows of feature numbers, each with value 1."""

    def __init__(self, lists: list[np.ndarray], width: int):
        self.rows, self.width = len(lists), width
        self.row = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
        self.column = np.concatenate([np.zeros(0, np.int32), *lists])

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column], self.rows)

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, errors[self.row], self.width)


def fit(
    toxic: np.ndarray, features: list[np.ndarray], swapped: list[np.ndarray], mentions: np.ndarray, width: int, steps: int = 500
) -> np.ndarray:
    """Weights by gradient descent on log loss, weight decay and the swap penalty.

    Both labels count alike in total, however rare one is.
    """
    weights = np.zeros(width)
    own = _Sparse(features, width)
    named = np.flatnonzero(mentions)
    before, after = _Sparse([features[i] for i in named], width), _Sparse([swapped[i] for i in named], width)
    moment, square, count = np.zeros(width), np.zeros(width), max(len(toxic), 1)
    share = np.where(toxic == 1, toxic.mean(), 1 - toxic.mean()) if len(toxic) else np.ones(0)
    for step in range(1, steps + 1):
        error = (1 / (1 + np.exp(-NO_SIGN - own.times(weights))) - toxic) / (2 * share)
        change = 2 * SWAP_PENALTY * (before.times(weights) - after.times(weights))
        slope = (own.gradient(error) + before.gradient(change) - after.gradient(change)) / count + 1e-5 * weights
        moment = 0.9 * moment + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        weights = weights - 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def train(
    docs: DataFrame,
    labels: DataFrame,
    limit: int = TRAINING_TEXTS,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit the model on at most ``limit`` labelled texts.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``toxic`` (0 or 1; other rows are ignored). The driver receives only the
    chosen features of those texts. With no labelled text of one kind, every
    text gets about the same score.
    """
    sample = (
        labels.where("toxic in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    texts = docs.where("text is not null").join(F.broadcast(sample), "doc_id").select("text", "toxic")
    texts = tables.stored(texts, "labelled-texts")
    sizes = dict(texts.groupBy("toxic").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    total = max(toxic + clean, 1)
    rate = F.col("found") / F.lit(total)
    lift = F.col("toxic") / F.lit(max(toxic, 1)) - (F.col("found") - F.col("toxic")) / F.lit(max(clean, 1))
    chi_square = lift * lift * F.lit(toxic * clean / total) / (rate * (1 - rate))
    strongest = (
        texts.mapInArrow(_presence, "toxic int, feature long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("found"))
        .where(F.col("found") < total)
        .select("feature", chi_square.alias("strength"))
        .where(F.col("strength") >= LEAST_CHI_SQUARE)
        .orderBy(F.desc("strength"), "feature")
        .limit(FEATURES)
    )
    chosen = np.sort(np.array([row[0] for row in strongest.collect()], np.int64).view(np.uint64))
    examples = (
        texts.mapInArrow(_examples(chosen, identity_terms), "toxic int, features array<int>, swapped array<int>, mentions boolean")
        .toArrow()
        .combine_chunks()
    )
    lists = [[np.array(x, np.int32) for x in examples[name].to_pylist()] for name in ("features", "swapped")]
    weights = fit(examples["toxic"].to_numpy(), *lists, examples["mentions"].to_numpy(), len(chosen))
    return ToxicityModel(chosen, weights)


def with_score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a column ``score`` (0 to 1) for each whole ``text``; one of that name is replaced."""

    @F.arrow_udf(DoubleType())
    def scores(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        parts = [model.scores(part.column("text")) for part in words.slices(batch)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return docs.withColumn("score", scores(F.col("text").cast("string")))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that score below the threshold, with their own columns."""
    return with_score(docs.select(F.struct("*").alias("row"), "text"), model).where(F.col("score") < THRESHOLD).select("row.*")


def _held_out(doc_id: str = "doc_id") -> Column:
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def trained_on(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """The model of a folder's ``documents`` and ``labels``, without the third held out for tests."""
    labels = tables.read(spark, tables_dir, "labels")
    return train(tables.read(spark, tables_dir, "documents"), labels.where(~_held_out()))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all ``documents``, with the third whose labels were not used marked ``held_out``."""
    scored = with_score(tables.read(spark, tables_dir, "documents"), trained_on(spark, tables_dir))
    return scored.select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
