"""Score documents by how well each word is foretold from the words on both sides.

A small network reads the two words before and the two after a gap and gives a
probability to every place in a lexicon. Frequent words have a place each; their
number grows with the collection. The others share places, within which their
exact frequency in the whole collection decides. A document's
pseudo-log-likelihood is the sum of the log probabilities of all its words, each
hidden in turn.

Each frequent word has a vector of its own, by which the network knows it as a
neighbour; all other words share these vectors. A place is a number of three
digits, foretold one after the other. Digits have the frequencies of the
collection, which the network shifts by what stands around the gap. So beside
its fixed number of vectors, the network grows with the cube root of the places.

All word counts stay in a table. Words that share a place are joined with it.

The network is trained on every word of the collection. In each round, tasks
train copies of it on the documents that they read, and the copies' mean begins
the next round; a vector counts for as often as its copy was trained. A task's
result is as large as the network, whatever it reads.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionrank.llm import tables, words

# Places for each square root of the collection's number of words. The lexicon
# grows with the collection, but more slowly, so tasks can hold it.
FREQUENT, SHARED = 8, 1
DIGITS = 3
SIDE = 2
HIDDEN = 32
# Vectors of neighbours. The most frequent words have one each; the others share them.
VECTORS = 1 << 14
BATCH = 4_096
TRAINED = 1_024  # words of one training step
COUNTED = 1 << 21  # words that a task counts before it passes the counts on
ROUNDS = 2
# Groups in which tasks' networks are averaged, one step after the other; the
# driver averages the last ones.
MEANS = (4_096, 64, 8)


class Lexicon:
    """The place of every word: frequent words have their own, the others share the last ones."""

    def __init__(self, frequent: np.ndarray, found: np.ndarray, shared: np.ndarray):
        """Hashes and occurrences of the frequent words, and the occurrences in each shared place."""
        order = np.argsort(frequent)
        self.frequent, self.shared = frequent[order], np.maximum(shared, 1)
        by_count = np.lexsort((self.frequent, -found[order]))
        self.own = np.empty(len(order), np.int64)
        self.own[by_count] = np.arange(len(order))
        totals = np.concatenate([found[order][by_count], self.shared]).astype(np.float64)
        self.base = 2
        while self.base**DIGITS < len(totals):
            self.base += 1
        place = np.arange(len(totals))
        self.codes = np.stack([place // self.base**k % self.base for k in range(DIGITS)], axis=1).astype(np.int16)
        # The last digit varies slowest, so the most frequent words differ in the first.
        self.usual, left = [], np.zeros(self.base**DIGITS)
        left[: len(totals)] = totals
        left = left.reshape([self.base] * DIGITS).T
        for digit in range(DIGITS):
            each = left.sum(axis=tuple(range(digit + 1, DIGITS)))
            share = each / np.maximum(each.sum(axis=-1, keepdims=True), 1)
            self.usual.append(np.log(np.maximum(share, 1e-30)).astype(np.float32).reshape(-1, self.base))

    def places(self, hashes: np.ndarray) -> np.ndarray:
        word = hashes.view(np.int64)
        places = len(self.frequent) + word % len(self.shared)
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, word), len(self.frequent) - 1)
            places = np.where(self.frequent[at] == word, self.own[at], places)
        return places

    def digits(self, places: np.ndarray) -> np.ndarray:
        return self.codes.take(places, axis=0)


@dataclass
class Vocabulary:
    """The lexicon, and the table of all words' hashes ``word`` and occurrences ``found``."""

    lexicon: Lexicon
    counts: DataFrame
    least: int  # frequent words are found so many times at least


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        word, found = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(found)], names=["word", "found"])

    held = []
    for batch in batches:
        for part in words.slices(batch):
            held.append(words.find_words(part.column("text"), "folded").hashes)
            if sum(map(len, held)) >= COUNTED:
                yield counted(held)
                held = []
    if held:
        yield counted(held)


def vocabulary(docs: DataFrame) -> Vocabulary:
    """Count every word of all documents; the driver gets only the frequent words."""
    found = docs.select("text").mapInArrow(_word_counts, "word long, found long")
    counts = tables.stored(found.groupBy("word").agg(F.sum("found").alias("found")), "word-counts")
    sizes = counts.groupBy("found").agg(F.count("*").alias("words")).orderBy(F.desc("found")).toArrow()
    times, alike = sizes["found"].to_numpy(), sizes["words"].to_numpy()
    root = float(np.sqrt(times @ alike))
    enough = int(np.searchsorted(np.cumsum(alike), FREQUENT * root, side="right"))
    least = int(times[enough - 1]) if enough else int(times.max(initial=0)) + 1
    own = counts.where(F.col("found") >= least).toArrow()
    shared = np.zeros(max(1, round(SHARED * root)), np.int64)
    place = F.pmod("word", F.lit(len(shared)))
    rest = counts.where(F.col("found") < least).groupBy(place.alias("place")).agg(F.sum("found").alias("found")).toArrow()
    shared[rest["place"].to_numpy()] = rest["found"].to_numpy()
    return Vocabulary(Lexicon(own["word"].to_numpy(), own["found"].to_numpy(), shared), counts, least)


def gaps(column: pa.Array, lexicon: Lexicon) -> tuple[words.Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a column, their places and digits, and the vectors of each word's neighbours, by number."""
    found = words.find_words(column, "folded")
    places = lexicon.places(found.hashes)
    digits = lexicon.digits(places)
    # One vector more than words have stands for what lies beyond either end of a text.
    padded = np.full(len(places) + SIDE * (len(column) + 1), VECTORS, np.uint16)
    at = np.arange(len(places)) + SIDE * (found.owner() + 1)
    padded[at] = places % VECTORS
    return found, places, digits, np.stack([padded[at + k] for k in range(-SIDE, SIDE + 1) if k], axis=1)


def _summed(rows: np.ndarray, index: np.ndarray, size: int) -> np.ndarray:
    """Sum of the rows with each value of each column of ``index``, column by column."""
    marked = np.eye(size, dtype=np.float32).take(index, axis=0, mode="clip").reshape(len(rows), -1)
    return marked.T @ rows


def _summed_rows(rows: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of ``index``, and the sum of the rows with each."""
    order = np.argsort(index, kind="stable")
    ranked = index[order]
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    times = np.diff(np.append(first, len(index)))
    sums, several = rows[order[first]], times > 1  # most values occur once
    if several.any():
        starts = np.cumsum(times[several]) - times[several]
        sums[several] = np.add.reduceat(rows[order[np.repeat(several, times)]], starts, axis=0)
    return ranked[first], sums


class Network:
    """One hidden layer over the neighbours' vectors, and a softmax over each digit of the word.

    Vectors are weighed by where the neighbour stands. For a later digit, the
    digits before it weigh the hidden layer.
    """

    EARLIER = [(digit, before) for digit in range(DIGITS) for before in range(digit)]

    def __init__(self, flat: np.ndarray, lexicon: Lexicon):
        self.flat, self.lexicon = flat.astype(np.float32), lexicon
        shapes = self.shapes(lexicon.base)
        cuts = np.cumsum([int(np.prod(shape)) for shape in shapes])[:-1]
        self.vectors, self.sides, self.weights, self.outputs = (
            part.reshape(shape) for part, shape in zip(np.split(self.flat, cuts), shapes, strict=True)
        )

    @classmethod
    def shapes(cls, base: int) -> tuple[tuple[int, ...], ...]:
        return (VECTORS + 1, HIDDEN), (2 * SIDE, HIDDEN), (len(cls.EARLIER), base, HIDDEN), (DIGITS, HIDDEN, base)

    @classmethod
    def start(cls, lexicon: Lexicon) -> Network:
        """A network that foretells each word by its frequency alone."""
        draw, shapes = np.random.default_rng(0), cls.shapes(lexicon.base)
        ranges = (0, 0.1), (1, 0.5), (0, 0.3), (0, 0)
        return cls(np.concatenate([draw.normal(*own, shape).ravel() for own, shape in zip(ranges, shapes, strict=True)]), lexicon)

    def _hidden(self, around: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """The neighbours' vectors, side by side, and the hidden layer."""
        near = [self.vectors.take(side, axis=0, mode="clip") for side in around.T]
        hidden = near[0] * self.sides[0]
        for vectors, side in zip(near[1:], self.sides[1:], strict=True):
            hidden += vectors * side
        return near, np.tanh(hidden, out=hidden)

    def _scores(self, hidden: np.ndarray, digits: np.ndarray, digit: int) -> tuple[np.ndarray, np.ndarray]:
        """Weights of the hidden layer for one digit, and the scores of all its values."""
        weight, before = np.ones_like(hidden), np.zeros(len(digits), np.int64)
        for k, (later, earlier) in enumerate(self.EARLIER):
            if later == digit:
                weight += self.weights[k].take(digits[:, earlier], axis=0, mode="clip")
                before = before * self.lexicon.base + digits[:, earlier]
        scores = (hidden * weight) @ self.outputs[digit]
        scores += self.lexicon.usual[digit].take(before, axis=0, mode="clip")
        return weight, np.clip(scores, -80, 80, out=scores)  # so that no power leaves the range of its type

    def log_probabilities(self, around: np.ndarray, digits: np.ndarray) -> np.ndarray:
        """Log probability of each word's place between its neighbours."""
        found, one = np.zeros(len(digits), np.float32), np.ones(self.lexicon.base, np.float32)
        for start in range(0, len(digits), BATCH):
            part = slice(start, start + BATCH)
            _, hidden = self._hidden(around[part])
            for digit in range(DIGITS):
                _, scores = self._scores(hidden, digits[part], digit)
                chosen = scores[np.arange(len(scores)), digits[part, digit]]
                found[part] += chosen - np.log(np.exp(scores, out=scores) @ one)
        return found

    def gradient(self, around: np.ndarray, digits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Slope of the mean log loss for one batch.

        First the numbers of the vectors that it holds and their slopes, then the
        slope of all that follows the vectors in ``flat``.
        """
        (vectors, hidden), base = self._hidden(around), self.lexicon.base
        back, weights, outputs = np.zeros_like(hidden), [], []
        for digit in range(DIGITS):
            weight, error = self._scores(hidden, digits, digit)
            np.exp(error, out=error)
            error *= 1 / (len(error) * (error @ np.ones((base, 1), np.float32)))
            error[np.arange(len(error)), digits[:, digit]] -= 1 / len(error)
            outputs.append(((hidden * weight).T @ error).ravel())
            own = error @ self.outputs[digit].T
            back += own * weight
            own *= hidden
            weights += [_summed(own, digits[:, before], base).ravel() for later, before in self.EARLIER if later == digit]
        back *= 1 - hidden**2
        sides = [np.einsum("ij,ij->j", back, near) for near in vectors]
        near, slopes = _summed_rows(np.concatenate([back * side for side in self.sides]), around.T.ravel())
        return near, slopes, np.concatenate([*sides, *weights, *outputs])


class _Trainer:
    """Trains a network of one's own: vectors by the sizes of their slopes so far, all else by Adam steps."""

    def __init__(self, start: np.ndarray, lexicon: Lexicon):
        self.network, self.step = Network(start.copy(), lexicon), 0
        self.rest = self.network.flat[self.network.vectors.size :]
        self.moment, self.square = np.zeros_like(self.rest), np.zeros_like(self.rest)
        self.slopes = np.full(VECTORS + 1, 1e-6, np.float32)
        self.met = np.zeros(VECTORS + 1, np.float32)  # batches that held each vector

    def learn(self, around: np.ndarray, digits: np.ndarray, rate: float = 0.01, vector_rate: float = 0.1) -> None:
        self.step += 1
        near, slopes, slope = self.network.gradient(around, digits)
        self.moment += 0.1 * (slope - self.moment)
        self.square += 0.01 * (slope**2 - self.square)
        scale = np.sqrt(self.square / (1 - 0.99**self.step)) + 1e-6
        self.rest -= rate / (1 - 0.9**self.step) * self.moment / scale
        self.met[near] += 1
        self.slopes[near] += np.einsum("ij,ij->i", slopes, slopes) / HIDDEN
        self.network.vectors[near] -= vector_rate * slopes / np.sqrt(self.slopes[near])[:, None]


def _mean(group: pa.Table) -> pa.Table:
    """Mean of networks, weighted by the words that each has seen, and of vectors by how often each was met."""
    total, weights, all_met, all_seen = 0.0, 0.0, np.zeros(VECTORS + 1), 0
    for seen, met, blob in zip(*(group[name].to_pylist() for name in ("seen", "met", "network")), strict=True):
        met, network = np.frombuffer(met, np.float32), np.frombuffer(blob, np.float32)
        weight = np.full(len(network), seen, np.float64)
        weight[: len(met) * HIDDEN] = np.repeat(met + 1e-6, HIDDEN)  # a vector that none has met stays as it was
        total, weights = total + weight * network, weights + weight
        all_met, all_seen = all_met + met, all_seen + seen
    columns = [all_seen], [all_met.astype(np.float32).tobytes()], [(total / weights).astype(np.float32).tobytes()]
    return pa.table(dict(zip(("seen", "met", "network"), map(pa.array, columns), strict=True)))


def train(docs: DataFrame, vocab: Vocabulary, rounds: int = ROUNDS) -> Network:
    """Train on every word of ``docs`` once, a share of the documents in each round."""
    lexicon = vocab.lexicon
    network = Network.start(lexicon)
    for turn in range(rounds):
        start = network.flat

        def rows(batches: Iterator[pa.RecordBatch], start: np.ndarray = start) -> Iterator[pa.RecordBatch]:
            trainer, seen, mixed = _Trainer(start, lexicon), 0, np.random.default_rng(1)
            for batch in batches:
                for part in words.slices(batch):
                    _, _, digits, around = gaps(part.column("text"), lexicon)
                    order = mixed.permutation(len(digits))  # neighbouring documents may be alike
                    for at in range(0, len(order), TRAINED):
                        chosen = order[at : at + TRAINED]
                        trainer.learn(around[chosen], digits[chosen])
                    seen += len(digits)
            if seen:
                learned = [seen], [trainer.met.tobytes()], [trainer.network.flat.tobytes()]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, learned)), names=["seen", "met", "network"])

        mine = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == turn).select("text")
        means = mine.mapInArrow(rows, "seen long, met binary, network binary")
        for groups in MEANS:
            part = F.pmod(F.xxhash64("network"), F.lit(groups))
            means = means.withColumn("part", part).groupBy("part").applyInArrow(_mean, "seen long, met binary, network binary")
        means = means.toArrow()
        if means.num_rows:
            network = Network(np.frombuffer(_mean(means)["network"][0].as_py(), np.float32), lexicon)
    return network


def pseudo_likelihood(docs: DataFrame, vocab: Vocabulary | None = None, network: Network | None = None) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_likelihood`` and ``mean_log_likelihood`` of every whole text.

    ``docs`` needs ``doc_id`` (unique) and ``text``. Words ignore case and
    punctuation. Without a ``vocab`` and ``network``, both are learned from
    ``docs``. A word that the vocabulary lacks counts as found once. A text
    without words has a likelihood of 0 and no mean.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    vocab = vocab or vocabulary(docs)
    network = network or train(docs, vocab)
    weights, lexicon = network.flat, vocab.lexicon

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text, and one without ``n_words`` for each word in a shared place."""
        trained = Network(weights, lexicon)
        for batch in batches:
            for part in words.slices(batch):
                found, places, digits, around = gaps(part.column("text"), lexicon)
                each, owner = trained.log_probabilities(around, digits).astype(np.float64), found.owner()
                rare = np.flatnonzero(places >= len(lexicon.frequent))
                each[rare] -= np.log(lexicon.shared[places[rare] - len(lexicon.frequent)])
                ids = part.column("doc_id")
                # Any number serves as a text's own word; these spread the rows over all tasks of the join.
                spread = words.mix(ids.fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64)).view(np.int64)
                whole = [ids, pa.array(spread), pa.array(np.diff(found.bounds)), pa.array(np.bincount(owner, each, part.num_rows), pa.float64())]
                yield pa.RecordBatch.from_arrays(whole, names=names)
                nothing = pa.nulls(len(rare), pa.int64()), pa.nulls(len(rare), pa.float64())
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(owner[rare])), pa.array(found.hashes[rare].view(np.int64)), *nothing], names=names)

    names = ["doc_id", "word", "n_words", "log_likelihood"]
    scored = docs.mapInArrow(rows, "doc_id long, word long, n_words long, log_likelihood double")
    # Words found once add nothing to the sum, nor do those that the table lacks.
    several = vocab.counts.where((F.col("found") > 1) & (F.col("found") < vocab.least))
    within = F.when(F.col("n_words").isNull(), F.log(F.coalesce("found", F.lit(1))))
    scored = (
        scored.join(several, "word", "left")
        .groupBy("doc_id")
        .agg(F.sum("n_words").alias("n_words"), F.sum(F.coalesce("log_likelihood", within)).alias("log_likelihood"))
    )
    return scored.withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo-log-likelihood of every document of ``documents`` under a network trained on them all."""
    return pseudo_likelihood(tables.read(spark, tables_dir, "documents"))
