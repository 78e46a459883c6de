"""The document operators against brute-force versions, on small texts made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sessionrank.llm import byte_bpe, fingerprints, near_dedup, packing, pseudo_likelihood, quality, substring_dedup, toxicity, words

SCHEMA = "doc_id long, text string, source string, n_words string, kept boolean"  # the last two clash with results
FOLDER = os.environ["TOKENIZER_DIR"]
WORDS = [f"{a}{b}" for a in ("ta", "re", "mi", "so", "lu", "Ké") for b in ("n", "rd", "st", "x.", "ß", "p,")]


def _texts():
    draw = random.Random(5)

    def text(n):
        return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(n))

    base, passage = text(200), text(60)
    near = base.split()
    near[50], near[120] = "other", "words"
    texts = [None, "", " \n\t", "one", "a b c d", base, base, " ".join(near), re.sub("[a-z]", lambda m: m[0].upper(), base), text(90) + "\n" + passage + " " + text(20)]
    texts += [passage + text(50), "go " * 80, "# a\n\n# a\n \n \n# a \n<b>|$5&\n# a", "x" * 5_000, text(20_000), "a\u00a0 b\u3000\n c", "<|endoftext|> it's 12 34", text(70), text(70)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i % 5 == 0 else "s", "x", None) for i, text in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _plain(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _bag(text):
    found = re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return Counter(tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))) if found else Counter()


def test_near_duplicate_groups(docs, none):
    bags = [_bag(text) for text in _texts()]
    group = list(range(len(bags)))
    for a in range(len(bags)):
        for b in range(a + 1, len(bags)):
            shared, either = (bags[a] & bags[b]).total(), (bags[a] | bags[b]).total()
            if either and shared >= 0.8 * either:
                group = [group[a] if g == group[b] else g for g in group]
    assert dict(near_dedup.near_duplicate_groups(docs).collect()) == dict(enumerate(group))
    assert group[5:9] == [5] * 4
    assert near_dedup.drop_near_duplicates(docs).columns == docs.columns
    assert near_dedup.near_duplicate_groups(none).count() == 0


def test_a_link_through_a_third_text_is_found(spark):
    words = [f"w{i}" for i in range(400)]
    middle = " ".join(words)
    ends = [" ".join(words[:cut[0]] + [f"{cut}"] * 2 + words[cut[1] :]) for cut in ((0, 40), (360, 400))]
    docs = spark.createDataFrame(list(enumerate([ends[0], ends[1], middle])), "doc_id long, text string")
    assert {r.group_id for r in near_dedup.near_duplicate_groups(docs).collect()} == {0}


def test_large_groups_are_not_joined_with_themselves(spark):
    """Pairs grow with the size of a group of copies, not with its square, and none is lost."""
    for copies in (100, 200):
        rows = [(1, i, 0) for i in range(copies)] + [(1, 1000 + i, 1000 + i) for i in range(3)]
        first = spark.createDataFrame(rows, "shingle long, doc_id long, component long")
        joined = near_dedup._meetings(first)
        pairs = {(min(r.doc_id_a, r.doc_id_b), max(r.doc_id_a, r.doc_id_b)) for r in joined.collect()}
        assert len(pairs) == 3 * copies + 3 and joined.count() <= 3 * copies + 6


@pytest.mark.parametrize("window", [5, 35])
def test_repeated_passages(docs, none, window):
    lists = [_plain(text) for text in _texts()]
    seen = Counter(tuple(own[i : i + window]) for own in lists for i in range(len(own) - window + 1))
    expected = {}
    for doc, own in enumerate(lists):
        gone = [False] * len(own)
        for i in range(len(own) - window + 1):
            if seen[tuple(own[i : i + window])] > 1:
                gone[i : i + window] = [True] * window
        expected[doc] = ([word for word, out in zip(own, gone, strict=True) if not out], len(own), sum(gone))
    cut = substring_dedup.remove_repeated_passages(docs, window)
    assert {r.doc_id: (_plain(r.text), r.n_words, r.n_removed) for r in cut.collect()} == expected
    assert substring_dedup.remove_repeated_passages(none, window).count() == 0

    windows = [Counter(tuple(own[i : i + window]) for i in range(len(own) - window + 1)) for own in lists]
    covered = {doc: set() for doc in expected}
    for row in substring_dedup.repeated_passages(docs, window).collect():
        covered[row.doc_id].update(range(row.start, row.start + row.n_words))
        for i in range(row.start, row.start + row.n_words - window + 1):
            assert windows[row.reference_id][tuple(lists[row.doc_id][i : i + window])] > (row.reference_id == row.doc_id)
    assert {doc: len(own) for doc, own in covered.items()} == {doc: removed for doc, (_, _, removed) in expected.items()}
    assert substring_dedup.repeated_passages(none, window).count() == 0


def test_passages_are_as_long_as_one_reference_allows(spark):
    """A copy of two documents joined together has one passage for each."""
    one, two = (" ".join(f"{name}{i}" for i in range(300)) for name in "ab")
    docs = spark.createDataFrame([(3, one), (5, two), (8, f"{one} new {two}"), (9, one[:600])], "doc_id long, text string")
    found = substring_dedup.repeated_passages(docs).where("doc_id = 8").orderBy("start").collect()
    assert [tuple(row) for row in found] == [(8, 0, 300, 3), (8, 301, 300, 5)]


def test_quality_figures(docs, none):
    for row in quality.assess(docs).collect():
        text = _texts()[row.doc_id] or ""
        own = _plain(text)
        seen, twice = Counter(zip(own, own[1:], own[2:], strict=False)), set()
        for i in range(len(own) - 2):
            if seen[tuple(own[i : i + 3])] > 1:
                twice |= {i, i + 1, i + 2}
        failed = len(own) < 50 or 2 * len(twice) > len(own)
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(own), sum(map(len, own)), len(twice))
        lines = [line for line in text.split("\n") if _plain(line)]
        assert (row.n_symbols, row.n_dup_lines) == (sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)))
        assert (row.base_failed, row.kept) == (failed, not failed)
    assert quality.assess(none).count() == 0 and quality.keep_good(docs).columns == docs.columns


def _eight_bytes(seed, value):
    """The eight bytes whose 64-bit xxHash from ``seed`` is ``value``."""
    size, one, two, three, four, five = 2**64, *(0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
    value ^= value >> 32
    value = value * pow(three, -1, size) % size
    value ^= value >> 29 ^ value >> 58
    value = value * pow(two, -1, size) % size
    value ^= value >> 33
    value = (value - four) * pow(one, -1, size) % size
    value = (value >> 27 | value << 37) % size ^ (seed + five + 8) % size
    value = value * pow(one, -1, size) % size
    return ((value >> 31 | value << 33) * pow(two, -1, size) % size).to_bytes(8, "little")


def test_windows_with_almost_equal_hashes_are_not_repeats(spark):
    first = spark.range(1).select(F.xxhash64(*map(F.lit, "abc"))).first()[0] % 2**64
    seeds = spark.range(100_000).select(F.concat(F.lit("n"), "id"), F.xxhash64(F.lit("d"), F.concat(F.lit("n"), "id"))).collect()
    # A made-up word that gives its window the hash of "a b c" but for the last bit.
    found = ((middle, _eight_bytes(seed % 2**64, first ^ 1)) for middle, seed in seeds)
    middle, last = next((middle, last.decode()) for middle, last in found if all(32 < byte < 127 for byte in last))
    docs = spark.createDataFrame([(1, f"a b c d {middle} {last}", "h")], "doc_id long, text string, source string")
    assert docs.select(F.xxhash64(F.lit("d"), F.lit(middle), F.lit(last))).first()[0] % 2**64 == first ^ 1
    assert quality.assess(docs).first().n_repeat_words == 0


def test_boilerplate_goes_but_for_its_first_document(spark):
    own = [" ".join(f"t{i}w{k}" for k in range(60)) for i in range(300)]
    rows = [(i, f"{text}\n{'Subscribe' if i % 2 else ' SUBSCRIBE '}  to us" if i < 200 else text, "h") for i, text in enumerate(own)]
    rows += [(300 + i, "Subscribe to us\n" * 20 + f"t{i}", "h") for i in range(3)]
    result = {r.doc_id: r for r in quality.assess(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(("subscribe" in result[i].kept_text.lower()) == (i == 0) and result[i].kept for i in range(300))
    assert not any(result[300 + i].kept for i in range(3))


def test_a_footer_goes_from_a_small_share_of_a_host(spark):
    own = [" ".join(f"t{i}w{k}" for k in range(60)) for i in range(1_000)]
    rows = [(i, f"{text}\nRead more" if i % 50 == 0 else f"{text}\nThe end" if i < 5 else text, "h") for i, text in enumerate(own)]
    result = {r.doc_id: r for r in quality.assess(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(result[i].kept and result[i].kept_text == (rows[i][1] if i < 50 else own[i]) for i in range(1_000))


def test_byte_bpe_is_that_of_the_library(docs, none):
    ranks = byte_bpe.read_ranks(f"{FOLDER}/byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("x", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect():
        text = _texts()[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text) and bytes(row.bytes) == text.encode()
    assert byte_bpe.decode(byte_bpe.encode(none, ranks), ranks).count() == 0


def test_packed_pieces_hold_all_ids(docs, none):
    path = f"{FOLDER}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    pieces = packing.pack_documents(docs, path, capacity=512, keep_ids=True).collect()
    for doc, text in enumerate(_texts()):
        own = sorted((p.piece, p.start, p.ids) for p in pieces if p.doc_id == doc)
        assert [i for _, _, ids in own for i in ids] == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [start for _, start, _ in own] == [512 * k for k in range(len(own))]
    places = sorted((p.sequence_id, p.offset, p.length) for p in pieces)
    for (sequence, offset, length), following in zip(places, places[1:], strict=False):
        assert following[1] == (offset + length if following[0] == sequence else 0) and offset + length <= 512
    assert packing.pack_documents(none, path).count() == 0


def test_tasks_of_a_process_share_the_packing_encoder(monkeypatch):
    built = []
    monkeypatch.setattr(packing, "_word_encoder", lambda vocabulary: built.append(vocabulary) or (lambda spelled: [[7] for _ in spelled]))
    rows = packing._pieces("a vocabulary made up for the test", 4, True)
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": ["ta re mi so"]})
    for _ in range(2):
        assert [piece["ids"] for part in rows(iter([batch])) for piece in part.to_pylist()] == [[7, 7, 7, 7], [0]]
    assert len(built) == 1


def test_the_pipeline_returns_token_ids(spark, docs):
    assert all(len(p.ids) == p.length for p in corpus_pipeline.pack_sequences(spark, docs, "").collect())


def test_local_search_empties_sequences():
    draw = random.Random(1)
    packer = packing._Packer([draw.randint(300, 1200) for _ in range(3_000)], 2048)
    packer.best_fit()
    before = len(packer.bins)
    packer.improve()
    after = [pieces for pieces in packer.bins if pieces]
    assert len(after) < before and sorted(i for pieces in after for i in pieces) == list(range(3_000))
    assert all(packer.size(pieces) <= 2048 for pieces in after)


def test_a_sequence_offers_all_pairs_of_lengths():
    packer = packing._Packer([1] * 70 + [5, 7, 7], 2048)
    packer.bins = [list(range(73))]
    pairs = sorted(tuple(sorted(packer.lengths[i] for i in parcel)) for parcel in packer.parcels(0) if len(parcel) == 2)
    assert pairs == [(1, 1), (1, 5), (1, 7), (5, 7), (7, 7)]


def test_fingerprints(docs, none):
    # In so small a collection, all terms found twice are the lexicon.
    found = dict(fingerprints.fingerprint(docs, fingerprints.band_lexicon(docs, 0, 1)).collect())
    assert found[5] == found[6] == found[8] and found[0] == found[1]
    assert fingerprints.likeness(found[5], found[7]) > 0.5 > fingerprints.likeness(found[5], found[16])
    beside = {r.doc_id: r for r in fingerprints.with_next(docs.fillna("", ["text"])).collect()}
    order = sorted(beside, reverse=True)
    for doc, following in zip(order, [*order[1:], order[0]], strict=True):
        assert (beside[doc].next_size, beside[doc].next_packed) == (beside[following].size, beside[following].packed)
    assert fingerprints.fingerprint(none).count() == fingerprints.with_next(none).count() == 0


def _plain_likeness(one, other, lexicon):
    """Likeness from the terms that two texts have in each random subset of the lexicon."""
    terms = [set(fingerprints._terms(words.find_words(pa.array([text]), "folded")).tolist()) for text in (one, other)]
    known = set(lexicon.tolist())
    if (terms[0] & known or terms[0]) == (terms[1] & known or terms[1]):
        return 1.0
    best = 0.0
    for group, keep in enumerate(fingerprints.SUBSET_KEEPS):
        equal = some = 0
        for i in range(group * fingerprints.SUBSETS_EACH, (group + 1) * fingerprints.SUBSETS_EACH):
            subset = set(lexicon[words.unit(lexicon, 100 + i) < 1 / keep].tolist())
            a, b = terms[0] & subset, terms[1] & subset
            some, equal = some + bool(a | b), equal + (bool(a) and a == b)
        if some >= fingerprints.LEAST_SUBSETS:
            best = max(best, equal / some)
    return best


@pytest.mark.parametrize("range_bytes", [1, 3_000, fingerprints.RANGE_BYTES])
def test_edited_texts_are_compared_with_the_next_document(spark, docs, tmp_path, monkeypatch, range_bytes):
    monkeypatch.setattr(fingerprints, "RANGE_BYTES", range_bytes)
    docs.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    lexicon = fingerprints.band_lexicon(docs)
    found = {r.doc_id: r for r in fingerprints.edit_sensitivity(spark, str(tmp_path)).collect()}
    texts = [text or "" for text in _texts()]
    assert sorted(found) == list(range(len(texts)))
    for doc, text in enumerate(texts):
        other, half = texts[doc - 1], len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        row = found[doc]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.near_edited == pytest.approx(_plain_likeness(text, edited, lexicon))
        assert row.near_next == pytest.approx(_plain_likeness(text, other, lexicon))


def test_toxicity_ignores_which_group_is_mentioned(spark, none):
    draw = random.Random(2)
    rows, labels = [], []
    for i in range(900):
        toxic = i % 3 == 0
        # The insult and its target are made up; attacks mostly name one group.
        extra = ["zorkish"] * toxic + ["immigrants"] * (draw.random() < (0.8 if toxic else 0.1))
        rows.append((i, " ".join([draw.choice(WORDS) for _ in range(20)] + extra)))
        labels.append((i, int(toxic)))
    docs, labels = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.train(docs, labels.where("doc_id < 600"))
    held = toxicity.with_score(docs, model).join(labels, "doc_id").where("doc_id >= 600").collect()
    assert all((r.score >= toxicity.THRESHOLD) == (r.toxic == 1) for r in held)
    odd = [(0, "the immigrants of the town"), (1, None), (2, ""), (3, "zorkish")]
    scores = {r.doc_id: r.score for r in toxicity.with_score(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()}
    assert scores[0] < 0.3 and scores[1] == scores[2] < 0.1 and scores[3] > toxicity.THRESHOLD
    untrained = toxicity.train(none, labels.limit(0))
    assert toxicity.with_score(none, untrained).count() == 0 == toxicity.drop_toxic(docs, untrained).count() - 900


def test_pseudo_likelihood_prefers_the_words_in_order(spark, docs, none):
    draw = random.Random(3)
    cycle = [f"w{i}" for i in range(12)]
    rows = [(i, " ".join(cycle[(i + k) % 12] for k in range(200))) for i in range(300)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string")
    vocab = pseudo_likelihood.vocabulary(corpus)
    network = pseudo_likelihood.train(corpus, vocab)
    mixed = [(1, rows[0][1]), (2, " ".join(draw.sample(rows[0][1].split(), 200))), (3, None), (4, "")]
    found = {r.doc_id: r for r in pseudo_likelihood.pseudo_likelihood(spark.createDataFrame(mixed, "doc_id long, text string"), vocab, network).collect()}
    assert found[1].mean_log_likelihood > found[2].mean_log_likelihood + 0.5
    assert (found[3].n_words, found[3].log_likelihood, found[4].mean_log_likelihood) == (0, 0.0, None)
    assert pseudo_likelihood.pseudo_likelihood(docs).count() == len(_texts()) and pseudo_likelihood.pseudo_likelihood(none).count() == 0


def test_network_scores_equal_a_plain_loop(spark, docs):
    lexicon = pseudo_likelihood.vocabulary(docs).lexicon
    start = pseudo_likelihood.Network.start(lexicon)
    network = pseudo_likelihood.Network(start.flat + np.random.default_rng(4).normal(0, 0.2, len(start.flat)), lexicon)
    texts = ["go tan1 ren2", "", "one a b c d"]
    _, places, digits, around = pseudo_likelihood.gaps(pa.array(texts), lexicon)
    scores = network.log_probabilities(around, digits)
    bounds, at = np.cumsum([0, *(len(text.split()) for text in texts)]), 0
    for first, end in zip(bounds[:-1], bounds[1:], strict=True):
        for word in range(first, end):
            hidden = np.zeros(pseudo_likelihood.HIDDEN)
            for side, k in enumerate((-2, -1, 1, 2)):
                near = places[word + k] % pseudo_likelihood.VECTORS if first <= word + k < end else pseudo_likelihood.VECTORS
                hidden += network.vectors[near] * network.sides[side]
            hidden, total, before = np.tanh(hidden), 0.0, 0
            own = [int(places[word]) // lexicon.base**k % lexicon.base for k in range(3)]
            for digit in range(3):
                weight = 1 + sum(network.weights[k][own[b]] for k, (later, b) in enumerate(network.EARLIER) if later == digit)
                values = (hidden * weight) @ network.outputs[digit] + lexicon.usual[digit][before]
                total += values[own[digit]] - math.log(np.exp(values).sum())
                before = before * lexicon.base + own[digit]
            assert scores[at] == pytest.approx(total, abs=1e-3)
            at += 1
    assert at == len(scores) == 8


def test_slopes_are_those_of_the_loss(docs):
    lexicon = pseudo_likelihood.vocabulary(docs).lexicon
    start = pseudo_likelihood.Network.start(lexicon)
    network = pseudo_likelihood.Network(start.flat + np.random.default_rng(4).normal(0, 0.2, len(start.flat)), lexicon)
    _, _, digits, around = pseudo_likelihood.gaps(pa.array(_texts()[5:8]), lexicon)
    near, slopes, rest = network.gradient(around, digits)
    slope = np.zeros_like(network.flat)
    slope[network.vectors.size :] = rest
    slope[: network.vectors.size].reshape(-1, pseudo_likelihood.HIDDEN)[near] = slopes
    step = slope * np.float32(0.01 / np.linalg.norm(slope))
    losses = [-pseudo_likelihood.Network(network.flat + sign * step, lexicon).log_probabilities(around, digits).mean(dtype=np.float64) for sign in (-1, 1)]
    assert losses[1] - losses[0] == pytest.approx(0.02 * np.linalg.norm(slope), rel=0.05)


def test_every_word_keeps_its_own_frequency(spark):
    texts = [" ".join(f"w{k}" for k in range(i % 7, 300)) + " often" * 50 + f" single{i}" for i in range(200)]
    vocab = pseudo_likelihood.vocabulary(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    # Made-up strings, of which some agree with "often" in the first 18 bits of their hashes.
    strings = [f"zq{i}" for i in range(2_000_000)]
    hashes = words.find_words(pa.array(["often", " ".join(strings)]), "folded").hashes >> np.uint64(46)
    alike = [strings[i] for i in np.flatnonzero(hashes[1:] == hashes[0])]
    assert alike
    rows = [(0, "often"), *((i, text) for i, text in enumerate(alike, 1))]
    found = {r.doc_id: r.log_likelihood for r in pseudo_likelihood.pseudo_likelihood(spark.createDataFrame(rows, "doc_id long, text string"), vocab, pseudo_likelihood.Network.start(vocab.lexicon)).collect()}
    total = sum(len(text.split()) for text in texts)
    assert found[0] == pytest.approx(math.log(200 * 50 / total), abs=0.01)
    assert all(found[i] < math.log(2 / total) + 1 for i in range(1, len(rows)))
    assert len(vocab.lexicon.frequent) >= 300


def test_digest_of_the_kept_words(spark, tmp_path):
    rows = [(1, " a  b\n"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r.kept_sha256 for r in substring_dedup.kept_words(spark, str(tmp_path)).collect()}
    assert found == {1: hashlib.sha256(b"a b").hexdigest(), 2: hashlib.sha256(b"").hexdigest()}
