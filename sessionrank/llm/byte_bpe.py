"""Byte-level BPE over a collection, with every distinct word encoded once.

Texts are dealt into blocks of a bounded size. Each block sends its distinct
words, once each, to the task that owns their hash range; there every word is
encoded, whatever number of blocks asked for it. The ids come back to the block
in the order of the words' hashes, and each document is put together again by
the positions of its words. Decoding looks ids up in the table of token bytes.

Words are runs without ASCII white space, together with one space before them.
The split pattern never joins text across their bounds.
"""

from __future__ import annotations

import os
import re
from array import array
from base64 import b64decode
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionrank.llm import tables, tokens, travelling, words
from sessionrank.llm.travelling import compressed, decompressed

# The pattern of the public byte-level vocabularies: contractions, then letters,
# digits or signs with one leading space, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

BLOCK_BYTES = 8 << 20
# Tasks that hold blocks, at most; each works on one of its blocks at a time.
BLOCK_TASKS = 20_000
# Tasks that encode words, at most; a block sends one row to each.
ENCODING_TASKS = 2_000

# White space outside ASCII. Where it touches ASCII white space, the pattern
# takes both together, so such a text counts as one word.
_OTHER_SPACE = "".join(map(chr, (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
_MIXED_SPACE = re.compile(f"[ \t-\r][{_OTHER_SPACE}]|[{_OTHER_SPACE}][ \t-\r]")

# First bytes of these characters in UTF-8.
_SPACE_LEADS = np.isin(np.arange(256), [char.encode()[0] for char in _OTHER_SPACE])


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a ``.tiktoken`` file."""
    return {b64decode(token): int(rank) for token, rank in map(str.split, Path(path).read_text().splitlines())}


class _Segments:
    """The texts of a column as an unbroken row of words and white space."""

    def __init__(self, column: pa.Array):
        found = words.find_words(column)
        data, offsets = words.text_bytes(column)
        self.data = data
        # Before each word, white space but for its last character; then that
        # character, unless it is a space, which begins the word.
        before = np.zeros(len(found.starts), np.int64)
        before[1:] = found.ends[:-1]
        first = np.flatnonzero(np.diff(found.bounds))
        before[found.bounds[first]] = offsets[first]
        last = found.starts - 1
        gap = found.starts > before
        spaced = gap & (data[last] == 0x20)
        cuts = [before, last[gap], found.starts[~spaced], offsets[:-1]]
        tail = offsets[1:].copy()  # white space after the last word is one piece
        tail[first] = found.ends[found.bounds[first + 1] - 1]
        cuts = np.unique(np.concatenate([*cuts, tail, offsets[-1:]]))
        doubtful = np.unique(np.searchsorted(offsets, np.flatnonzero(_SPACE_LEADS[data]), side="right") - 1)
        for i in doubtful.tolist():
            if _MIXED_SPACE.search(column[i].as_py()):
                cuts = cuts[(cuts <= offsets[i]) | (cuts >= offsets[i + 1])]
        self.starts, self.ends = cuts[:-1], cuts[1:]
        self.bounds = np.searchsorted(self.starts, offsets)
        self.hashes = words.byte_spans(data, self.starts, self.ends)


def _parts(block: pa.Table) -> Iterator[_Segments]:
    """The segments of a block's texts in order of ``doc_id``, a slice at a time."""
    for batch in block.sort_by("doc_id").to_batches(max_chunksize=256):
        texts = pa.RecordBatch.from_arrays([travelling.texts(batch)], names=["text"])
        for part in words.slices(texts):
            yield _Segments(part.column("text"))


def _distinct_words(parts: int) -> Callable[[pa.Table], pa.Table]:
    """A block's distinct words, in hash order, cut into ``parts`` ranges of the hash."""

    def rows(block: pa.Table) -> pa.Table:
        hashes, spelled, sizes = [], [], []
        for segments in _parts(block):
            distinct, first = np.unique(segments.hashes, return_index=True)
            hashes.append(distinct)
            sizes.append((segments.ends - segments.starts)[first])
            spelled.append(tokens.gather(segments.data, segments.ends - segments.starts, first))
        distinct, first = np.unique(np.concatenate(hashes), return_index=True)
        flat, lengths = np.concatenate(spelled), np.concatenate(sizes)
        size = lengths[first].astype(np.uint32)
        cuts = np.searchsorted(_part(distinct, parts), np.arange(parts + 1))
        columns: dict[str, list] = {"part": [], "words": [], "sizes": [], "size": []}
        for part, (low, high) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            if high > low:
                columns["part"].append(part)
                columns["words"].append(compressed(tokens.gather(flat, lengths, first[low:high])))
                columns["sizes"].append(compressed(size[low:high]))
                columns["size"].append(int(high - low))
        number = block["block"][0].as_py()
        return pa.table(
            {
                "block": pa.array([number] * len(columns["part"]), pa.int64()),
                "part": pa.array(columns["part"], pa.int32()),
                "words": pa.array(columns["words"], pa.binary()),
                "sizes": pa.array(columns["sizes"], pa.binary()),
                "size": pa.array(columns["size"], pa.int64()),
            }
        )

    return rows


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The range that each hash falls into; ranges keep the order of the hashes."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def _encode_words(ranks: dict[bytes, int], pattern: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        known: dict[bytes, bytes] = {}
        for batch in batches:
            ids, counts = [], []
            for blob, sizes, size in zip(*(batch.column(c).to_pylist() for c in ("words", "sizes", "size")), strict=True):
                ends = np.cumsum(np.frombuffer(decompressed(sizes, 4 * size), np.uint32), dtype=np.int64).tolist()
                spelled, start, found = decompressed(blob, ends[-1]), 0, []
                if len(known) > tokens.REMEMBERED_WORDS:
                    known.clear()
                for end in ends:
                    word = spelled[start:end]
                    if word not in known:
                        known[word] = array("I", encoding.encode_ordinary(word.decode())).tobytes()
                    found.append(known[word])
                    start = end
                ids.append(compressed(b"".join(found)))
                counts.append(compressed(np.fromiter(map(len, found), np.uint32, len(found)) // 4))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("block"),
                    batch.column("part"),
                    batch.column("size"),
                    pa.array(counts, pa.binary()),
                    pa.array(ids, pa.binary()),
                ],
                names=["block", "part", "size", "counts", "ids"],
            )

    return rows


def _reassemble(block: pa.Table, encoded: pa.Table) -> pa.Table:
    """Each document's ids, from its words' places among the block's distinct words."""
    encoded = encoded.sort_by("part")
    counts, ids = [np.zeros(0, np.uint32)], [np.zeros(0, np.uint32)]
    for size, own, blob in zip(*(encoded[c].to_pylist() for c in ("size", "counts", "ids")), strict=True):
        counts.append(np.frombuffer(decompressed(own, 4 * size), np.uint32))
        ids.append(np.frombuffer(decompressed(blob, 4 * int(counts[-1].sum())), np.uint32))
    lengths, flat = np.concatenate(counts).astype(np.int64), np.concatenate(ids)
    found = [(part.hashes, part.bounds) for part in _parts(block)]
    distinct = np.unique(np.concatenate([np.unique(hashes) for hashes, _ in found]))
    lists = []
    for hashes, cuts in found:
        place = np.searchsorted(distinct, hashes)
        bounds = np.concatenate([[0], np.cumsum(lengths[place])])[cuts]
        part = tokens.gather(flat, lengths, place).astype(np.int32)
        lists.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(part)))
    return pa.table({"doc_id": block["doc_id"].combine_chunks().sort(), "ids": pa.chunked_array(lists)})


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id`` and token ``ids`` of every whole text, without special tokens.

    ``docs`` needs ``doc_id`` and ``text``; a null or empty text has no ids.
    ``pattern`` may differ from the default only in how it splits words and in
    the white space that it joins.
    """
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    parts = min(blocks, ENCODING_TASKS)
    packed = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks))).mapInArrow(
        travelling.pack, "doc_id long, block long, packed binary, size long"
    )
    packed = packed.repartition(min(blocks, BLOCK_TASKS), "block")
    asked = packed.groupBy("block").applyInArrow(
        _distinct_words(parts), "block long, part int, words binary, sizes binary, size long"
    )
    encoded = asked.repartition(parts, "part").mapInArrow(
        _encode_words(ranks, pattern), "block long, part int, size long, counts binary, ids binary"
    )
    return packed.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(_reassemble, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with the bytes that its ``ids`` stand for, as ``bytes``; no ids give no bytes.

    A null list counts as empty. An id outside the table is an error. The table
    of token bytes is one row, as large as the vocabulary, joined to all rows.
    """
    table = [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token.hex()
    row = encoded.sparkSession.createDataFrame([(0, table)], "of_ids int, token_bytes array<string>")
    joined = encoded.withColumn("of_ids", F.lit(0)).join(F.broadcast(row), "of_ids")
    spelled = F.transform("ids", lambda token: F.element_at("token_bytes", token + 1))
    whole = F.unhex(F.coalesce(F.array_join(spelled, ""), F.lit("")))
    return joined.withColumn("bytes", whole).select(*(f"`{name}`" for name in encoded.columns if name != "bytes"), "bytes")


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them.

    ``ids_sha256`` is the SHA-256 of the decimal ids joined by commas.
    ``tokenizer_dir`` defaults to TOKENIZER_DIR.
    """
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    ranks = read_ranks(str(folder / "byte_bpe_multi_50k.tiktoken"))
    decoded = decode(encode(tables.read(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
