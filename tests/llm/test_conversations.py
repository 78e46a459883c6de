"""The trie of conversations against one built turn by turn; the chat turns are made up for the tests."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from table_helpers import tables_dir

from sessionrank.llm import ordering, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def _expected(rows):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items() if c is not None}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(own):
        h = zlib.crc32(str(c).encode()) % 9
        turns = tuple(own.get(c - c % 5, [])[:h] + own[c][h:])
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
        ends[turns].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[x] for x in below) or 1
        saved[node] = sum(saved[x] for x in below) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
    digest = lambda node: hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
    return sorted(
        (members[n][0], len(n), members[n[:-1]][0] if n else -1, len(members[n]), len(children[n]), leaves[n], saved[n], digest(n)) for n in members
    )


def _found(df):
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_trie_of_tables(spark, name):
    folder = tables_dir(name)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    assert _found(prefix_trie.shared_beginnings(spark, folder)) == _expected(rows)


def test_trie_of_common_beginnings(spark, tmp_path):
    """Few texts, so that conversations share beginnings, continue each other and repeat."""
    draw = random.Random(5)
    rows = [(c, t, draw.choice(["user", None]), draw.choice(["a", "é", "", None])) for c in range(400) for t in range(draw.choice([1, 2, 2, 3, 9, 12]))]
    rows += [(1000 + c, t, "user", "same" * t) for c in range(0, 300) for t in range(4)]
    rows += [(5000, None, "user", "first"), (5000, -3, None, "second"), (None, 1, "user", "nowhere")]
    spark.createDataFrame(rows, SCHEMA).withColumn("node", F.lit(1)).repartition(5).write.parquet(str(tmp_path / "conversations.parquet"))
    assert _found(prefix_trie.shared_beginnings(spark, str(tmp_path))) == _expected(rows)


def test_trie_without_conversations(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "conversations.parquet"))
    assert prefix_trie.shared_beginnings(spark, str(tmp_path)).count() == 0


def test_places_and_sums_of_a_long_group(spark):
    """A group spread over many tasks, and sums over many blocks."""
    rows = spark.range(5000).select((F.col("id") % 10 == 0).cast("int").alias("g"), (5000 - F.col("id")).alias("v"))
    placed = ordering.numbered(rows.repartition(7), "g", [F.col("v")], "places")
    found = ordering.running_sums(placed.withColumn("s", F.col("v")), "g", "place", ["s"], block_rows=100).collect()
    for group in (0, 1):
        total = 0
        for place, row in enumerate(sorted((r for r in found if r.g == group), key=lambda r: r.v), 1):
            total += row.v
            assert (row.place, row.s) == (place, total)
