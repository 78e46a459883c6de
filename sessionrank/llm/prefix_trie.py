"""The trie of what conversations have in common from their start.

A model that reads many conversations can compute each shared beginning once. A node
of the trie is a distinct sequence of first turns; the conversations that start with
it are its members.

Texts never leave the first step: a turn becomes a hash and a size, and a beginning
the running sum of its turns' hashes, each mixed with its place. Two different
beginnings share a node with a chance of about 2**-128. Conversations that are equal
as a whole become one weighted sequence with the list of where they end, so a large
group of copies costs as much as one conversation. Sequences that no other one
continues are the trie's leaves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionrank.llm import ordering, tables

# Conversations of a family start with the first turns of its first member.
FAMILY = 5
# A conversation takes fewer turns than this from there.
MOST_SHARED = 9

# Characters that decide the order of turns with equal numbers.
TIE_CHARACTERS = 100

NO_ENDS = hashlib.sha256().hexdigest()


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``place``, ``content`` (a hash of role and text) and ``size`` of every turn.

    Turns are ordered by ``turn``, null first; equal ones by role, the start of the text
    and then its hash, so that whole texts need not be sorted. A null role or text is empty, ``size`` is the text's length in UTF-8 bytes, and rows without a
    conversation are left out. Repeated rows are turns of their own.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").alias("turn"),
        role.alias("role"),
        F.left(text, F.lit(TIE_CHARACTERS)).alias("start"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))).alias("content"),
        F.octet_length(text).cast("long").alias("size"),
    )
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("start"), F.col("content")]
    return ordering.numbered(turns, "conv_id", order, "turns").drop("turn", "role", "start")


def rebuilt(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conversations whose first turns come from the first member of their family.

    Conversation c takes the first ``crc32(c) % 9`` turns of conversation ``c - c % 5``
    (all if there are fewer, none if it is absent) in place of its own. Returns the
    turns (``conv_id``, ``place``, ``content``, ``size``, ``length``) and the
    conversations with their new ``length``, which may be 0.
    """
    lengths = turns.groupBy("conv_id").agg(F.max("place").alias("own"))
    convs = lengths.withColumns(
        {
            "first": F.col("conv_id") - F.col("conv_id") % FAMILY,
            "shared": F.crc32(F.col("conv_id").cast("string").cast("binary")) % MOST_SHARED,
        }
    )
    firsts = lengths.where(F.col("conv_id") % FAMILY == 0).select(F.col("conv_id").alias("first"), F.col("own").alias("given"))
    convs = convs.join(firsts, "first", "left").withColumn("taken", F.least("shared", F.coalesce("given", F.lit(0))))
    convs = convs.withColumn("length", F.col("taken") + F.greatest(F.col("own") - F.col("shared"), F.lit(0)))
    convs = tables.stored(convs.select("conv_id", "first", "shared", "taken", "length"), "rebuilt_lengths")
    givers = turns.where((F.col("conv_id") % FAMILY == 0) & (F.col("place") < MOST_SHARED)).withColumnRenamed("conv_id", "first")
    columns = ["conv_id", "place", "content", "size", "length"]
    heads = givers.join(convs, "first").where(F.col("place") <= F.col("shared")).select(*columns)
    tails = turns.join(convs, "conv_id").where(F.col("place") > F.col("shared"))
    tails = tails.withColumn("place", F.col("place") - F.col("shared") + F.col("taken")).select(*columns)
    return heads.unionByName(tails), convs.select("conv_id", "length")


def beginnings(turns: DataFrame, convs: DataFrame) -> DataFrame:
    """Every beginning of every conversation, from the empty one at depth 0 to the whole.

    ``node`` names the sequence of turns and ``parent`` the one a turn shorter;
    ``before`` and ``upto`` are their texts' sizes.
    """
    mixed = {"a": F.xxhash64("content", "place"), "b": F.xxhash64("place", "content")}
    rows = tables.stored(turns.withColumns({k: v.cast("decimal(20,0)") for k, v in mixed.items()}).drop("content"), "rebuilt_turns")
    rows = rows.withColumns({"last_a": F.col("a"), "last_b": F.col("b"), "last_size": F.col("size")})
    rows = ordering.running_sums(rows, "conv_id", "place", ["a", "b", "size"])
    name = lambda a, b: F.unhex(F.md5(F.concat_ws("/", a.cast("string"), b.cast("string")).cast("binary")))
    named = rows.select(
        "conv_id",
        F.col("place").alias("depth"),
        "length",
        F.when(F.col("place") > 1, name(F.col("a") - F.col("last_a"), F.col("b") - F.col("last_b"))).otherwise(F.lit(b"")).alias("parent"),
        name(F.col("a"), F.col("b")).alias("node"),
        (F.col("size") - F.col("last_size")).alias("before"),
        F.col("size").alias("upto"),
    )
    zero = F.lit(0).cast("long")
    roots = convs.select("conv_id", zero.alias("depth"), "length", F.lit(None).cast("binary").alias("parent"), F.lit(b"").alias("node"), zero.alias("before"), zero.alias("upto"))
    return tables.stored(named.unionByName(roots), "beginnings")


def _runs(nodes: list[bytes]) -> Iterator[tuple[int, int]]:
    start = 0
    for place in range(1, len(nodes) + 1):
        if place == len(nodes) or nodes[place] != nodes[start]:
            yield start, place
            start = place


def _joined_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids in order, a text for each run of one node within a batch."""
    for batch in batches:
        nodes, ids = batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()
        runs = list(_runs(nodes))
        yield pa.RecordBatch.from_pydict(
            {"node": [nodes[a] for a, _ in runs], "smallest": [ids[a] for a, _ in runs], "ids": [",".join(map(str, ids[a:b])) for a, b in runs]}
        )


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each node, whose texts come in order; only one text is held at a time."""
    current, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for node, ids in zip(batch.column("node"), batch.column("ids"), strict=True):
            if node.as_py() == current:
                digest.update(b",")
            else:
                done.append((current, digest.hexdigest()))
                current, digest = node.as_py(), hashlib.sha256()
            digest.update(ids.as_py().encode())
        done = [x for x in done if x[0] is not None]
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], pa.binary()), pa.array([x[1] for x in done], pa.string())], names=["node", "ends_sha256"])
    if current is not None:
        yield pa.RecordBatch.from_pydict({"node": [current], "ends_sha256": [digest.hexdigest()]})


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's ``conv_id`` values, ascending and joined by commas.

    Ids are sorted and joined by many tasks; only the joined texts of a node meet in one.
    """
    spread = ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    texts = spread.mapInArrow(_joined_ids, "node binary, smallest long, ids string")
    together = texts.repartition("node").sortWithinPartitions("node", "smallest")
    return together.mapInArrow(_digests, "node binary, ends_sha256 string")


def trie(starts: DataFrame) -> DataFrame:
    """The nodes of the trie over :func:`beginnings`, with what they share.

    ``saved`` is the size of the texts that need not be read again below a node: for
    each node of its subtree, the size of its last text times its members but one.
    With w conversations equal to a sequence, all their texts below a node add up to w
    times the rest of that sequence. To take off each text once, every node is charged
    to the sequence of its smallest member, which owns the end of its own path.
    """
    ends = starts.where(F.col("depth") == F.col("length"))
    sequences = ends.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"), F.max("upto").alias("whole"))
    sequences = tables.stored(sequences, "sequences")
    paths = tables.stored(starts.join(sequences.drop("node"), "conv_id"), "paths")
    continued = paths.where(F.col("depth") < F.col("length")).select("node").distinct()
    leaves = sequences.join(continued, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    rest = F.col("whole") - F.col("before")
    nodes = (
        paths.join(leaves, "conv_id", "left")
        .groupBy("node", "parent", "depth", "before")
        .agg(F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"), F.sum(F.col("weight") * rest).alias("all_texts"))
    )
    nodes = tables.stored(nodes, "nodes")
    owned = nodes.groupBy("conv_id").agg(F.min("before").alias("from"))
    once = paths.join(owned, "conv_id").groupBy("node").agg(F.sum(F.col("whole") - F.greatest("before", "from")).alias("texts_once"))
    children = nodes.where(F.col("depth") > 0).groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.join(children, "node").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    count = lambda c: F.coalesce(F.col(c), F.lit(0))
    return (
        nodes.join(once, "node", "left")
        .join(children, "node", "left")
        .join(end_digests(ends), "node", "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            count("n_children").alias("n_children"),
            "n_leaves",
            (F.col("all_texts") - count("texts_once")).alias("saved"),
            F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
        )
    )


def shared_beginnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of all rebuilt conversations, one row for each node; none without conversations."""
    turns, convs = rebuilt(ordered_turns(tables.read(spark, tables_dir, "conversations")))
    return trie(beginnings(turns, convs)).withColumnRenamed("saved", "saved_tokens")
