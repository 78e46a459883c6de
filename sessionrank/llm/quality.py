"""Quality rules for documents, with boilerplate found by line frequency across documents.

All steps are DataFrame expressions. The first pass counts, for each host, how
many different texts hold each normalised line. Lines of too many texts are the
host's boilerplate, and are joined with the documents that hold them. The second
pass removes them and rejects documents that have little else, together with
documents that fail simple rules on their own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionrank.llm import tables

# A line is boilerplate if more than this share of its host's texts hold it, and
# more than this many.
LINE_SHARE = 0.001
LINE_TEXTS = 5
# A document is depleted if less than this share of its words is left.
WORDS_LEFT = 0.3
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5

_SPACE = r"[\x20\x09-\x0D]"
_NOT_SPACE = r"[^\x20\x09-\x0D]"
_WHITE = " \t\n\x0b\x0c\r"


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(_WHITE))
    return F.when(trimmed != "", F.split(trimmed, _SPACE + "+")).otherwise(F.array().cast("array<string>"))


def _lines(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(_NOT_SPACE))


def _line_key(line: Column) -> Column:
    """A hash of the line that ignores case and the amount of white space."""
    return F.xxhash64(F.regexp_replace(F.lower(F.btrim(line, F.lit(_WHITE))), _SPACE + "+", " "))


def _line_hashes(docs: DataFrame) -> DataFrame:
    """``host``, ``doc_id``, a hash ``copy`` of the text, and the hashes of its different ``lines``."""
    lines = F.array_distinct(F.transform(_lines(F.col("text")), _line_key))
    return docs.select("host", "doc_id", F.xxhash64("text").alias("copy"), lines.alias("lines"))


def common_lines(seen: DataFrame, share: float = LINE_SHARE, texts: int = LINE_TEXTS) -> DataFrame:
    """Each host's boilerplate: ``host``, the line's hash ``line``, and ``first``.

    Copies of a text count once. ``first`` is the smallest ``doc_id`` that holds
    the line: that document keeps it, so no line vanishes from the collection.
    ``seen`` has the line hashes of every document.
    """
    sizes = seen.groupBy("host").agg(F.count_distinct("copy").alias("texts"))
    found = (
        seen.select("host", "doc_id", "copy", F.explode("lines").alias("line"))
        .groupBy("host", "line", "copy")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("found"), F.min("doc_id").alias("first"))
        .where(F.col("found") > texts)
    )
    return found.join(sizes, "host").where(F.col("found") > share * F.col("texts")).select("host", "line", "first")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once.

    Otherwise the optimizer may copy the value's expression to each place of
    use when it moves a filter, even into the steps over an array's elements.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Number of words in three-word windows found twice or more.

    Windows are sorted by their hash, so equal ones are neighbours.
    """

    def windows(words: Column) -> Column:
        def window(i: Column) -> Column:
            return F.struct(F.xxhash64(*(F.get(words, i + k) for k in range(3))).alias("key"), i.alias("at"))

        return F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), window))

    def places(windows: Column) -> Column:
        def again(value: Column, i: Column) -> Column:
            before, after = (F.get(windows, i + k)["key"] == value["key"] for k in (-1, 1))
            return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))

        return F.sort_array(F.transform(F.filter(windows, again), lambda value: value["at"]))

    def covered(places: Column) -> Column:
        each = F.transform(places, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - at, F.lit(3))))
        return F.aggregate(each, F.lit(0).cast("long"), lambda a, b: a + b)

    def counted(words: Column) -> Column:
        return _with(windows(words), lambda found: _with(places(found), covered))

    return _with(words, lambda words: F.when(F.size(words) >= 3, counted(words)).otherwise(F.lit(0).cast("long")))


def assess(docs: DataFrame, host: str = "source") -> DataFrame:
    """Every document with its figures, its text without boilerplate, and whether it stays.

    ``docs`` needs ``doc_id`` (unique), ``text`` and the column ``host``; a null
    text is empty and a null host is a host of its own. Words are runs of
    characters other than ASCII white space.

    Returns ``doc_id``; ``n_words``; ``word_chars``, the characters in words;
    ``n_symbols``, the characters ``#*$%&|<>``; ``n_dup_lines``, the lines with
    a word that equal an earlier one; ``n_repeat_words``, the words in
    three-word windows found twice or more; ``base_failed``, set if there are
    fewer than 50 words or more than half of them repeat; ``kept``, false if
    that is set or boilerplate took more than 70 % of the words; and
    ``kept_text``, the text without boilerplate lines.
    """
    return _assessed(docs, host).drop("row")


def keep_good(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that :func:`assess` keeps, with their own columns and without boilerplate lines.

    ``n_chars``, if there is one, follows the text.
    """
    good = _assessed(docs, host).where("kept")
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return good.select(*(changed.get(name, F.col(f"row.`{name}`")).alias(name) for name in docs.columns))


def _assessed(docs: DataFrame, host: str) -> DataFrame:
    docs = docs.select(F.struct("*").alias("row"), "doc_id")
    text = F.coalesce(F.col("row.text").cast("string"), F.lit("")).alias("text")
    hosts = F.coalesce(F.col(f"row.`{host}`").cast("string"), F.lit("")).alias("host")
    seen = tables.stored(_line_hashes(docs.select("doc_id", text, hosts)), "line-hashes")
    # Stored first, so that its size is known and decides how it is joined.
    common = tables.stored(common_lines(seen), "common-lines")
    lines = seen.select("host", "doc_id", F.explode("lines").alias("line")).join(common, ["host", "line"])
    cut = lines.where(F.col("doc_id") != F.col("first")).groupBy("doc_id").agg(F.collect_set("line").alias("cut"))
    docs = docs.join(cut, "doc_id", "left").select("row", "doc_id", "cut", text)
    docs = docs.withColumn("words", _words(F.col("text")))
    docs = docs.withColumn("n_repeat_words", _repeated_words(F.col("words")))

    left = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("cut", _line_key(line))), "\n")
    docs = docs.withColumn("kept_text", F.when(F.col("cut").isNull(), F.col("text")).otherwise(left))
    docs = docs.withColumn("whole_lines", _lines(F.col("text")))
    n_words = F.size("words").cast("long")
    figures = docs.select(
        "row",
        "doc_id",
        n_words.alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", "[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        (F.size("whole_lines") - F.size(F.array_distinct("whole_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        ((n_words < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * n_words)).alias("base_failed"),
        F.when(F.length("kept_text") < F.length("text"), F.size(_words(F.col("kept_text")))).otherwise(n_words).alias("n_left"),
        "kept_text",
    )
    enough = F.col("n_left") >= WORDS_LEFT * F.col("n_words")
    return figures.withColumn("kept", ~F.col("base_failed") & enough).drop("n_left")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures and verdict for every document of ``documents``, by source."""
    return assess(tables.read(spark, tables_dir, "documents")).drop("kept_text")
