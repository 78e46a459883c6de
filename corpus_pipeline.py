"""Turn raw documents into packed training sequences, one stage after the other.

Every stage reads what the stage before it wrote, so a failed run can go on from
the last stage that ended, and a lost executor costs only its running tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sessionrank.llm import near_dedup, packing, quality, substring_dedup, tables, toxicity


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject poor documents and cut boilerplate lines from the others."""
    return quality.keep_good(docs)


def toxicity_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject toxic documents, by a model of the labelled documents in ``sf_dir``."""
    return toxicity.drop_toxic(docs, toxicity.trained_on(spark, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once; documents stay, even if nothing is left of them."""
    return substring_dedup.remove_repeated_passages(docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place their token ids in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", toxicity_filter),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``; return the packed pieces with their token ids."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
