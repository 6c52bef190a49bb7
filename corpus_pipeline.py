"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, data_dir), works on all that the stage before
kept, and returns the documents it keeps; the last returns their tokens. ``run``
writes each result to shared storage before the next stage reads it, so a lost
executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultline.llm import bpe, classifier, decontamination, line_dedup, simhash
from vaultline.llm.common import read_table
from vaultline.session import materialize


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return classifier.keep_good(docs, read_table(spark, data_dir, "labels"))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes passages of three lines and more that stand in an earlier document."""
    return line_dedup.clean_lines_in_place(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def unseen_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontamination.drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encodes what is left: ``doc_id`` and ``token_ids``."""
    return bpe.encode_texts(docs, bpe.read_ranks(bpe.default_ranks_path()))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", unrepeated_lines),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", unseen_benchmark),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), "corpus")
    return docs
