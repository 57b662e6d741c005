"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those it
keeps, with all their columns; the last returns pieces of training sequences.
Between stages the documents are stored in the session's shared folder, so a
lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelflow.llm import exact_copies, near_copies, packing, quality, secrets
from parcelflow.llm.jobs import tokenizer_dir
from parcelflow.llm.selection import keep_chosen
from parcelflow.session import scratch_path
from parcelflow.sinks.tables import materialize
from parcelflow.sources.tables import read_table

#: Share of common five-word shingles, in percent, from which documents are near copies.
SIMILAR = 80


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on ``labels`` rejects."""
    return quality.keep_good(spark, docs, read_table(spark, data_dir, "labels"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text, whatever the case of its letters."""
    return keep_chosen(spark, docs, lambda texts: exact_copies.exact_copies(spark, texts))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_chosen(spark, docs, lambda texts: near_copies.near_copies(spark, texts, SIMILAR))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials and keys in the texts; every document stays."""
    return secrets.redact(spark, docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokens of all documents in training sequences."""
    return packing.pack_documents(spark, docs, tokenizer_dir(), with_ids=True)


STAGES = [
    ("quality", good_quality),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(spark, stage(spark, docs, data_dir), scratch_path(spark, name.replace(" ", "-")))
    return STAGES[-1][1](spark, docs, data_dir)
