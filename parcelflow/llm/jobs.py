"""The operators applied to stored tables, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from parcelflow.llm import (byte_bpe, exact_copies, infilling, language, near_copies, neighbours, packing, personal_data, quality,
                            secrets, toxicity, web_archive)
from parcelflow.sources.tables import read_table


def tokenizer_dir() -> str:
    """Folder of the tokenizer files."""
    return os.environ["TOKENIZER_DIR"]


def documents_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's BPE ids and of the text decoded from them."""
    ranks = os.path.join(tokenizer_dir(), "byte_bpe_50k.tiktoken")
    return byte_bpe.round_trip_digests(spark, read_table(spark, data_dir, "documents"), ranks)


def documents_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % or more of their five-word shingles."""
    return near_copies.near_copies(spark, read_table(spark, data_dir, "documents"), percent=85)


def documents_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts; the largest id of each group stays."""
    return exact_copies.exact_copies(spark, read_table(spark, data_dir, "documents"), keep="largest")


def documents_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in training sequences of at most 2,048."""
    return packing.pack_documents(spark, read_table(spark, data_dir, "documents"), tokenizer_dir())


def documents_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labelled ones."""
    return toxicity.score_toxicity(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def documents_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from the texts and languages of two thirds of them."""
    return language.identify_language(spark, read_table(spark, data_dir, "documents"))


def documents_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality by text, page and both, learned from the labelled ones."""
    return quality.score_quality(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def documents_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials and keys in every document, each distinct text scanned once."""
    return secrets.find_secrets(spark, read_table(spark, data_dir, "documents"))


def documents_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mail and network addresses, card and phone numbers in every document."""
    return personal_data.find_personal_data(spark, read_table(spark, data_dir, "documents"))


def embeddings_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0", count=20)


def documents_infilled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document arranged for filling in the middle, and of the text restored from that."""
    return infilling.infill_digests(read_table(spark, data_dir, "documents"))


def pages_archived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page stored in a web archive and read back from it."""
    return web_archive.archive_round_trip(spark, read_table(spark, data_dir, "pages"))
