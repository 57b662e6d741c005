"""Keeping the documents that an operator chose."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators.marking import free_name, marked, one_of_each
from parcelflow.session import scratch_path
from parcelflow.sinks.tables import materialize


def numbered(spark: SparkSession, docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with a column ``key`` that stands for one text only.

    It is the ``doc_id``, unless that is missing or shared by different texts:
    then it is a number of 62 random bits, from the checksum of id and text, above
    2 ** 62.  Null counts as an empty text.
    """
    text = F.xxhash64(F.coalesce("text", F.lit("")))
    shared = (docs.where("doc_id is not null").groupBy("doc_id")
              .agg(F.min(text).alias("low"), F.max(text).alias("high")).where("low < high").select("doc_id"))
    shared = materialize(spark, shared, scratch_path(spark, "shared-ids"))
    number = F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    if shared.isEmpty():
        return docs.withColumn(key, F.coalesce("doc_id", number))
    # ids that only share a bit of the map with one of these get a number as well, which stands for their text just so
    return (marked(docs, ["doc_id"], shared, found=False).withColumn(key, F.coalesce("doc_id", number))
            .unionByName(marked(docs, ["doc_id"], shared).withColumn(key, number)))


def keep_chosen(spark: SparkSession, docs: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs``, with all their columns, that an operator keeps.

    ``choose`` takes ``doc_id, text`` and returns ``doc_id, kept`` for each row.
    Different texts have different ids there, also if they have none or the same in
    ``docs``.  Where rows repeat both id and text, one of them stays.  Texts stay
    where they are stored; few are shuffled.
    """
    key = free_name(docs, "_document_key")
    keyed = numbered(spark, docs, key)
    chosen = choose(keyed.select(F.col(key).alias("doc_id"), "text"))
    counted = chosen.groupBy(F.col("doc_id").alias(key)).agg(F.count("*").alias("copies"), F.bool_or("kept").alias("stays"))
    counted = materialize(spark, counted, scratch_path(spark, "chosen"))
    return one_of_each(spark, keyed, [key], counted).drop(key)
