"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.session import scratch_path
from parcelflow.sinks.tables import materialize


def _lowest(links: DataFrame) -> DataFrame:
    """``a, b, low``: each link with the smallest neighbour of ``a``."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("low")), "a")


def _large_star(links: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours onto the smallest node next to it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _lowest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours onto the smallest of them."""
    low = _lowest(links)
    return low.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
        low.select("a", F.col("low").alias("b")))


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``id, component`` for every id that has a link to another.

    ``links`` has ids in ``a`` and ``b``, in any order and repetition.  The
    component is the smallest id reachable.  Links stay a distributed table in
    every round; the driver only sees their count and checksum.  Rounds end when
    every link points to its component's smallest id.
    """
    links = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a > b").distinct())
    links = materialize(spark, links, scratch_path(spark, "links"))
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("id"), F.col("b").alias("component"))).distinct()
        before = state
        links = materialize(spark, _small_star(_large_star(links).distinct()).distinct(), scratch_path(spark, "links"))
