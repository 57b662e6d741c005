"""Joins and counts over cleaned users, products and wishes.

Ids are not unique: a user or product id on several valid lines multiplies
the matches, as an inner join does.  The row-level joins below materialise
those pairs.  The popularity count does not: it aggregates each side by its
key first and multiplies the counts, which gives the same number while the
hot products and heavy users collapse to one row per key before any shuffle.
Join strategies are left to adaptive execution, which broadcasts a side only
when its measured size is under the broadcast threshold and splits skewed
partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_users_wishlist(users: DataFrame, wishes: DataFrame) -> DataFrame:
    """One row per (user line, wish line) with equal user id."""
    u = users.alias("u")
    w = wishes.alias("w")
    return (w.join(u, F.col("w.user_id") == F.col("u.id"), "inner")
            .select(F.col("w.user_id").alias("user_id"), F.col("u.name").alias("name"),
                    F.col("u.age").alias("age"), F.col("w.product_id").alias("product_id")))


def join_wishlist_products(user_wishes: DataFrame, products: DataFrame) -> DataFrame:
    """Extend user-wish rows with every product line of the wished id."""
    uw = user_wishes.alias("uw")
    p = products.alias("p")
    return (uw.join(p, F.col("uw.product_id") == F.col("p.id"), "inner")
            .select(F.col("uw.user_id").alias("user_id"), F.col("uw.product_id").alias("product_id"),
                    F.col("p.name").alias("product_name"), F.col("p.quantity").alias("quantity")))


def product_popularity(users: DataFrame, products: DataFrame, wishes: DataFrame) -> DataFrame:
    """Matched (user line, wish line, product line) combinations per product.

    total_wished = sum over wishes of (user lines of its user) x (product
    lines of its product).  Name and quantity come from the smallest
    (name, quantity) pair among the product's lines.
    """
    wish_pairs = wishes.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("wishes"))
    user_lines = users.groupBy("id").agg(F.count(F.lit(1)).alias("user_lines"))
    per_product = (
        wish_pairs.join(user_lines, wish_pairs.user_id == user_lines.id, "inner")
        .groupBy("product_id")
        .agg(F.sum(F.col("wishes") * F.col("user_lines")).alias("matched"))
    )
    product_lines = products.groupBy("id").agg(
        F.count(F.lit(1)).alias("product_lines"),
        F.min(F.struct("name", "quantity")).alias("first"),
    )
    return (
        per_product.join(product_lines, per_product.product_id == product_lines.id, "inner")
        .select(
            F.col("id"),
            F.col("first.name").alias("name"),
            F.col("first.quantity").alias("quantity"),
            (F.col("matched") * F.col("product_lines")).cast("bigint").alias("total_wished"),
        )
    )


def wishes_per_user(wishes: DataFrame) -> DataFrame:
    """Valid wishes and distinct products per user id."""
    return wishes.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("wish_count"),
        F.count_distinct("product_id").alias("distinct_products"),
    )


def top_k(df: DataFrame, k: int, order: list, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank``.

    The limit runs as a per-partition top-k followed by one small merge, so
    only ``k`` rows per partition ever move.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


#: Products of one user that meet each other at once, on average.
BLOCK = 256


def wished_together(pairs: DataFrame, k: int = 20) -> DataFrame:
    """For every product the ``k`` products that share most users with it.

    ``pairs`` has each ``user_id, product_id`` once.  A user's products are dealt into
    blocks of about ``BLOCK``, and two blocks meet in one task, so that no task holds all
    pairs of a user who wishes for very many.  Each pair is counted once, with partial
    counts before the shuffle, and then read from both sides.  Returns ``product_id,
    rank, related_id, common_users``, ties by smaller id.
    """
    sizes = pairs.groupBy("user_id").agg(F.expr(f"int((count(*) - 1) div {BLOCK})").alias("last_block"))
    dealt = pairs.join(sizes, "user_id").withColumn("block", F.expr("int(pmod(xxhash64(product_id), last_block + 1))"))
    low = dealt.selectExpr("user_id", "product_id AS one", "block AS low", "explode(sequence(block, last_block)) AS high")
    high = dealt.selectExpr("user_id", "product_id AS other", "explode(sequence(0, block)) AS low", "block AS high")
    met = low.join(high, ["user_id", "low", "high"]).where("low < high OR one < other")
    counts = (met.groupBy(F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other"))
              .agg(F.count(F.lit(1)).alias("common_users")))
    both = counts.select("common_users", F.inline(F.array(
        F.struct(F.col("one").alias("product_id"), F.col("other").alias("related_id")),
        F.struct(F.col("other").alias("product_id"), F.col("one").alias("related_id")))))
    return first_in_group(both, "product_id", [F.desc("common_users"), F.asc("related_id")], k).select(
        "product_id", "rank", "related_id", "common_users")


def recommendations(pairs: DataFrame, together: DataFrame, k: int = 20) -> DataFrame:
    """For every user the ``k`` products that go best with those on their list.

    ``pairs`` has each ``user_id, product_id`` once and ``together`` is the result of
    :func:`wished_together`.  A product scores the users it shares with each product of
    the user that names it; what the user already wishes for is left out.  Returns
    ``user_id, rank, product_id, score``, ties by smaller id.
    """
    named = pairs.join(together, "product_id").groupBy("user_id", F.col("related_id").alias("product_id")).agg(
        F.sum("common_users").alias("score"))
    new = named.join(pairs, ["user_id", "product_id"], "left_anti")
    return first_in_group(new, "user_id", [F.desc("score"), F.asc("product_id")], k).select("user_id", "rank", "product_id", "score")


def first_in_group(df: DataFrame, group: str, order: list, k: int) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with a ``rank`` from 1; tasks cut their share before the shuffle."""
    return df.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(F.col("rank") <= k)
