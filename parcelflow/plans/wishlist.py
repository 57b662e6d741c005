"""Wishlist jobs: clean three dirty line files, join them, count wishes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators import cleaning, wishlist
from parcelflow.session import scratch_path
from parcelflow.sinks.tables import materialize, write_table
from parcelflow.sources.text import read_line_table, scan_line_sources

LINE_TABLES = ("user_lines", "product_lines", "wish_lines", "roster_lines")


def _users(spark, data_dir):
    return cleaning.clean_users(read_line_table(spark, data_dir, "user_lines"))


def _products(spark, data_dir):
    return cleaning.clean_products(read_line_table(spark, data_dir, "product_lines"))


def _wishes(spark, data_dir):
    return cleaning.clean_wishlist(read_line_table(spark, data_dir, "wish_lines"))


def scan_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """All lines of the four line files as ``(source, value)``, unchanged."""
    return scan_line_sources({name: read_line_table(spark, data_dir, name) for name in LINE_TABLES})


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid user lines as ``id, name, age``; invalid lines are dropped."""
    return _users(spark, data_dir)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid product lines as ``id, name, quantity``; zero quantities are dropped."""
    return _products(spark, data_dir)


def clean_wishlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid wish lines as ``user_id, product_id``; repeated wishes stay."""
    return _wishes(spark, data_dir)


def quarantine_invalid_lines(spark: SparkSession, data_dir: str,
                             quarantine_path: str | None = None) -> DataFrame:
    """Write rejected lines with their reason to a quarantine table; return it."""
    rejected = cleaning.quarantine_invalid_lines(
        read_line_table(spark, data_dir, "user_lines"),
        read_line_table(spark, data_dir, "product_lines"),
        read_line_table(spark, data_dir, "wish_lines"))
    path = quarantine_path or scratch_path(spark, "quarantine")
    write_table(rejected, path)
    return spark.read.parquet(path)


def join_users_wishlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (valid user line, valid wish line) pair with equal user id."""
    return wishlist.join_users_wishlist(_users(spark, data_dir), _wishes(spark, data_dir))


def join_wishlist_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-wish pairs extended with every valid product line of the wished id."""
    pairs = wishlist.join_users_wishlist(_users(spark, data_dir), _wishes(spark, data_dir))
    return wishlist.join_wishlist_products(pairs, _products(spark, data_dir))


def product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched (user, wish, product) line combinations per product id."""
    return wishlist.product_popularity(_users(spark, data_dir), _products(spark, data_dir),
                                       _wishes(spark, data_dir))


def product_popularity_from_lines(users: DataFrame, products: DataFrame,
                                  wishes: DataFrame) -> DataFrame:
    """Popularity from three raw line DataFrames (``value STRING`` each)."""
    return wishlist.product_popularity(cleaning.clean_users(users),
                                       cleaning.clean_products(products),
                                       cleaning.clean_wishlist(wishes))


def top_wished_products(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most wished-for products, ties by the smaller id."""
    report = product_popularity(spark, data_dir)
    return wishlist.top_k(report, k, [F.col("total_wished").desc(), F.col("id").asc()]).select(
        "rank", "id", "name", "quantity", "total_wished")


def wishes_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid wishes and distinct products per user id."""
    return wishlist.wishes_per_user(_wishes(spark, data_dir))


def _distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user and valid product that the user wishes for, once."""
    return materialize(spark, join_wishlist_products(spark, data_dir).select("user_id", "product_id").distinct(),
                       scratch_path(spark, "wished-pairs"))


def products_wished_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every product, the 20 most often wished for by the same users."""
    return wishlist.wished_together(_distinct_pairs(spark, data_dir))


def wishlist_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every user, the 20 products to suggest next."""
    pairs = _distinct_pairs(spark, data_dir)
    return wishlist.recommendations(pairs, wishlist.wished_together(pairs))
