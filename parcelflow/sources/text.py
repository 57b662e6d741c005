"""Raw text lines, exactly as stored.

A line file is a one-column table ``value STRING``.  No header, quote or
blank-line handling happens here: cleaning belongs to the operators, so that
rejected lines can still be reported.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.sources.tables import read_table


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files (one row per line, ``value STRING``)."""
    return spark.read.text(path)


def read_line_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A line file stored as a Parquet table with one ``value`` column."""
    return read_table(spark, data_dir, name).select("value")


def scan_line_sources(sources: dict[str, DataFrame]) -> DataFrame:
    """Union several line sources into ``(source, value)``, values unchanged."""
    parts = [df.select(F.lit(name).alias("source"), F.col("value"))
             for name, df in sources.items()]
    return reduce(DataFrame.unionByName, parts)
