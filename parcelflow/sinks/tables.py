"""Parquet tables in a shared folder, written with Spark's commit protocol."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to a new folder; the files appear only on job commit.

    By default an existing folder is an error: nothing already stored is
    ever replaced or removed.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and read it back, cutting its lineage.

    Used where several outputs come from one expensive step (such as parsing
    a topic), and where a lost executor must not force that step to rerun.
    ``path`` must be a new folder.
    """
    write_table(df, path)
    return spark.read.parquet(path)
