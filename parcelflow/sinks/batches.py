"""Tables that grow by one folder per micro-batch.

A batch writes only its own rows, into a partition named for its query and number.
Writing it again, after a failure or on a replay, replaces that partition and changes
nothing, so the cost of a batch does not depend on what is stored.  Readers put the
batches together: sums are added up, running totals give way to later ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Partition columns: the query, and the first and last of its batches that a folder covers.
PARTS = ["query", "first_batch", "last_batch"]
#: Rows that a table starts with.
INITIAL = "initial"


class BatchTable:
    """``keys`` and ``measures`` of ``schema``, stored under ``root`` in the order of batches.

    Several queries may write to one table, each under a name of its own.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], measures: list[str], schema: str):
        self.spark, self.root, self.keys, self.measures, self.schema = spark, root.rstrip("/"), keys, measures, schema

    def create(self, initial: DataFrame | None = None) -> BatchTable:
        """Store the rows that the table starts with, none by default."""
        self.write(initial if initial is not None else self.spark.createDataFrame([], self.schema), INITIAL, 0)
        return self

    def write(self, rows: DataFrame, query: str, first: int, last: int | None = None) -> None:
        """Store what batches ``first`` to ``last`` of a query add; what they stored before is replaced."""
        named = rows.select(*self.keys, *self.measures).to(self._type()).withColumns(
            {"query": F.lit(query), "first_batch": F.lit(first), "last_batch": F.lit(first if last is None else last)})
        named.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTS).parquet(self.root)

    def _type(self):
        return self.spark.createDataFrame([], self.schema).select(*self.keys, *self.measures).schema

    def batches(self) -> DataFrame:
        """Rows of all batches, with ``PARTS``; where a summary covers several, only the summary's."""
        rows = self.spark.read.schema(f"{self.schema}, query string, first_batch bigint, last_batch bigint").parquet(self.root)
        summaries = rows.where("last_batch > first_batch").groupBy("query").agg(F.max("last_batch").alias("last")).collect()
        for query, last in summaries:  # one for each query
            covered = (F.col("query") == query) & (F.col("last_batch") <= last)
            rows = rows.where(~covered | ((F.col("first_batch") == 0) & (F.col("last_batch") == last)))
        return rows

    def sums(self) -> DataFrame:
        """Each key once, with its measures added up over all batches; a measure that was stored as null stays null."""
        return self._added(self.batches())

    def _added(self, rows: DataFrame) -> DataFrame:
        totals = [F.when(F.count(m) == F.count("*"), F.sum(m)).alias(m) for m in self.measures]
        return rows.groupBy(*self.keys).agg(*totals).select(*self.keys, *self.measures).to(self._type())

    def latest(self) -> DataFrame:
        """Each key once, with its measures in the last batch that has it; for tables that one query writes."""
        newest = F.max(F.struct("last_batch", *self.measures)).alias("newest")
        return self.batches().groupBy(*self.keys).agg(newest).select(*self.keys, *(f"newest.{m}" for m in self.measures))

    def last_batch(self) -> DataFrame:
        """The rows of the last batch alone."""
        rows = self.batches().where(F.col("query") != INITIAL)
        last = rows.agg(F.max("last_batch")).first()[0]
        return rows.where(F.col("last_batch") == last).select(*self.keys, *self.measures)

    def summarise(self, query: str, last: int) -> None:
        """Add up a query's batches up to ``last`` and store them once more as one, for faster reading."""
        rows = self.batches().where((F.col("query") == query) & (F.col("last_batch") <= last))
        if rows.where((F.col("first_batch") == 0) & (F.col("last_batch") == last)).isEmpty():
            self.write(self._added(rows), query, 0, last)


def add_sums(table: BatchTable, rows: DataFrame, query: str, batch: int, summary_every: int = 100) -> None:
    """Store a batch's sums, and now and then a summary of all batches before it.

    Those before are complete when a batch starts, so a replay finds the same summary.
    """
    if batch > 1 and batch % summary_every == 0:
        table.summarise(query, batch - 1)
    table.write(rows, query, batch)
