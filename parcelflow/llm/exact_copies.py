"""Exact de-duplication by merging sorted runs of digests in a tree.

Every input partition becomes one run: its texts' digests, sorted, with copies
collapsed.  In each round the runs whose numbers agree apart from their lowest
bits are exchanged and merged, so the number of runs falls by ``2 ** fan_bits``
per round until one run, cut into many segments by digest prefix, is left.  A
text copied a billion times leaves each task as one entry, in every round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm.batches import map_text
from parcelflow.session import scratch_path
from parcelflow.sinks.tables import materialize

RUN = "run int, digest binary, size long, best long, copies long"


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id, digest, size`` of each text after lower-casing A-Z; null counts as empty."""
    def digest(batch: pa.RecordBatch) -> pa.RecordBatch:
        folded = [(x or b"").lower() for x in batch["text"].to_pylist()]
        return pa.record_batch({
            "doc_id": batch["doc_id"],
            "digest": pa.array([hashlib.sha256(x).digest() for x in folded], pa.binary()),
            "size": pa.array([len(x) for x in folded], pa.int64()),
        })

    narrow = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return map_text(narrow, digest, "doc_id long, digest binary, size long")


def merge_sorted(batches: Iterator[pa.RecordBatch], smallest: bool) -> Iterator[pa.RecordBatch]:
    """Collapse neighbouring entries of one run that hold the same text.

    Entries are the same only when digest and text length both agree.  The
    group still open at the end of a batch is carried into the next, so memory
    is bounded by one batch whatever the size of a group.
    """
    keys, pick = ["run", "digest", "size"], "min" if smallest else "max"
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table])
        merged = table.group_by(keys, use_threads=False).aggregate([("best", pick), ("copies", "sum")])
        merged = merged.rename_columns([*keys, "best", "copies"]).sort_by([(k, "ascending") for k in keys])
        held = merged.slice(merged.num_rows - 1)
        yield from merged.slice(0, merged.num_rows - 1).combine_chunks().to_batches()
    if held is not None:
        yield from held.combine_chunks().to_batches()


def merge_runs(digests: DataFrame, keep: str = "smallest", fan_bits: int = 5) -> DataFrame:
    """``digest, size, best, copies``: one row per distinct text.

    ``best`` is the smallest (or largest) id that holds the text.  Each round
    merges ``2 ** fan_bits`` runs into one.
    """
    smallest = {"smallest": True, "largest": False}[keep]

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = TaskContext.get().partitionId()
        numbered = (pa.record_batch({
            "run": pa.array([run] * b.num_rows, pa.int32()), "digest": b["digest"], "size": b["size"],
            "best": b["doc_id"], "copies": pa.array([1] * b.num_rows, pa.int64())}) for b in batches)
        return merge_sorted(numbered, smallest)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge_sorted(batches, smallest)

    left = digests.rdd.getNumPartitions()
    runs = digests.sortWithinPartitions("digest", "size").mapInArrow(first, RUN)
    while left > 1:
        left = -(-left >> fan_bits)
        runs = (runs.withColumn("run", F.expr(f"shiftright(run, {fan_bits})"))
                .repartition("run", F.substring("digest", 1, 2))
                .sortWithinPartitions("run", "digest", "size")
                .mapInArrow(merge, RUN))
    return runs.drop("run")


def exact_copies(spark: SparkSession, docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z.

    Takes ``doc_id, text`` and returns one row per input row: ``doc_id,
    keep_id, group_size, kept, text_sha256``.  Null and empty texts form one
    group.  Rows that repeat an id with the same text each count in
    ``group_size`` and share ``kept``.  An empty table gives no rows.
    """
    digests = materialize(spark, text_digests(docs), scratch_path(spark, "digests"))
    groups = merge_runs(digests, keep)
    return digests.join(groups, ["digest", "size"]).select(
        "doc_id", F.col("best").alias("keep_id"), F.col("copies").alias("group_size"),
        F.expr("doc_id <=> best").alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
