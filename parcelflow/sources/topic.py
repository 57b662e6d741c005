"""Topic records with the standard Kafka record schema.

Columns: key BINARY, value BINARY, topic STRING, partition INT,
offset BIGINT, timestamp TIMESTAMP, timestampType INT.  A live topic is
read through Spark's Kafka source; a stored copy of a topic (a Parquet
table of the same columns) is read as a table or as a file stream.  Stored
copies may hold a record twice at one position, so they are reduced to one
row per (topic, partition, offset).  Positions are narrow and repeats are few:
they are found first, and only messages that may be repeats are compared; all
others stay in the tasks that read them.  A Kafka source already delivers each
position once per checkpointed offset range.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators.marking import left_out, marked
from parcelflow.session import scratch_path
from parcelflow.sinks.tables import materialize
from parcelflow.sources.tables import table_path

RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)
RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
POSITION = ["topic", "partition", "offset"]


def subscribe_kafka(spark: SparkSession, servers: str, topic: str,
                    starting_offsets: str | None = None, stream: bool = True,
                    options: dict | None = None) -> DataFrame:
    """Subscribe to ``topic``; a stream, or a bounded batch up to the latest offsets.

    Starts at the latest offsets as a stream and at the earliest as a batch,
    unless told otherwise.  Needs the Spark Kafka connector on the classpath.
    """
    starting_offsets = starting_offsets or ("latest" if stream else "earliest")
    reader = spark.readStream if stream else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(*RECORD_COLUMNS)


#: Where a stored record lies.
PLACE = ["file_path", "row_index"]


def later_copies(spark: SparkSession, path: str) -> DataFrame:
    """``file_path, row_index`` of every record whose position an earlier one has.

    Earlier files come first, so that files that arrive later change nothing for those
    that are there.
    """
    rows = spark.read.schema(RECORD_SCHEMA).parquet(path).select(
        *POSITION, F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index").alias("place"))
    repeated = rows.groupBy(*POSITION).agg(F.count("*").alias("copies"), F.min("place").alias("first")).where("copies > 1")
    repeated = materialize(spark, repeated.drop("copies"), scratch_path(spark, "repeated-positions"))
    later = marked(rows, POSITION, repeated).join(repeated, POSITION).where("place > first").select("place.file_path", "place.row_index")
    return materialize(spark, later, scratch_path(spark, "later-copies"))


def without_later_copies(spark: SparkSession, records: DataFrame, path: str) -> DataFrame:
    """One record per position of what is read from ``path``; all others stay in the tasks that read them."""
    placed = records.select(*RECORD_COLUMNS, *(f"_metadata.{c}" for c in PLACE))
    return left_out(placed, PLACE, later_copies(spark, path)).select(*RECORD_COLUMNS)


def read_stored_topic(spark: SparkSession, path: str) -> DataFrame:
    """A stored topic copy as a bounded table, one row per position."""
    return without_later_copies(spark, spark.read.schema(RECORD_SCHEMA).parquet(path), path)


def stream_stored_topic(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder (or file) of stored topic records as a stream, one row per position.

    Later copies are looked up among the files that are there when the stream starts, so
    it keeps no state for them; start it again to take in files that may repeat others.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder, name = stream_location(path)
    if name:
        reader = reader.option("pathGlobFilter", name)
    return without_later_copies(spark, reader.parquet(folder), path)


def stream_location(path: str) -> tuple[str, str | None]:
    """A file stream reads folders: a single local file becomes (its folder, its name)."""
    if "://" not in path and os.path.isfile(path):
        return os.path.dirname(os.path.abspath(path)), os.path.basename(path)
    return path, None


def topic_table(data_dir: str, name: str = "waybill_changes") -> str:
    return table_path(data_dir, name)
