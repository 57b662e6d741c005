"""Text folders as streams, and string streams written back as text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from parcelflow.streaming.report import write_batch_text


def stream_text_folder(spark: SparkSession, folder: str,
                       max_files_per_trigger: int | None = None,
                       line_sep: str | None = None) -> DataFrame:
    """Lines of existing and newly arriving files; read files are checkpointed.

    By default a line ends at \n, \r\n or \r; ``line_sep`` fixes one separator.
    """
    reader = spark.readStream
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder)


def start_text_batches(lines: DataFrame, folder: str, checkpoint: str, files_per_batch: int = 1,
                       trigger: dict | None = None) -> StreamingQuery:
    """Append each micro-batch as ``files_per_batch`` text files; replays overwrite."""

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch_text(batch, folder, batch_id, files_per_batch)

    return (lines.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).foreachBatch(emit).start())


def start_text_copy(lines: DataFrame, path: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Append the stream's lines to a Parquet folder (exactly-once file sink)."""
    return (lines.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).format("parquet").start(path))
