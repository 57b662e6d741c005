"""Health checks of a change topic: copies, re-sends, lateness, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.operators.cdc import POSITION, SIDES, STRICT_JSON, day_window, parse_records

# Offsets per block in the lateness scan; each block is sorted by one task.
LATENESS_BLOCK = 1 << 16
WATERMARK_DELAY_MICROS = 5 * 60 * 1_000_000


def resent_messages(records: DataFrame) -> DataFrame:
    """Values found at two or more distinct positions of the topic.

    Values are grouped by their SHA-256, so shuffles move a 64-character
    digest instead of the message.  Read-twice copies at one position count
    once.  One aggregation finds the copies, their time range and the first
    position, so a value re-sent very often leaves each task as one row.
    """
    positions = (records.where(F.col("value").isNotNull())
                 .select(*POSITION, "timestamp", F.sha2(F.col("value"), 256).alias("value_sha256"))
                 .distinct())
    return (positions.groupBy("value_sha256")
            .agg(F.count(F.lit(1)).cast("bigint").alias("copies"),
                 F.min(F.struct("timestamp", "partition", "offset")).alias("first"),
                 F.max("timestamp").alias("last_timestamp"))
            .where(F.col("copies") >= 2)
            .select("value_sha256", "copies", F.col("first.partition").alias("first_partition"),
                    F.col("first.offset").alias("first_offset"),
                    F.col("first.timestamp").alias("first_timestamp"), "last_timestamp"))


def late_records(records: DataFrame, delay_micros: int = WATERMARK_DELAY_MICROS,
                 block: int = LATENESS_BLOCK) -> DataFrame:
    """Records whose timestamp is more than the delay behind an earlier offset.

    A topic has few partitions, so a window over a whole partition would put
    a twelfth of the topic in one task.  Offsets are cut into fixed blocks
    instead: the maximum of each block is computed by aggregation, a prefix
    maximum over the (few) blocks gives the maximum before each block, and
    the running maximum inside a block is a window over that block only.
    """
    recs = records.select(*POSITION, "timestamp").dropDuplicates(POSITION)
    recs = recs.withColumn("block", F.expr(f"offset div {int(block)}"))
    part = ["topic", "partition"]
    block_max = recs.groupBy(*part, "block").agg(F.max("timestamp").alias("block_max"))
    before_block = block_max.withColumn(
        "prior_blocks_max",
        F.max("block_max").over(Window.partitionBy(*part).orderBy("block")
                                .rowsBetween(Window.unboundedPreceding, -1)),
    ).select(*part, "block", "prior_blocks_max")
    in_block = Window.partitionBy(*part, "block").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1)
    scanned = (recs.withColumn("in_block_max", F.max("timestamp").over(in_block))
               .join(before_block, [*part, "block"], "inner")
               .withColumn("max_earlier_timestamp",
                           F.greatest("in_block_max", "prior_blocks_max")))
    lateness = F.unix_micros("max_earlier_timestamp") - F.unix_micros("timestamp")
    return (scanned.where(lateness > delay_micros)
            .select("partition", "offset", "timestamp", "max_earlier_timestamp",
                    lateness.cast("bigint").alias("lateness_micros")))


def partition_offsets(records: DataFrame) -> DataFrame:
    """Per (topic, partition): records, offset range, gaps, replays, tombstones.

    Rows are first reduced to one per position (a shuffle spread over all
    offsets), then each partition's summary is a small partial aggregate.
    """
    per_position = records.groupBy(*POSITION).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.col("value").isNull().cast("int")).alias("is_null"),
        F.min("timestamp").alias("timestamp"),
    )
    summary = per_position.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.sum("rows").alias("rows"),
        F.sum("is_null").alias("null_values"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return summary.select(
        "topic", "partition",
        F.col("records").cast("bigint").alias("records"),
        "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).cast("bigint")
        .alias("missing_offsets"),
        (F.col("rows") - F.col("records")).cast("bigint").alias("replayed_rows"),
        F.col("null_values").cast("bigint").alias("null_values"),
        "first_timestamp", "last_timestamp",
    )


def record_kinds(assessed_all: DataFrame) -> DataFrame:
    """Kind of each distinct record: tombstone, rejected or its change type."""
    kind = (F.when(F.col("tombstone"), F.lit("tombstone"))
            .when(F.col("reason").isNotNull(), F.lit("rejected"))
            .otherwise(F.col("change_type")))
    return assessed_all.select("timestamp", kind.alias("kind"))


def op_mix_daily(kinds: DataFrame) -> DataFrame:
    """Records per UTC day window of record time and kind."""
    return (kinds.groupBy(day_window(F.col("timestamp")).alias("window"), "kind")
            .agg(F.count(F.lit(1)).alias("records"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "kind",
                    F.col("records").cast("bigint").alias("records")))


#: A value's JSON type from the start of its schema; all others are numbers.
JSON_TYPES = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def field_profile(records: DataFrame) -> DataFrame:
    """Every field that row images carry, by JSON type, with the number and time range of its images.

    ``records`` has one row per position.  Images are read without a schema, as lists of
    names and values, so new fields and changed types show, and a name that an image
    repeats counts once per type.  Fields are counted before the shuffle; the result has
    a row per field and type.  Objects that repeat a name inside a field's value need
    ``spark.sql.variant.allowDuplicateKeys``.
    """
    readable = parse_records(records, "value").where("parsed").select("timestamp", F.from_json(
        F.col("value").cast("string"), "payload struct<before:map<string,variant>,after:map<string,variant>>", STRICT_JSON).alias("message"))
    images = readable.select("timestamp", F.explode(F.array(*(f"message.payload.{s}" for s in SIDES))).alias("image")).where("image IS NOT NULL")
    named = " ".join(f"WHEN kind LIKE '{schema}%' THEN '{name}'" for schema, name in JSON_TYPES.items())
    kind = f"transform(array(schema_of_variant(e.value)), kind -> CASE WHEN kind IS NULL THEN 'null' {named} ELSE 'number' END)[0]"
    fields = F.expr(f"array_distinct(transform(map_entries(image), e -> named_struct('field', e.key, 'json_type', {kind})))")
    # one more entry without a name counts the images
    entries = images.select("timestamp", F.inline(F.concat(fields, F.expr("array(named_struct('field', NULL, 'json_type', NULL))"))))
    counts = entries.groupBy("field", "json_type").agg(F.count(F.lit(1)).alias("images"), F.min("timestamp").alias("first_timestamp"),
                                                       F.max("timestamp").alias("last_timestamp"))
    total = F.max(F.when(F.col("field").isNull(), F.col("images"))).over(Window.partitionBy())
    return counts.withColumn("all_images", total).where("field IS NOT NULL").select(
        "field", "json_type", "images", "all_images", "first_timestamp", "last_timestamp")
