"""Revenue jobs over the waybill change topic.

The expensive step, parsing every message, happens once per job: the
parsed, de-duplicated and assessed records (narrow typed rows) are either
used directly or written to the shared folder when several outputs need
them, such as the report and its rejects table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators import cdc, revenue, shipments, topic_audit
from parcelflow.session import scratch_path
from parcelflow.sinks.tables import materialize, write_table
from parcelflow.sources.tables import read_table
from parcelflow.sources.topic import RECORD_COLUMNS, read_stored_topic, subscribe_kafka, topic_table

TOPIC = "waybill_changes"

def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic rows as stored, copies included."""
    return read_table(spark, data_dir, TOPIC).select(*RECORD_COLUMNS)


def parsed_records(records: DataFrame, *also: str) -> DataFrame:
    """Parse raw records and keep one per position, with the columns named in ``also``."""
    return cdc.distinct_records(cdc.parse_records(records, *also))


def assessed_records(records: DataFrame, vat_encoding: str = "base64") -> DataFrame:
    """Parse raw records, keep one per position, classify and assess them."""
    return cdc.assess_changes(parsed_records(records), vat_encoding)


def _assessed(spark, data_dir, vat_encoding="base64"):
    return assessed_records(raw_records(spark, data_dir), vat_encoding)


def _deltas(spark, data_dir):
    return cdc.signed_deltas(_assessed(spark, data_dir))


def report_with_rejects(spark: SparkSession, records: DataFrame, rejects_path: str,
                        staging_path: str, utc_offset_minutes: int = 0,
                        vat_encoding: str = "base64",
                        updates: str = "retract_and_add") -> DataFrame:
    """The revenue report; rejected records are written to ``rejects_path``.

    Records are parsed once into ``staging_path``; the rejects table and the
    report both read those narrow rows.
    """
    staged = materialize(spark, assessed_records(records, vat_encoding).select(*cdc.ASSESSED_COLUMNS),
                         staging_path)
    write_table(cdc.rejects(staged), rejects_path)
    return cdc.revenue_report(cdc.signed_deltas(staged, updates), utc_offset_minutes)


def cdc_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and net revenue per UTC day of change, customer and entry date; rejects stored."""
    return report_with_rejects(spark, raw_records(spark, data_dir),
                               scratch_path(spark, "rejects"), scratch_path(spark, "assessed"))


def cdc_revenue_report_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy numbers: raw-byte VAT and updates that only add the new image."""
    return report_with_rejects(spark, raw_records(spark, data_dir),
                               scratch_path(spark, "rejects"), scratch_path(spark, "assessed"),
                               vat_encoding="raw", updates="after_only")


def cdc_revenue_report_local_days(spark: SparkSession, data_dir: str,
                                  utc_offset_minutes: int = 7 * 60) -> DataFrame:
    return report_with_rejects(spark, raw_records(spark, data_dir),
                               scratch_path(spark, "rejects"), scratch_path(spark, "assessed"),
                               utc_offset_minutes=utc_offset_minutes)


def cdc_signed_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive rows of every accepted change: the input of all revenue roll-ups."""
    return _deltas(spark, data_dir)


def cdc_rejects(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Records the report cannot use, with the first reason; written to a rejects table."""
    path = rejects_path or scratch_path(spark, "rejects")
    write_table(cdc.rejects(_assessed(spark, data_dir)), path)
    return spark.read.parquet(path)


def cdc_decode_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every image's VAT ``{scale, value}`` with its exact decoded value."""
    parsed = parsed_records(raw_records(spark, data_dir))
    return cdc.decoded_decimals(parsed)


def cdc_parse_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's parsed images (the four report fields), op and record time."""
    parsed = parsed_records(raw_records(spark, data_dir))
    return cdc.envelope_columns(parsed)


def cdc_classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert, update or delete per parsed record, and whether its op code agrees."""
    parsed = parsed_records(raw_records(spark, data_dir))
    return (cdc.classify_changes(parsed.where(F.col("parsed")))
            .select("partition", "offset", "timestamp", "op", "change_type", "op_agrees"))


def cdc_customer_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net count and revenue per customer and entry date over the whole history."""
    return cdc.customer_daily_totals(_deltas(spark, data_dir))


def cdc_current_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every live shipment, from its highest-offset accepted record."""
    return shipments.current_shipments(_assessed(spark, data_dir))


def cdc_revenue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current shipments whose reported revenue differs from the waybill's charge before VAT."""
    records = shipments.with_charges(raw_records(spark, data_dir))
    return shipments.revenue_audit(cdc.assess_changes(parsed_records(records, "charged")))


def cdc_shipment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state a shipment has had, with the records that began and ended it."""
    return shipments.shipment_history(_assessed(spark, data_dir))


def cdc_report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and entry dates whose summed report differs from the shipments' current state."""
    staged = materialize(spark, _assessed(spark, data_dir), scratch_path(spark, "assessed"))
    return revenue.report_drift(cdc.signed_deltas(staged), shipments.current_shipments(staged))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by the month of their first shipment, and how many still ship in later months."""
    return revenue.customer_retention(cdc_current_shipments(spark, data_dir))


def cdc_key_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates that move a shipment to another customer or entry date."""
    return shipments.key_changes(_assessed(spark, data_dir))


def cdc_amount_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates that change a shipment's net amount, with old and new values."""
    return shipments.amount_changes(_assessed(spark, data_dir))


def cdc_resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages found at several positions of the topic (counted again by the report)."""
    return topic_audit.resent_messages(raw_records(spark, data_dir))


def cdc_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records more than the 5-minute watermark delay behind an earlier offset."""
    return topic_audit.late_records(raw_records(spark, data_dir))


def topic_partition_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: records, offset range and gaps, replays, tombstones, time range."""
    return topic_audit.partition_offsets(raw_records(spark, data_dir))


def cdc_op_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per UTC day and kind (tombstone, rejected, insert, update, delete)."""
    kinds = topic_audit.record_kinds(
        cdc.assess_changes(parsed_records(raw_records(spark, data_dir)),
                           keep_tombstones=True))
    return topic_audit.op_mix_daily(kinds)


def top_customers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 customers with the highest net revenue, ties by customer code."""
    return revenue.top_customers_by_revenue(_deltas(spark, data_dir))


def customer_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and net revenue per customer and month of entry date."""
    return revenue.customer_monthly_revenue(_deltas(spark, data_dir))


def daily_revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company-wide count and revenue per entry date, with the customers involved."""
    return revenue.daily_revenue_totals(cdc.customer_daily_totals(_deltas(spark, data_dir)))


def approx_daily_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers with changes per UTC day of record time."""
    return revenue.approx_daily_active_customers(_deltas(spark, data_dir))


def source_kafka(spark: SparkSession, data_dir: str, servers: str | None = None, topic: str = "ops.waybills",
                 starting_offsets: str = "earliest") -> DataFrame:
    """Topic records up to the latest offset, one row per position.

    With ``servers``, the live ``topic`` from ``starting_offsets``; otherwise its stored copy.
    """
    if servers:
        return subscribe_kafka(spark, servers, topic, starting_offsets, stream=False)
    return read_stored_topic(spark, topic_table(data_dir, TOPIC))


def export_upsert_statements(spark: SparkSession, data_dir: str,
                             table: str = "revenue_report") -> DataFrame:
    """One additive upsert statement per (customer_id, entry_date) total."""
    from parcelflow.sinks.statements import export_upsert_statements as render
    return render(cdc.customer_daily_totals(_deltas(spark, data_dir)), table)


def customer_code_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer codes that are padded, lower case, quoted or too long, with their revenue."""
    return revenue.customer_code_anomalies(_deltas(spark, data_dir))


def cdc_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields and JSON types that shipment images really carry."""
    setting = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        return materialize(spark, topic_audit.field_profile(read_stored_topic(spark, topic_table(data_dir, TOPIC))),
                           scratch_path(spark, "field-profile"))
    finally:
        spark.conf.set(setting, before)


def approx_returning_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of one week who are active again in a later one, estimated from stored daily sketches."""
    sketches = materialize(spark, revenue.daily_customer_sketches(_deltas(spark, data_dir)), scratch_path(spark, "daily-customers"))
    return revenue.returning_customers(sketches)


def monthly_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entry month's revenue as it was known at the end of every later month."""
    return revenue.monthly_restatements(_deltas(spark, data_dir))


def cdc_drift_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change records whose before image isn't what the shipment's previous record left."""
    return shipments.drift_causes(_assessed(spark, data_dir))
