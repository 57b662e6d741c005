"""Per-shipment views of accepted change records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.functions.decimals import DECIMAL_TYPE, decode_variable_scale
from parcelflow.operators.cdc import STRICT_JSON, accepted

# What a waybill charges before VAT: surcharge and freight.
CHARGE_SCHEMA = "payload struct<after:struct<phu_phi:string,tong_cuoc_vnd:struct<scale:string,value:string>>>"


def _replayed(assessed: DataFrame) -> DataFrame:
    """Accepted records that name their shipment, with its ``shipment_id``."""
    return accepted(assessed).withColumn(
        "shipment_id",
        F.when(F.col("change_type") == "delete", F.col("before_shipment_id"))
        .otherwise(F.col("after_shipment_id"))).where(F.col("shipment_id").isNotNull())


def current_shipments(assessed: DataFrame, *also: str) -> DataFrame:
    """Latest state of every shipment whose last accepted record is not a delete; columns named in ``also`` are kept.

    Records of one shipment are ordered by offset and the highest wins, even
    when it re-sends an old value.  One aggregation keyed by shipment id
    keeps a running maximum of (offset, image); no window sort is needed and
    no group is ever collected.
    """
    latest = (
        _replayed(assessed)
        .groupBy("shipment_id")
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.max(F.struct(
                F.col("offset"), F.col("partition"),
                F.col("timestamp"), F.col("change_type"),
                F.col("after_customer").alias("customer_id"),
                F.col("after_entry_date").alias("entry_date"),
                F.coalesce(F.col("after_gross"), F.lit(0)).cast("bigint").alias("gross"),
                F.coalesce(F.col("after_vat"), F.lit(0).cast(DECIMAL_TYPE)).alias("vat"),
                F.col("after_net").alias("net"), *also,
            )).alias("last"),
        )
    )
    return (latest.where(F.col("last.change_type") != "delete")
            .select("shipment_id", "last.customer_id", "last.entry_date", "last.gross",
                    F.col("last.vat").cast(DECIMAL_TYPE).alias("vat"),
                    F.col("last.net").cast(DECIMAL_TYPE).alias("net"),
                    F.col("last.offset").alias("last_offset"),
                    F.col("last.timestamp").alias("last_timestamp"),
                    F.col("changes").cast("bigint").alias("changes"), *(f"last.{column}" for column in also)))


def with_charges(records: DataFrame) -> DataFrame:
    """Raw records with ``charged``, the surcharge and freight of the after image as text."""
    message = F.from_json(F.col("value").cast("string"), CHARGE_SCHEMA, STRICT_JSON)
    return records.withColumn("charged", message["payload"]["after"])


def revenue_audit(assessed: DataFrame) -> DataFrame:
    """Current shipments whose net amount isn't the waybill's own charge before VAT.

    ``assessed`` keeps ``charged`` of :func:`with_charges`.  The charge is freight
    plus surcharge, and unknown without a readable freight; such shipments are
    listed too.  A shipment without VAT is overstated by the VAT inside its gross amount.
    """
    current = current_shipments(assessed, "charged", "after_has_vat").withColumns({
        "scale": F.expr("try_cast(charged.tong_cuoc_vnd.scale AS INT)"), "value": F.col("charged.tong_cuoc_vnd.value")})
    surcharge = F.expr(f"coalesce(try_cast(charged.phu_phi AS {DECIMAL_TYPE}), 0)")
    charge = (decode_variable_scale("scale", "value") + surcharge).cast(DECIMAL_TYPE)
    return (current.withColumn("charge", charge).where("charge IS NULL OR net != charge")
            .select("shipment_id", "customer_id", "entry_date", "gross", "vat", "net", "charge", (~F.col("after_has_vat")).alias("vat_missing"),
                    (F.col("net") - F.col("charge")).cast(DECIMAL_TYPE).alias("overstated")))


def shipment_history(assessed: DataFrame) -> DataFrame:
    """One row per version of a shipment: a run of records that leave the same state.

    Only records that change the state are numbered; each ends the version
    before it, and a delete begins none.  A shipment has a handful of records,
    so its window is small.
    """
    in_order = Window.partitionBy("shipment_id").orderBy("offset", "partition")
    state = F.when(F.col("change_type") != "delete", F.struct(
        F.col("after_customer").alias("customer_id"), F.col("after_entry_date").alias("entry_date"),
        F.coalesce("after_gross", F.lit(0)).cast("bigint").alias("gross"),
        F.coalesce("after_vat", F.lit(0)).cast(DECIMAL_TYPE).alias("vat"), F.col("after_net").alias("net")))
    return (_replayed(assessed)
            .select("shipment_id", "offset", "partition", "timestamp", state.alias("state"))
            .withColumn("previous", F.lag("state").over(in_order))
            .where(~F.col("state").eqNullSafe(F.col("previous")))
            .select("shipment_id", "state", F.count("state").over(in_order).cast("int").alias("version"),
                    F.col("offset").alias("from_offset"), F.col("timestamp").alias("valid_from"),
                    F.lead("offset").over(in_order).alias("to_offset"),
                    F.lead("timestamp").over(in_order).alias("valid_to"))
            .where(F.col("state").isNotNull())
            .select("shipment_id", "version", "state.*", "from_offset", "valid_from", "to_offset", "valid_to"))


def _accepted_updates(assessed: DataFrame) -> DataFrame:
    return accepted(assessed).where(F.col("change_type") == "update")


def key_changes(assessed: DataFrame) -> DataFrame:
    """Accepted updates that move a shipment to another customer or date."""
    moved = ((F.col("before_customer") != F.col("after_customer"))
             | (F.col("before_entry_date") != F.col("after_entry_date")))
    return (_accepted_updates(assessed).where(moved)
            .select("partition", "offset", "timestamp",
                    F.col("after_shipment_id").alias("shipment_id"),
                    F.col("before_customer").alias("old_customer_id"),
                    F.col("after_customer").alias("new_customer_id"),
                    F.col("before_entry_date").alias("old_entry_date"),
                    F.col("after_entry_date").alias("new_entry_date")))


def amount_changes(assessed: DataFrame) -> DataFrame:
    """Accepted updates whose net amount differs between the two images."""
    return (_accepted_updates(assessed)
            .where(F.col("before_net") != F.col("after_net"))
            .select("partition", "offset", "timestamp",
                    F.col("after_shipment_id").alias("shipment_id"),
                    F.col("before_net").alias("old_net"),
                    F.col("after_net").alias("new_net"),
                    (F.col("after_net") - F.col("before_net")).cast(DECIMAL_TYPE).alias("change")))


def drift_causes(assessed: DataFrame) -> DataFrame:
    """Records whose before image isn't what the shipment's previous record left.

    These make the summed report drift from the shipments: what a record retracts was
    never added, or what was added is never retracted.  A state is customer, entry date
    and net amount; there is none before the first record and after a delete.  A shipment
    has a handful of records, so its window is small.
    """
    def state(side: str) -> Column:
        return F.when(F.col(f"has_{side}"), F.struct(
            F.col(f"{side}_customer").alias("customer_id"), F.col(f"{side}_entry_date").alias("entry_date"),
            F.col(f"{side}_net").cast(DECIMAL_TYPE).alias("net")))

    in_order = Window.partitionBy("shipment_id").orderBy("offset", "partition")
    states = _replayed(assessed).select("shipment_id", "partition", "offset", "timestamp", state("before").alias("before"),
                                        state("after").alias("after"))
    followed = states.withColumns({"left": F.lag("after").over(in_order), "previous_offset": F.lag("offset").over(in_order)})
    return followed.where(~F.col("left").eqNullSafe(F.col("before"))).select(
        "partition", "offset", "timestamp", "shipment_id", "previous_offset",
        *(F.col(f"{s}.{c}").alias(f"{s}_{c}") for s in ("left", "before") for c in ("customer_id", "entry_date", "net")))
