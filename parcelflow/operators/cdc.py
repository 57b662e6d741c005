"""Change-data-capture records of waybills into signed report rows.

A topic record carries a JSON envelope ``{"payload": {"before", "after",
"op", ...}}``.  Only the four report fields (and the shipment id) of each
row image are parsed, against a fixed narrow schema, so the rest of the
message is skipped by the JSON reader.

Pipeline, one step per function:

    parse_records     bytes -> typed images, ``parsed`` flag
    distinct_records  one row per (topic, partition, offset); read-twice
                      copies are identical rows, so any survivor is right
    assess_changes    change type, op agreement, entry dates, decoded VAT,
                      net amounts and the first reject reason
    signed_deltas     insert +1/+net, delete -1/-net, update retracts the
                      old image and adds the new one, each under its own key
    revenue_report    sums per (day window of record time, customer, date)

The same functions accept a bounded table or a streaming DataFrame.
De-duplication is done after parsing, on narrow rows, so the shuffle that
removes read-twice copies moves a few dozen bytes per record instead of the
whole message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.functions.dates import entry_date_sql
from parcelflow.functions.decimals import (DECIMAL_TYPE, decode_variable_scale,
                                           decode_variable_scale_sql, is_padded_base64_sql)
from parcelflow.operators.common import computed_once

POSITION = ["topic", "partition", "offset"]

# The report fields of one row image, as text: a field of another type than expected costs
# its own value, not the record.  Every other image field is skipped.
IMAGE_TYPE = (
    "struct<id_phieugui:string,ma_khgui:string,ngay_nhap_may:string,tong_tien:string,"
    "tong_vat:struct<scale:string,value:string>>"
)
# Each value is read as the only item of a list that another member follows, so that whatever trails
# the JSON document breaks the list, adds to it or hides the member.
ENVELOPE_SCHEMA = (
    f"message array<struct<payload:struct<before:{IMAGE_TYPE},after:{IMAGE_TYPE},op:string>>>, whole string"
)
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

SIDES = ("before", "after")

# What reports and rejects need from an assessed record.
ASSESSED_SCHEMA = (
    "partition int, offset bigint, timestamp timestamp, reason string, change_type string, has_before boolean, has_after boolean, "
    f"before_customer string, before_entry_date string, before_net {DECIMAL_TYPE}, "
    f"after_customer string, after_entry_date string, after_net {DECIMAL_TYPE}"
)
ASSESSED_COLUMNS = [column.split()[0] for column in ASSESSED_SCHEMA.split(", ")]


def parse_records(records: DataFrame, *also: str) -> DataFrame:
    """Parse each record's value into the images' report fields; columns named in ``also`` are kept.

    ``parsed`` is true when the value is UTF-8 JSON with an object at
    ``payload``.  Per side: ``has_<side>`` (image is an object),
    ``<side>_shipment_id``, ``<side>_customer``, ``<side>_entry_text``,
    ``<side>_gross`` (exact, fractions included), ``<side>_has_vat`` (VAT is an object), ``<side>_vat_scale``,
    ``<side>_vat_value``, ``<side>_vat_odd`` (VAT is neither an object nor
    null).  Numbers may be sent as text; what is no number is null.  Tombstones (null values) are kept with
    ``tombstone`` true and ``parsed`` false.
    """
    text = F.col("value").cast("string")
    wrapped = F.concat(F.lit('{"message":['), text, F.lit('],"whole":true}'))
    staged = records.select(
        *POSITION, "timestamp", *also,
        F.col("value").isNull().alias("tombstone"),
        text.alias("_text"),
        F.from_json(wrapped, ENVELOPE_SCHEMA, STRICT_JSON).alias("_env"),
        # only a bracket of its own lets a text close the list and open another
        (~F.contains(text, F.lit("]")) | (F.array_size(F.json_object_keys(wrapped)) == 2)).alias("_alone"),
    )
    parsed = ("(coalesce(_env.whole = 'true' AND size(_env.message) = 1 AND _alone, false) "
              "AND get(_env.message, 0).payload IS NOT NULL AND is_valid_utf8(_text))")
    exprs = [*POSITION, "timestamp", *also, "tombstone", f"{parsed} AS parsed",
             f"CASE WHEN {parsed} THEN get(_env.message, 0).payload.op END AS op"]
    for side in SIDES:
        img = f"get(_env.message, 0).payload.{side}"
        present = f"({parsed} AND {img} IS NOT NULL)"
        exprs += [
            f"{present} AS has_{side}",
            f"CASE WHEN {present} THEN try_cast({img}.id_phieugui AS BIGINT) END AS {side}_shipment_id",
            f"CASE WHEN {present} THEN {img}.ma_khgui END AS {side}_customer",
            f"CASE WHEN {present} THEN {img}.ngay_nhap_may END AS {side}_entry_text",
            f"CASE WHEN {present} THEN try_cast({img}.tong_tien AS {DECIMAL_TYPE}) END AS {side}_gross",
            f"({present} AND {img}.tong_vat IS NOT NULL) AS {side}_has_vat",
            f"CASE WHEN {present} THEN try_cast({img}.tong_vat.scale AS INT) END AS {side}_vat_scale",
            f"CASE WHEN {present} THEN {img}.tong_vat.value END AS {side}_vat_value",
            f"CASE WHEN {present} AND {img}.tong_vat IS NULL "
            f"THEN get_json_object(_text, '$.payload.{side}.tong_vat') IS NOT NULL ELSE false END "
            f"AS {side}_vat_odd",
        ]
    return staged.selectExpr(*exprs)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Rows sharing a position are copies of one record, so their parsed rows
    are equal too and a hash-based ``distinct`` on the narrow parsed row
    keeps exactly one of them, without sorting.
    """
    return df.distinct()


CHANGE_TYPE_SQL = ("CASE WHEN has_before AND has_after THEN 'update' WHEN has_after THEN 'insert' "
                   "WHEN has_before THEN 'delete' END")
OP_AGREES_SQL = ("coalesce(op IS NULL OR (op IN ('c', 'r') AND change_type = 'insert') "
                 "OR (op = 'u' AND change_type = 'update') OR (op = 'd' AND change_type = 'delete'), "
                 "false)")


def classify_changes(parsed: DataFrame) -> DataFrame:
    """Add ``change_type`` (insert, update, delete or null) and ``op_agrees``.

    The images decide the type; ``op_agrees`` is true when op is null or
    names the same change (c or r for insert, u for update, d for delete).
    """
    return (parsed.select("*", F.expr(CHANGE_TYPE_SQL).alias("change_type"))
            .select("*", F.expr(OP_AGREES_SQL).alias("op_agrees")))


def _vat_usable_sql(side: str) -> str:
    return (f"(NOT ({side}_has_vat OR {side}_vat_odd) OR ({side}_vat_scale IS NOT NULL "
            f"AND coalesce({is_padded_base64_sql(f'{side}_vat_value')}, false)))")


def _either_sql(test) -> str:
    return f"((has_before AND {test('before')}) OR (has_after AND {test('after')}))"


def assess_changes(parsed: DataFrame, vat_encoding: str = "base64",
                   keep_tombstones: bool = False) -> DataFrame:
    """Classify records, decode their amounts and name the first reject reason.

    Reasons, first that applies: bad_json, no_image, op_mismatch,
    bad_customer, bad_date, bad_vat (base64 encoding only).  Per side it adds
    ``<side>_entry_date`` (yyyy-MM-dd), ``<side>_vat`` and ``<side>_net``
    (DECIMAL(38,6); missing amount or VAT count as 0).  Tombstones are
    dropped, or kept with a null reason when ``keep_tombstones`` is set.
    """
    df = classify_changes(parsed if keep_tombstones else parsed.where(~F.col("tombstone")))
    derived = []
    for side in SIDES:
        derived += [
            f"{entry_date_sql(f'{side}_entry_text')} AS {side}_entry_date",
            f"{decode_variable_scale_sql(f'{side}_vat_scale', f'{side}_vat_value', vat_encoding)} "
            f"AS {side}_vat",
        ]
    df = df.selectExpr("*", *derived)
    nets = [f"CAST(coalesce({side}_gross, CAST(0 AS {DECIMAL_TYPE})) "
            f"- coalesce({side}_vat, CAST(0 AS {DECIMAL_TYPE})) AS {DECIMAL_TYPE}) AS {side}_net"
            for side in SIDES]
    vat_rule = (f"WHEN {_either_sql(lambda s: 'NOT ' + _vat_usable_sql(s))} THEN 'bad_vat' "
                if vat_encoding == "base64" else "")
    reason = (
        "CASE WHEN tombstone THEN CAST(NULL AS STRING) "
        "WHEN NOT parsed THEN 'bad_json' "
        "WHEN change_type IS NULL THEN 'no_image' "
        "WHEN NOT op_agrees THEN 'op_mismatch' "
        f"WHEN {_either_sql(lambda s: f'{s}_customer IS NULL')} THEN 'bad_customer' "
        f"WHEN {_either_sql(lambda s: f'{s}_entry_date IS NULL')} THEN 'bad_date' "
        f"{vat_rule}END AS reason"
    )
    return computed_once(df.selectExpr("*", *nets, reason))


def rejects(assessed: DataFrame) -> DataFrame:
    """``partition, offset, timestamp, reason`` of every rejected record."""
    return (assessed.where(F.col("reason").isNotNull())
            .select("partition", "offset", "timestamp", "reason"))


def accepted(assessed: DataFrame) -> DataFrame:
    return assessed.where(F.col("reason").isNull())


def signed_deltas(assessed: DataFrame, updates: str = "retract_and_add", *also: str) -> DataFrame:
    """Additive rows of accepted records; columns named in ``also`` are kept.

    ``updates="retract_and_add"`` (default): an update gives -1/-net of the
    before image and +1/+net of the after image.  ``updates="after_only"``
    reproduces the legacy numbers: one row of weight 0 and +net of the after
    image.  Columns: customer_id, entry_date, weight, net, timestamp,
    partition, offset.
    """
    if updates not in ("retract_and_add", "after_only"):
        raise ValueError(f"unknown update handling: {updates!r}")
    after_only = updates == "after_only"
    retract_when = "has_before AND change_type <> 'update'" if after_only else "has_before"
    add_weight = "CASE WHEN change_type = 'update' THEN 0 ELSE 1 END" if after_only else "1"
    rows = (
        "filter(array("
        f"CASE WHEN {retract_when} THEN named_struct('customer_id', before_customer, "
        "'entry_date', before_entry_date, 'weight', -1, "
        f"'net', CAST(-before_net AS {DECIMAL_TYPE})) END, "
        "CASE WHEN has_after THEN named_struct('customer_id', after_customer, "
        f"'entry_date', after_entry_date, 'weight', {add_weight}, "
        f"'net', CAST(after_net AS {DECIMAL_TYPE})) END"
        "), r -> r IS NOT NULL)"
    )
    return (accepted(assessed)
            .select("timestamp", "partition", "offset", *also, F.inline(F.expr(rows)))
            .select("customer_id", "entry_date", F.col("weight").cast("int").alias("weight"),
                    "net", "timestamp", "partition", "offset", *also))


def day_window(ts: Column, utc_offset_minutes: int = 0) -> Column:
    """Tumbling one-day window of ``ts`` starting at local midnight.

    Local midnight at UTC+h is (24 - h) hours after UTC midnight.
    """
    start = (-utc_offset_minutes) % (24 * 60)
    return F.window(ts, "1 day", "1 day", f"{start} minutes")


def revenue_report(deltas: DataFrame, utc_offset_minutes: int = 0, *also: str) -> DataFrame:
    """Shipment count and net revenue per day window, customer and entry date, and per columns named in ``also``.

    Groups that net to zero stay.  Partial aggregation runs before the
    shuffle, so a customer holding a large share of the rows sends one
    partial row per task and group.
    """
    return (
        deltas.groupBy(*also, day_window(F.col("timestamp"), utc_offset_minutes).alias("window"),
                       "customer_id", "entry_date")
        .agg(F.sum("weight").cast("bigint").alias("shipment_count"),
             F.sum("net").cast(DECIMAL_TYPE).alias("net_revenue"))
        .select(*also, F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"),
                "customer_id", "entry_date", "shipment_count", "net_revenue")
    )


def customer_daily_totals(deltas: DataFrame) -> DataFrame:
    """Net count and revenue per (customer_id, entry_date) over all time."""
    return (deltas.groupBy("customer_id", "entry_date")
            .agg(F.sum("weight").cast("bigint").alias("shipment_count"),
                 F.sum("net").cast(DECIMAL_TYPE).alias("net_revenue")))


def decoded_decimals(parsed: DataFrame, encoding: str = "base64") -> DataFrame:
    """One row per image whose VAT is an object: scale, value and decoded vat."""
    sides = F.array(*[
        F.when(F.col(f"{s}_has_vat"), F.struct(
            F.lit(s).alias("side"),
            F.col(f"{s}_vat_scale").alias("scale"),
            F.col(f"{s}_vat_value").alias("value"),
        )) for s in SIDES
    ])
    return (parsed.where(F.col("parsed"))
            .select("partition", "offset", F.inline(F.filter(sides, lambda r: r.isNotNull())))
            .withColumn("vat", decode_variable_scale("scale", "value", encoding)))


def envelope_columns(parsed: DataFrame) -> DataFrame:
    """The published columns of non-tombstone records.

    When a record does not parse, every parsed field is null, the image
    flags included.
    """
    cols = ["partition", "offset", "timestamp", "parsed", "op"]
    for s in SIDES:
        cols += [F.when(F.col("parsed"), F.col(f"has_{s}")).alias(f"has_{s}"),
                 F.col(f"{s}_customer"),
                 F.col(f"{s}_entry_text"),
                 F.expr(f"CASE WHEN {s}_gross = floor({s}_gross) THEN try_cast({s}_gross AS BIGINT) END AS {s}_gross"),
                 F.col(f"{s}_vat_scale"),
                 F.col(f"{s}_vat_value")]
    return parsed.where(~F.col("tombstone")).select(*cols)
