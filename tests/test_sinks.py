"""Batches of sums, database writes and statement export."""

import datetime as dt
import sqlite3
from decimal import Decimal

from pyspark.sql import functions as F
from parcelflow.sinks.batches import PARTS, BatchTable, add_sums

import pytest

SCHEMA = "customer_id string, entry_date date, shipment_count bigint, net_revenue decimal(38,6)"


def totals(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, entry_date string, shipment_count bigint, "
                                       "net_revenue decimal(38,6)")


def test_batches_add_up_whatever_is_replayed(spark, scratch):
    day = dt.date(2026, 1, 1)
    table = BatchTable(spark, f"{scratch}/t", ["customer_id", "entry_date"], ["shipment_count", "net_revenue"], SCHEMA)
    table.create(spark.createDataFrame([("A", day, 2, Decimal("10")), ("B", day, 1, None)], SCHEMA))
    for batch in range(8):
        sums = spark.createDataFrame([(c, day, 1, Decimal("0.5")) for c in ("A", "B", f"C{batch}")], SCHEMA)
        for _ in range(2):  # every batch runs twice
            add_sums(table, sums, "one", batch, summary_every=3)
    add_sums(table, spark.createDataFrame([("A", day, -4, Decimal("-1"))], SCHEMA), "another query", 0)
    got = {r.customer_id: (r.shipment_count, r.net_revenue) for r in table.sums().collect()}
    assert got == {"A": (6, Decimal("13")), "B": (9, None), **{f"C{i}": (1, Decimal("0.5")) for i in range(8)}}
    # a summary of batches 0 to 5 stands for them
    assert sorted(map(tuple, table.batches().select(*PARTS).distinct().collect())) == [
        ("another query", 0, 0), ("initial", 0, 0), ("one", 0, 5), ("one", 6, 6), ("one", 7, 7)]


def test_totals_give_way_to_later_ones(spark, scratch):
    table = BatchTable(spark, f"{scratch}/t", ["k"], ["n"], "k string, n bigint").create()
    assert table.latest().count() == table.sums().count() == 0
    table.write(spark.createDataFrame([("a", 5), ("b", 1)], "k string, n bigint"), "q", 0)
    table.write(spark.createDataFrame([("a", 3)], "k string, n bigint"), "q", 1)
    assert sorted(map(tuple, table.latest().collect())) == [("a", 3), ("b", 1)]
    assert list(map(tuple, table.last_batch().collect())) == [("a", 3)]
