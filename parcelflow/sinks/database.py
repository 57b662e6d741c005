"""Transactional writes of report deltas to a database through DB-API.

``TransactionalUpsertWriter`` is a Structured Streaming ``foreach`` writer:
Spark opens it once per partition and micro-batch (epoch) on an executor.
Each open gets one connection; rows are buffered as additive upserts and
executed as one statement batch in one transaction on close, together with
a row ``(query, epoch, partition)`` in a log table.  If that row already
exists the partition was committed before and nothing is applied, so a
replayed micro-batch changes nothing; any error rolls the whole partition
back.  ``connect`` is a picklable zero-argument factory returning a DB-API
connection (for example ``functools.partial(psycopg2.connect, dsn)``).
"""

from __future__ import annotations

from collections.abc import Callable

from parcelflow.functions.statements import validate_identifier

KEY_DDL = ("customer_id VARCHAR(36) NOT NULL, entry_date DATE NOT NULL, "
           "shipment_count BIGINT, net_revenue DECIMAL(38,6), "
           "PRIMARY KEY (customer_id, entry_date)")


def create_report_tables(connect: Callable, table: str, paramstyle: str = "qmark") -> None:
    """Create the keyed report table and the applied-partition log if absent."""
    t = validate_identifier(table)
    con = connect()
    try:
        cur = con.cursor()
        cur.execute(f"CREATE TABLE IF NOT EXISTS {t} ({KEY_DDL})")
        cur.execute(f"CREATE TABLE IF NOT EXISTS {t}_applied (query VARCHAR(200) NOT NULL, "
                    "epoch BIGINT NOT NULL, part BIGINT NOT NULL, PRIMARY KEY (query, epoch, part))")
        con.commit()
    finally:
        con.close()


class TransactionalUpsertWriter:
    """``writeStream.foreach`` target: one transaction per partition and epoch."""

    def __init__(self, connect: Callable, table: str, query_name: str,
                 paramstyle: str = "qmark"):
        self.connect = connect
        self.table = validate_identifier(table)
        self.query_name = query_name
        self.mark = "?" if paramstyle == "qmark" else "%s"
        self.rows: list[tuple] = []

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.partition_id, self.epoch_id = partition_id, epoch_id
        self.rows = []
        return True

    def process(self, row) -> None:
        self.rows.append((row["customer_id"], str(row["entry_date"]), int(row["shipment_count"]),
                          str(row["net_revenue"])))

    def close(self, error) -> None:
        if error is not None:
            raise error
        m, t = self.mark, self.table
        con = self.connect()
        try:
            cur = con.cursor()
            cur.execute(f"SELECT 1 FROM {t}_applied WHERE query = {m} AND epoch = {m} AND part = {m}",
                        (self.query_name, self.epoch_id, self.partition_id))
            if cur.fetchone() is None:
                cur.executemany(
                    f"INSERT INTO {t} (customer_id, entry_date, shipment_count, net_revenue) "
                    f"VALUES ({m}, {m}, {m}, {m}) ON CONFLICT (customer_id, entry_date) DO UPDATE SET "
                    f"shipment_count = {t}.shipment_count + EXCLUDED.shipment_count, "
                    f"net_revenue = {t}.net_revenue + EXCLUDED.net_revenue", self.rows)
                cur.execute(f"INSERT INTO {t}_applied (query, epoch, part) VALUES ({m}, {m}, {m})",
                            (self.query_name, self.epoch_id, self.partition_id))
            con.commit()
        except Exception:
            con.rollback()
            raise
        finally:
            con.close()
