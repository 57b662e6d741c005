"""Random change histories against a brute-force computation of the totals."""

import random
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from parcelflow.operators import cdc
from parcelflow.plans.revenue import assessed_records

from tests.cdc_messages import RECORD_SCHEMA, image, message, record

CUSTOMERS = ["A", "B", "b", "C'1", "D "]
DATES = ["2026-01-01", "2026-01-02 08:00:00.000", "2026-01-03"]

history = st.lists(
    st.tuples(
        st.lists(st.tuples(st.sampled_from(CUSTOMERS), st.sampled_from(DATES),
                           st.integers(-10**6, 10**7), st.integers(0, 10**7)),
                 min_size=1, max_size=4),
        st.booleans()),
    min_size=1, max_size=6)


def net(gross, vat_cents):
    return Decimal(gross) - Decimal(vat_cents) / 100


@settings(max_examples=12, deadline=None)
@given(history, st.randoms(use_true_random=False))
def test_totals_match_brute_force(spark, shipments, rnd):
    recs, offset, expected, live = [], 0, {}, {}
    for sid, (images, deleted) in enumerate(shipments, start=1):
        previous = None
        for customer, date, gross, vat_cents in images:
            img = image(customer=customer, date=date, gross=gross, vat_cents=vat_cents, sid=sid)
            op = "c" if previous is None else "u"
            recs.append(record(message(before=previous and previous[0], after=img, op=op),
                               partition=sid % 3, offset=offset, minutes=offset))
            offset += 1
            if previous is not None:
                key = (previous[1], previous[2][:10])
                n, r = expected.get(key, (0, Decimal(0)))
                expected[key] = (n - 1, r - previous[3])
            key = (customer, date[:10])
            n, r = expected.get(key, (0, Decimal(0)))
            expected[key] = (n + 1, r + net(gross, vat_cents))
            previous = (img, customer, date, net(gross, vat_cents))
        if deleted:
            recs.append(record(message(before=previous[0], op="d"), partition=sid % 3,
                               offset=offset, minutes=offset))
            offset += 1
            key = (previous[1], previous[2][:10])
            n, r = expected.get(key, (0, Decimal(0)))
            expected[key] = (n - 1, r - previous[3])
        else:
            key = (previous[1], previous[2][:10])
            n, r = live.get(key, (0, Decimal(0)))
            live[key] = (n + 1, r + previous[3])
    # Made-up records arrive in any order and some are read twice.
    rnd.shuffle(recs)
    recs += recs[: len(recs) // 3]
    df = spark.createDataFrame(recs, RECORD_SCHEMA)
    got = {(r.customer_id, r.entry_date): (r.shipment_count, r.net_revenue)
           for r in cdc.customer_daily_totals(cdc.signed_deltas(assessed_records(df))).collect()}
    assert got == expected
    # Retractions telescope: the totals are the live shipments' final images.
    assert {k: v for k, v in got.items() if v != (0, Decimal(0))} == {
        k: v for k, v in live.items() if v != (0, Decimal(0))}
