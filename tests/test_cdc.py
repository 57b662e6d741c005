"""Change records into signed rows, rejects and reports, on made-up messages."""

from decimal import Decimal

from pyspark.sql import functions as F

from parcelflow.operators import cdc, shipments
from parcelflow.plans.revenue import assessed_records, parsed_records

from tests.cdc_messages import RECORD_SCHEMA, image, message, record, vat


def topic(spark, records):
    return spark.createDataFrame(records, RECORD_SCHEMA)


def test_insert_update_delete_and_rejects(spark):
    # Made-up topic content, including malformed records.
    recs = [
        record(message(after=image(gross=1000, vat_cents=10000), op="c"), offset=0),
        record(message(before=image(gross=1000, vat_cents=10000),
                       after=image(customer="KH2", gross=2200, vat_cents=20000), op="u"),
               offset=1, minutes=60 * 24),
        record(message(before=image(customer="KH2", gross=2200, vat_cents=20000), op="d"),
               offset=2, minutes=60 * 48),
        record(None, offset=3),                                     # tombstone
        record(message(raw='{"payload":{"after":'), offset=4),     # truncated
        record(message(raw=b"\xff\xfe{}"), offset=5),              # not UTF-8
        record(message(raw='{"payload":null}'), offset=6),
        record(message(op="c"), offset=7),                           # no image
        record(message(after=image(), op="u"), offset=8),            # op mismatch
        record(message(after=image(customer=None), op="c"), offset=9),
        record(message(after=image(date="2026-02-30"), op="c"), offset=10),
        record(message(after=image(date="03/01/2026"), op="c"), offset=11),
        record(message(after=image(vat_cents=None, tong_vat={"scale": 0, "value": "a="}), op="c"),
               offset=12),
        record(message(after=image(customer="O'Brien ", date="2026-01-04", gross=None,
                                   vat_cents=None), op="r"), offset=13),
        record(message(after=image(gross=1000, vat_cents=10000), op="c"), offset=0),  # read twice
    ]
    assessed = assessed_records(topic(spark, recs))
    reasons = {r.offset: r.reason for r in cdc.rejects(assessed).collect()}
    assert reasons == {4: "bad_json", 5: "bad_json", 6: "bad_json", 7: "no_image",
                       8: "op_mismatch", 9: "bad_customer", 10: "bad_date", 11: "bad_date",
                       12: "bad_vat"}
    deltas = sorted((r.customer_id, r.entry_date, r.weight, r.net, r.offset)
                    for r in cdc.signed_deltas(assessed).collect())
    assert deltas == sorted([
        ("KH1", "2026-01-03", 1, Decimal("900.000000"), 0),
        ("KH1", "2026-01-03", -1, Decimal("-900.000000"), 1),
        ("KH2", "2026-01-03", 1, Decimal("2000.000000"), 1),
        ("KH2", "2026-01-03", -1, Decimal("-2000.000000"), 2),
        ("O'Brien ", "2026-01-04", 1, Decimal("0E-6"), 13),
    ])
    report = {(r.window_start.day, r.customer_id): (r.shipment_count, r.net_revenue)
              for r in cdc.revenue_report(cdc.signed_deltas(assessed)).collect()}
    assert report[(5, "KH1")] == (1, Decimal("900.000000"))
    assert report[(6, "KH1")] == (-1, Decimal("-900.000000"))
    assert report[(7, "KH2")] == (-1, Decimal("-2000.000000"))
    totals = {(r.customer_id): (r.shipment_count, r.net_revenue)
              for r in cdc.customer_daily_totals(cdc.signed_deltas(assessed)).collect()}
    assert totals["KH1"] == (0, Decimal("0E-6")) and totals["KH2"] == (0, Decimal("0E-6"))
    current = shipments.current_shipments(assessed).collect()
    # all images share shipment id 1: four accepted records, the last (offset 13) wins
    assert [(r.shipment_id, r.customer_id, r.changes) for r in current] == [(1, "O'Brien ", 4)]


def test_record_and_reversal_cancel_and_order_does_not_matter(spark):
    img = image(customer="X", gross=5000, vat_cents=45000)
    recs = [record(message(after=img, op="c"), offset=10, minutes=5),
            record(message(before=img, op="d"), offset=11, minutes=1)]
    deltas = cdc.signed_deltas(assessed_records(topic(spark, recs)))
    totals = cdc.customer_daily_totals(deltas).collect()
    assert [(r.shipment_count, r.net_revenue) for r in totals] == [(0, Decimal("0E-6"))]
    one = cdc.revenue_report(deltas).orderBy("window_start").collect()
    two = cdc.revenue_report(cdc.signed_deltas(assessed_records(
        topic(spark, list(reversed(recs)))))).orderBy("window_start").collect()
    assert one == two


def test_compat_options(spark):
    recs = [record(message(before=image(gross=33000, vat_cents=None, tong_vat={"scale": 0, "value": "C7g="}),
                           after=image(gross=33000, vat_cents=None, tong_vat={"scale": 0, "value": "C7g="}),
                           op="u"))]
    assessed = assessed_records(topic(spark, recs), vat_encoding="raw")
    rows = cdc.signed_deltas(assessed, updates="after_only").collect()
    assert [(r.weight, r.net) for r in rows] == [(0, Decimal("-1127671381.000000"))]


def test_local_day_windows(spark):
    recs = [record(message(after=image(), op="c"), minutes=60 * 18)]   # 18:00 UTC = 01:00 +07
    deltas = cdc.signed_deltas(assessed_records(topic(spark, recs)))
    row = cdc.revenue_report(deltas, utc_offset_minutes=7 * 60).first()
    assert (row.window_start.hour, row.window_start.day) == (17, 5)
    assert (row.window_end - row.window_start).days == 1


def test_transforms_use_no_python_evaluation(spark):
    recs = [record(message(after=image(), op="c"))]
    plan = cdc.revenue_report(cdc.signed_deltas(assessed_records(topic(spark, recs))))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in text and "ArrowEval" not in text


def test_only_whole_json_documents_parse(spark):
    # Made-up messages: odd but valid JSON is read, anything else is refused.
    good = message(after=image(gross=5, vat_cents=0), op="c").decode()
    vat_text = good[good.index('"tong_vat": ') + 12:good.index("}", good.index('"tong_vat": ')) + 1]
    cases = [
        (good, None), (f"  {good}\n", None), (f"{good} x", "bad_json"), (good + good, "bad_json"),
        (f"{good},{good}", "bad_json"), (good + ',"x":1', "bad_json"), (good + '],"x":[1', "bad_json"), (good + '],"whole":[1', "bad_json"),
        (good.replace('"tong_tien": 5', '"noi_dung": ["],[", {}], "tong_tien": 5'), None),
        (good + "]", "bad_json"), (good + "}", "bad_json"), (good[:-1], "bad_json"),
        (f"[{good}]", "bad_json"), (good.replace('"', "'"), "bad_json"), ("", "bad_json"), ("null", "bad_json"),
        ('{"payload": "text"}', "bad_json"), ('{"payload": []}', "bad_json"), ('{"payload": {}}', "no_image"),
        (good.replace('"tong_tien": 5', '"tong_tien": NaN'), "bad_json"),
        (good.replace('"tong_tien": 5', '"tong_tien": "5"'), None),
        (good.replace('"tong_tien": 5', '"tong_tien": 5.0'), None),
        (good.replace('"id_phieugui": 1', '"id_phieugui": "one"'), None),
        (good.replace('"before": null', '"before": "text"'), None),
        (good.replace(vat_text, '"text"'), "bad_vat"), (good.replace(vat_text, "7"), "bad_vat"),
        (good.replace(vat_text, "null"), None), (good.replace(vat_text, "{}"), "bad_vat"),
    ]
    rows = assessed_records(topic(spark, [record(text.encode(), offset=n) for n, (text, _) in enumerate(cases)])).collect()
    assert {cases[r.offset][0]: r.reason for r in rows} == dict(cases)
    assert {r.after_net for r in rows if r.reason is None} == {Decimal(5)}


def test_messages_are_parsed_once(spark):
    plan = cdc.signed_deltas(assessed_records(topic(spark, [record(message(after=image(), op="c"))])))
    assert plan._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_fractions_of_an_amount_count(spark):
    recs = spark.createDataFrame([record(message(after=image(gross=10.75, vat_cents=0), op="c"))], RECORD_SCHEMA)
    parsed = cdc.parse_records(recs)
    assert cdc.signed_deltas(cdc.assess_changes(parsed)).first().net == Decimal("10.75")
    assert cdc.envelope_columns(parsed).first().after_gross is None


def test_impossible_times_are_rejected(spark):
    # made-up entry times
    times = {"2026-01-01 23:59:59.999": None, "2026-01-01 99:99:99.999": "bad_date", "2026-01-01 24:00:00.000": "bad_date",
             "2026-01-01 10:60:00.000": "bad_date", "2026-01-01": None}
    recs = [record(message(after=image(date=t), op="c"), offset=i) for i, t in enumerate(times)]
    assessed = cdc.assess_changes(cdc.parse_records(spark.createDataFrame(recs, RECORD_SCHEMA)))
    assert [r.reason for r in assessed.orderBy("offset").collect()] == list(times.values())


def test_revenue_audit_compares_with_the_waybills_charge(spark):
    # made-up waybills of 33,000 with VAT of 3,000, freight of 25,000 and a surcharge of 5,000
    agrees = {"gross": 33000, "vat_cents": 300000, "tong_cuoc_vnd": vat(2500000), "phu_phi": 5000}
    cases = [agrees, agrees | {"vat_cents": None}, agrees | {"phu_phi": None}, agrees | {"tong_cuoc_vnd": None},
             agrees | {"tong_cuoc_vnd": {"scale": 2, "value": "?"}}, agrees | {"gross": 30000}]
    recs = [record(message(after=image(sid=n, **case), op="c"), offset=n) for n, case in enumerate(cases)]
    # a shipment that disagreed and was corrected, one that was deleted, and a copy of a record
    recs += [record(message(before=image(sid=5, **cases[5]), after=image(sid=5, **agrees), op="u"), offset=9),
             record(message(before=image(sid=4, **cases[4]), op="d"), offset=10), recs[1]]
    assessed = cdc.assess_changes(parsed_records(shipments.with_charges(topic(spark, recs)), "charged"))
    found = {r.shipment_id: (r.charge, r.vat_missing, r.overstated) for r in shipments.revenue_audit(assessed).collect()}
    assert found == {1: (30000, True, 3000), 2: (25000, False, 5000), 3: (None, False, None)}
