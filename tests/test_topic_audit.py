"""Topic audits on made-up records against brute-force statements."""

import datetime as dt
import random

from parcelflow.operators import topic_audit

from tests.cdc_messages import RECORD_SCHEMA, record


def test_late_records_across_blocks(spark):
    rnd = random.Random(7)
    base = dt.datetime(2026, 1, 5)
    # Made-up positions with jittered times; some read twice.
    rows = []
    for part in range(3):
        for off in range(40):
            t = base + dt.timedelta(minutes=off * 3 + rnd.choice([0, 0, 0, -12, -30, 4]))
            rows.append((b"k", b"v", "t", part, off, t, 0))
    rows += rows[::7]
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    got = sorted((r.partition, r.offset, r.lateness_micros)
                 for r in topic_audit.late_records(df, block=4).collect())
    want = []
    by_part = {}
    for _, _, _, part, off, t, _ in sorted(set(rows), key=lambda r: (r[3], r[4])):
        earlier = by_part.setdefault(part, [])
        if earlier:
            lag = (max(earlier) - t) // dt.timedelta(microseconds=1)
            if lag > 5 * 60 * 1_000_000:
                want.append((part, off, lag))
        earlier.append(t)
    assert want and got == sorted(want)


def test_field_profile_counts_repeated_names_once_per_type(spark):
    # Made-up messages: a name twice in one image, an escaped name, an object that repeats a name inside.
    texts = ['{"payload":{"before":null,"after":{"a":1,"a":2,"a":"x","\\u0062":null,"c":{"q":1,"q":2}}}}',
             '{"payload":{"before":{"a":1.5,"A":true},"after":{"b ":[1],"a":"5"}}}', '{"payload":{"before":"text","after":{}}}',
             '{"payload":{"after":{"a":1}}} trailing']
    recs = spark.createDataFrame([record(t.encode(), offset=i, minutes=i) for i, t in enumerate(texts)], RECORD_SCHEMA)
    before = spark.conf.get("spark.sql.variant.allowDuplicateKeys")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    try:
        rows = topic_audit.field_profile(recs).collect()
    finally:
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", before)
    assert {(r.field, r.json_type): r.images for r in rows} == {
        ("a", "number"): 2, ("a", "string"): 2, ("b", "null"): 1, ("c", "object"): 1, ("A", "boolean"): 1, ("b ", "array"): 1}
    assert {r.all_images for r in rows} == {4}
    assert {(r.first_timestamp.minute, r.last_timestamp.minute) for r in rows if (r.field, r.json_type) == ("a", "number")} == {(0, 1)}
