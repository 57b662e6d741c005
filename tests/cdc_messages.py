"""Builders of made-up change-topic records for the tests."""

import base64
import datetime as dt
import json

TS0 = dt.datetime(2026, 1, 5, 0, 0, 0)


def vat(amount_cents: int, scale: int = 2) -> dict:
    n = amount_cents
    size = max(1, (n.bit_length() + 8) // 8)
    return {"scale": scale, "value": base64.b64encode(n.to_bytes(size, "big", signed=True)).decode()}


def image(customer="KH1", date="2026-01-03 10:00:00.000", gross=1000, vat_cents=10000, sid=1, **extra):
    img = {"id_phieugui": sid, "ma_khgui": customer, "ngay_nhap_may": date, "tong_tien": gross,
           "tong_vat": vat(vat_cents) if vat_cents is not None else None}
    img.update(extra)
    return img


def message(before=None, after=None, op=None, raw=None):
    if raw is not None:
        return raw if isinstance(raw, bytes) else raw.encode()
    payload = {"before": before, "after": after, "op": op, "source": {"db": "ops"}, "ts_ms": 1}
    return json.dumps({"payload": payload}).encode()


def record(value, partition=0, offset=0, minutes=0, topic="t"):
    return (b'{"id": 1}', value, topic, partition, offset,
            TS0 + dt.timedelta(minutes=minutes), 0)


RECORD_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                 "timestamp timestamp, timestampType int")
