import decimal
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
import base64

from pyspark.sql import functions as F

from parcelflow.functions.decimals import decode_variable_scale

CASES = [
    ("C7g=", 0, Decimal("3000")), ("Yag=", 0, Decimal("25000")), ("a=", 0, None),
    ("/w==", 0, Decimal("-1")), ("AIA=", 0, Decimal("128")), ("gA==", 2, Decimal("-1.28")),
    ("MDk=", 2, Decimal("123.45")), ("BQ==", -2, Decimal("500")),
    ("AIAAAAAAAAAA", 3, Decimal("9223372036854775.808")),
    ("wAAAAAAAAAAA", 6, Decimal("-1180591620717411.303424")), ("", 0, None), ("C7g=", None, None),
    ("C7g", 0, None),
]


def decode(spark, rows, encoding="base64"):
    df = spark.createDataFrame(rows, "value string, scale int")
    return [r.vat for r in df.select(decode_variable_scale("scale", "value", encoding)
                                     .alias("vat")).collect()]


def test_examples(spark):
    got = decode(spark, [(v, s) for v, s, _ in CASES])
    assert got == [w if w is None else w.quantize(Decimal("0.000001")) for _, _, w in CASES]


def test_raw_encoding(spark):
    assert decode(spark, [("C7g=", 0), ("a=", 0), ("", 0)], "raw") == [
        Decimal("1127704381.000000"), Decimal("24893.000000"), None]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.binary(min_size=1, max_size=15), st.integers(-3, 8)),
                min_size=1, max_size=20))
def test_agrees_with_int_from_bytes(spark, items):
    rows = [(base64.b64encode(b).decode(), s) for b, s in items]
    got = decode(spark, rows)
    wide = decimal.Context(prec=100)
    for (b, s), value in zip(items, got):
        n = int.from_bytes(b, "big", signed=True)
        exact = Decimal(n).scaleb(-s, context=wide)
        want = exact.quantize(Decimal("0.000001"), rounding=decimal.ROUND_HALF_UP, context=wide)
        if abs(want) >= Decimal(10) ** 32:
            assert value is None
        else:
            assert value == want


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(-10 ** 60, 10 ** 60), min_size=10, max_size=10))
def test_long_integers(spark, numbers):
    rows = [(base64.b64encode(n.to_bytes(27, "big", signed=True)).decode(), 30) for n in numbers]
    wide = decimal.Context(prec=100)
    assert decode(spark, rows) == [Decimal(n).scaleb(-30, context=wide).quantize(
        Decimal("0.000001"), rounding=decimal.ROUND_HALF_UP, context=wide) for n in numbers]


def test_scale_counts_before_the_limit(spark):
    long = base64.b64encode((10 ** 39).to_bytes(17, "big", signed=True)).decode()
    below = base64.b64encode((-10 ** 39).to_bytes(17, "big", signed=True)).decode()
    assert decode(spark, [(long, 10), (below, 10), (long, 0), ("AQ==", -2 ** 31), ("AQ==", 2 ** 31 - 1)]) == [
        Decimal(10) ** 29, -Decimal(10) ** 29, None, None, Decimal(0)]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-2**600, 2**600), st.integers(0, 12), st.integers(-40, 220)), min_size=1, max_size=20))
def test_long_numbers_decode_if_the_result_fits(spark, items):
    items = [*items, (10**70, 0, 50), (-10**70, 3, 50), (5, 300, 0), (-1, 300, 2**31 - 1), (1, 300, -2**31), (2**2000, 0, 600)]
    got = decode(spark, [(base64.b64encode(n.to_bytes(n.bit_length() // 8 + 1 + pad, "big", signed=True)).decode(), s) for n, pad, s in items])
    wide = decimal.Context(prec=1000)
    for (n, _, s), value in zip(items, got):
        exact = Decimal(n).scaleb(-max(min(s, 900), -900), context=wide)
        if abs(exact) >= Decimal(10) ** 32 - 1:
            assert value is None
        else:
            assert value == exact.quantize(Decimal("0.000001"), rounding=decimal.ROUND_HALF_UP, context=wide)
