import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st
import pyarrow as pa
from pyspark.sql import functions as F

from parcelflow.llm.infilling import infill, infill_digests, pieces

UNIT = re.compile("[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def one_by_one(doc_id, text):
    """The same rules for one text, in plain Python."""
    text, digest = text or "", hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    units = UNIT.findall(text)
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


# Texts made up for the test: white space of all kinds, marks and near-marks, other scripts.
ODD = ["", None, " ", "\n\t ", "one", " one", "one ", "one  two\tthree\r\n four ", "has <P> in it", "almost <P < S> <M", "ends <",
       "ăn cơm chưa ? 😀 x", "\x00 zero\x1f", "a\x85b\x0bc", "word " * 5000, "x" * 100_000]


def test_equals_one_by_one(spark):
    rows = [(i, ODD[i % len(ODD)]) for i in range(20 * len(ODD))] + [(None, "no id here"), (3, "the same id again")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("output", F.lit(1)).withColumn("h1", F.lit(2))
    got = sorted(map(tuple, infill(df).collect()), key=str)
    assert got == sorted(((i, *one_by_one(i, t)) for i, t in rows), key=str)
    assert {row[2] for row in got} == {"plain", "psm", "spm"}


def test_digests_restore_the_text(spark):
    rows = [(i, ODD[i % len(ODD)]) for i in range(300)]
    text = dict(rows)
    for row in infill_digests(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect():
        assert row.restored_sha256 == hashlib.sha256((text[row.doc_id] or "").encode()).hexdigest()
        assert row.output_sha256 == hashlib.sha256(one_by_one(row.doc_id, text[row.doc_id])[-1].encode()).hexdigest()


def test_empty_table(spark):
    assert infill_digests(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.text(alphabet=" \t\n\rab<é😀 ", max_size=30), st.integers(0, 2**32 - 1), st.integers(0, 2**32 - 1)),
                min_size=1, max_size=8))
def test_pieces(rows):
    texts = pa.array([t.encode() for t, _, _ in rows], pa.binary())
    n, *parts = pieces(texts, pa.array([a for _, a, _ in rows]), pa.array([b for _, _, b in rows]))
    for i, (text, a, b) in enumerate(rows):
        units = UNIT.findall(text)
        low, high = sorted((a % (len(units) + 1), b % (len(units) + 1)))
        assert n[i].as_py() == len(units)
        assert [p[i].as_py().decode() for p in parts] == ["".join(units[:low]), "".join(units[low:high]), "".join(units[high:])]
