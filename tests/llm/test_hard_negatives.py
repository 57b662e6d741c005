import math

import numpy as np
import pytest

from parcelflow.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, is_anchor, positives=5, negatives=3):
    """The same rules over all pairs."""
    usable = {(i, tuple(math.floor(256 * float(np.float32(x))) for x in v), label) for i, v, label in rows
              if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for anchor, a, label in usable:
        if not is_anchor(anchor):
            continue
        near = sorted((-sum(p * q for p, q in zip(a, v)), i, other == label) for i, v, other in usable if i != anchor and len(v) == len(a))
        for score, positive, _ in [x for x in near if x[2]][:positives]:
            fits = [(s, i) for s, i, same in near if not same and 50 * -score <= 100 * -s <= 95 * -score]
            out += [(anchor, positive, r, i, -score, -s) for r, (s, i) in enumerate(fits[:negatives], 1)]
    return sorted(out)


def vectors(count, width, seed, spread=0.6):
    random = np.random.default_rng(seed)
    centres = random.normal(size=(4, width))
    label = random.integers(0, 4, count)
    x = (centres[label] + spread * random.normal(size=(count, width)) * 2) / math.sqrt(width)
    return [(i, [float(np.float32(v)) for v in row], int(k)) for i, (row, k) in enumerate(zip(x, label))]


@pytest.mark.parametrize("blocks", [(16384, 16384), (7, 60)])
def test_equals_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(hn, "ANCHOR_BLOCK", blocks[0])
    monkeypatch.setattr(hn, "ROW_BLOCK", blocks[1])
    rows = vectors(300, 40, 1)
    rows += [(1000 + i, rows[0][1], i % 2) for i in range(40)]  # one vector under many ids
    rows += [rows[5], rows[10],  # repeated rows, then vectors that take no part or have another length
             (2000, None, 1), (2001, [1.0, None], 1), (2002, [float("nan")] * 40, 1), (2003, [float("inf")] * 40, 2), (2004, [], 1),
             (2005, rows[7][1], None), (None, rows[8][1], 1), (2010, [1.0, 2.0], 1), (2020, [1.0, 1.5], 1), (2021, [0.5, 1.1], 2),
             (2030, [0.0] * 40, 3)]
    df = spark.createDataFrame([(*r, 1, [0]) for r in rows], SCHEMA + ", score int, x array<int>").repartition(5)
    got = sorted(map(tuple, hn.hard_negatives(spark, df, "vec_id % 10 = 0").collect()))
    assert got == brute_force(rows, lambda i: i % 10 == 0)
    assert len(got) > 100


def test_large_components_stay_exact(spark):
    rows = [(i, [x * 3e5 for x in v], label) for i, v, label in vectors(60, 5, 2)]
    got = sorted(map(tuple, hn.hard_negatives(spark, spark.createDataFrame(rows, SCHEMA), "vec_id % 5 = 0").collect()))
    assert got == brute_force(rows, lambda i: i % 5 == 0)


def test_nothing_to_find(spark):
    assert hn.hard_negatives(spark, spark.createDataFrame([], SCHEMA), "vec_id % 5 = 0").collect() == []
    alone = spark.createDataFrame([(0, [1.0], 1)], SCHEMA)
    assert hn.hard_negatives(spark, alone, "vec_id % 5 = 0").collect() == []


def test_index_gives_up_rows_that_fall_short():
    x = np.random.default_rng(3).integers(-200, 200, (500, 64)).astype(float)
    index = hn.BlockIndex(x)
    for share in (0.9, 0.5, 0.1, -1):
        least = share * np.linalg.norm(x[:20], axis=1) * np.linalg.norm(x, axis=1).max()
        query, row, score = index.above(x[:20], least)
        want = {(q, r) for q, r in np.argwhere(x[:20] @ x.T >= least[:, None]).tolist()}
        assert set(zip(query.tolist(), row.tolist())) == want
        assert (score == (x[:20] @ x.T)[query, row]).all()
