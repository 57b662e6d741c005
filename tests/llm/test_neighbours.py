import numpy as np

from parcelflow.llm import neighbours


def test_neighbours_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 90)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(400, 16)).astype(np.float32)
    vectors[100:140] = vectors[0]
    vectors[200:240] *= 1000
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (920, []), (940, [0.0] * 16), (960, [float("nan")] + [1.0] * 15), (980, [float("inf")] + [1.0] * 15),
           (1000, [None] + [1.0] * 15), (1020, [1.0, 2.0]), (1021, [3.0, 4.0]), (20, rows[20][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest(table, "vec_id % 20 = 0", 7).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    exact = vectors.astype(float)
    expected = {1020: [(1, 1021, 11.0)]}
    for q in range(0, 400, 20):
        scores = (exact[q] * exact).sum(axis=1)
        best = sorted((-s, i) for i, s in enumerate(scores) if i != q)[:7]
        expected[q] = [(n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert {q: sorted(x) for q, x in found.items()} == expected


def test_no_vectors(spark):
    assert neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), "true").count() == 0
