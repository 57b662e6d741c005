"""Products wished for together, against counting every pair in Python."""

import random
from collections import Counter
from itertools import permutations

import pytest

from parcelflow.operators import wishlist


@pytest.mark.parametrize("block", [256, 7])
def test_pairs_of_heavy_users_are_all_counted(spark, monkeypatch, block):
    monkeypatch.setattr(wishlist, "BLOCK", block)
    rng = random.Random(5)
    # made-up wishes: two users wish for nearly everything, the rest for little
    lists = {u: rng.sample(range(1, 61), 55 if u < 2 else rng.randint(1, 6)) for u in range(150)}
    pairs = spark.createDataFrame([(u, p) for u, ps in lists.items() for p in ps], "user_id int, product_id int").repartition(4)
    counts = Counter(pair for ps in lists.values() for pair in permutations(ps, 2))
    want = []
    for product in range(1, 61):
        best = sorted((-n, other) for (one, other), n in counts.items() if one == product)[:20]
        want += [(product, rank, other, -n) for rank, (n, other) in enumerate(best, 1)]
    together = wishlist.wished_together(pairs)
    assert sorted(map(tuple, together.collect())) == want
    for user, rows in ((u, wishlist.recommendations(pairs, together).where(f"user_id = {u}").collect()) for u in (0, 9)):
        scores = Counter()
        for product, _, other, n in want:
            if product in lists[user] and other not in lists[user]:
                scores[other] += n
        best = sorted((-n, other) for other, n in scores.items())[:20]
        assert sorted(map(tuple, rows)) == [(user, rank, other, -n) for rank, (n, other) in enumerate(best, 1)]
