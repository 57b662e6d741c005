import hashlib
import random
import re
import tracemalloc

import pyarrow as pa
import pytest

from parcelflow.llm import near_copies as near_copies_module
from parcelflow.llm.batches import slices
from parcelflow.llm.components import components
from parcelflow.llm.exact_copies import exact_copies
from parcelflow.llm.near_copies import near_copies
from parcelflow.llm.shingles import shingle_sets
from parcelflow.session import scratch_path
from parcelflow.sinks.tables import materialize

SCHEMA = "doc_id long, text string, digest string, component long"


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def rows_made_for_the_test():
    """Invented texts: copies in other case, near copies, shared passages, odd and empty rows."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgÄß", k=rng.randint(1, 7))) for _ in range(900)]
    texts = [None, "", "  \n", "One", "ONE", "one two three", "É", "é", "x " * 6000]
    passage = " ".join(rng.choices(words, k=60))
    for _ in range(40):
        base = rng.choices(words, k=rng.randint(30, 400))
        texts += [" ".join(base), " ".join(base).upper(), passage + " " + " ".join(base[:25])]
        for _ in range(rng.randint(0, 6)):
            near = list(base)
            for _ in range(rng.randint(1, 5)):
                near[rng.randrange(len(near))] = rng.choice(words)
            texts.append("\t".join(near))
    rng.shuffle(texts)
    return [(7 * i + 3, t, "clash", 0) for i, t in enumerate(texts)]


def test_exact_copies_match_a_plain_grouping(spark):
    rows = rows_made_for_the_test()
    found = {r.doc_id: r for r in exact_copies(spark, spark.createDataFrame(rows, SCHEMA).repartition(37), "largest").collect()}
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(fold(text), []).append(i)
    assert len(found) == len(rows)
    for text, ids in groups.items():
        for i in ids:
            r = found[i]
            assert (r.keep_id, r.group_size, r.kept) == (max(ids), len(ids), i == max(ids))
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def shingles(text):
    words = re.findall("[^ \t-\r]+", fold(text))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def groups_by_all_pairs(rows, percent):
    """``doc_id: (n_shingles, component_id, kept)`` by comparing every two texts."""
    sets = {i: shingles(text) for i, text, *_ in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((root(i), root(j)))
                group[high] = low
    return {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


@pytest.mark.parametrize("percent", [80, 85])
def test_near_copies_match_all_pairs(spark, percent):
    rows = rows_made_for_the_test()
    found = {r.doc_id: r for r in near_copies(spark, spark.createDataFrame(rows, SCHEMA).repartition(5), percent).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == groups_by_all_pairs(rows, percent)


def test_variants_of_one_text_are_not_paired_with_each_other(spark, monkeypatch):
    """Invented variants, most of them just too far from each other to link."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(300):
        variant = list(base)
        for _ in range(rng.randint(1, 3)):
            variant[rng.randrange(len(variant))] = f"v{rng.randrange(300)}"
        rows.append((i, " ".join(variant), "", 0))
    compared = []

    def counted(spark, df, path):
        table = materialize(spark, df, path)
        if "/pairs-" in path:
            compared.append(table.count())
        return table

    monkeypatch.setattr(near_copies_module, "materialize", counted)
    found = near_copies(spark, spark.createDataFrame(rows, SCHEMA).repartition(5), 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == groups_by_all_pairs(rows, 85)
    assert 0 < sum(compared) < 15 * len(rows), compared


def test_hashing_long_batches_takes_little_memory():
    batch = pa.record_batch({"text": pa.array([b"some words " * 400] * 2000, pa.binary())})
    tracemalloc.start()
    for part in slices(batch):
        shingle_sets(part["text"])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 64 << 20


def test_near_copies_send_no_local_rows(spark, monkeypatch):
    """Spark reads local rows in Python processes of their own, which then stay on every executor."""
    rows = [(1, "a b c d e f g"), (2, "A b c d e f g"), (3, "other words")]
    docs = materialize(spark, spark.createDataFrame(rows, "doc_id long, text string"), scratch_path(spark, "docs"))
    monkeypatch.setattr(type(spark), "createDataFrame", None)
    assert {(r.doc_id, r.component_id) for r in near_copies(spark, docs).collect()} == {(1, 1), (2, 1), (3, 3)}


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    links = spark.createDataFrame([*chain, *star, (5, 5), (160, 7), (3, 2), (2, 3)], "a long, b long")
    found = dict(components(spark, links).collect())
    assert found == {**{i: 7 for i in [7, *range(100, 161), *range(200, 260)]}, 2: 2, 3: 2}


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_copies(spark, docs).count() == 0
    assert near_copies(spark, docs).count() == 0
