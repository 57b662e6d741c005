import hashlib
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from parcelflow.llm import language, personal_data, quality, toxicity
from parcelflow.sources.tables import read_table

#: Rows with missing or empty values, one very long text and a repeated row; made up for the tests.
ODD = [(900001, None, None, None, None), (900002, "", "en", "s", 0), (900003, "12 34 !?", None, "s", 8), (900006, "½ ② ² 10", None, "s", 8),
       (900004, "word " * 40000, "en", None, 200000), (900005, "same", "fr", "s", 4), (900005, "same", "fr", "s", 4)]


@pytest.fixture(scope="module")
def tables(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.1", "documents")
    return docs.unionByName(spark.createDataFrame(ODD, docs.schema)), read_table(spark, f"{data_root}/sf0.1", "labels")


def judge(spark, scored, labels, column):
    """Counts of (label, prediction) among held-out documents."""
    pairs = scored.where("held_out").join(labels.where(f"{column} is not null"), "doc_id").groupBy(column, "predicted").count().collect()
    return {(r[0], r[1]): r[2] for r in pairs}


def test_toxicity_of_held_out_documents(spark, tables):
    docs, labels = tables
    scored = toxicity.score_toxicity(spark, docs, labels).cache()
    assert scored.count() == docs.count()
    assert scored.where("score is null or score < 0 or score > 1 or (score >= 0.5) != (predicted = 1)").isEmpty()
    n = judge(spark, scored, labels, "toxic")
    assert n[1, 1] > 0.85 * (n[1, 1] + n[1, 0]) and n[0, 1] < 0.03 * n[0, 0]
    assert {r.doc_id: r.predicted for r in scored.where("doc_id > 900000").collect()} == {i: 0 for i, *_ in ODD}


def test_insults_with_gaps_and_extra_letters(spark, tables):
    docs, labels = tables
    texts = toxicity.sample_texts(docs, labels.select("doc_id", "toxic"), "toxic", 600)
    machine = toxicity.train(*texts)
    disguised = ["you i d i o t and m-o-r-o-n there", "such tr.ash from a cl0own", "a patheticc stuupid thing"]
    assert (machine.score(pa.array([t.encode() for t in disguised], pa.binary())) > 0.5).all()


def test_language_of_held_out_documents(spark, tables):
    docs, _ = tables
    found = language.identify_language(spark, docs).cache()
    assert found.count() == docs.count()
    right, total = found.where("held_out and doc_id < 900000").join(docs.select("doc_id", "lang"), "doc_id").selectExpr(
        "sum(int(lang = lang_pred))", "count(*)").first()
    assert right > 0.98 * total
    odd = {r.doc_id: (r.lang_pred, r.score) for r in found.where("doc_id in (900001, 900002, 900003, 900006)").collect()}
    assert odd == {i: ("und", 0.0) for i in (900001, 900002, 900003, 900006)}


def test_network_slopes_match_differences():
    rng = np.random.default_rng(0)
    network = language.Network(["a", "b", "c"], rng)
    data, used, count = language.windows(pa.array([bytes(rng.integers(97, 103, n, dtype=np.uint8)) for n in (5, 48, 70)], pa.binary()))
    target = np.repeat([0, 1, 2], count)
    network.weights = {k: w.astype(float) for k, w in network.weights.items()}

    def loss():
        by_byte = network.probabilities(data)[:, np.arange(len(target)), target]
        return -(np.log(by_byte) * (np.arange(language.WINDOW)[:, None] < used)).sum() / used.sum()

    slopes = network.slopes(data, used, target)
    for name, weights in network.weights.items():
        place = np.unravel_index(np.abs(slopes[name]).argmax(), weights.shape)
        weights[place] += 1e-2
        above = loss()
        weights[place] -= 2e-2
        below = loss()
        weights[place] += 1e-2
        assert abs((above - below) / 2e-2 - slopes[name][place]) < 2e-3 + 0.02 * abs(slopes[name][place]), name


def test_quality_of_held_out_documents(spark, tables):
    docs, labels = tables
    scored = quality.score_quality(spark, docs, labels).cache()
    assert scored.count() == docs.count()
    n = judge(spark, scored, labels, "quality")
    assert n[1, 1] > 0.97 * (n[1, 1] + n.get((1, 0), 0)) and n[0, 0] > 0.95 * (n[0, 0] + n.get((0, 1), 0))


def test_models_without_labels_or_rows(spark, tables):
    docs, labels = (t.limit(0) for t in tables)
    some = tables[0].limit(20)
    assert toxicity.score_toxicity(spark, some, labels).where("predicted = 1").isEmpty()
    assert quality.score_quality(spark, some, labels).where("predicted = 1").count() == 20
    for found in (toxicity.score_toxicity(spark, docs, labels), quality.score_quality(spark, docs, labels),
                  language.identify_language(spark, docs), personal_data.find_personal_data(spark, docs)):
        assert found.count() == 0


def plain_spans(text):
    """The patterns as they read, without the shortcuts for long texts."""
    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(d) for d in m[0] if d.isdigit()]
        total = sum(digits[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
        if 14 <= len(digits) <= 19 and total % 10 == 0:
            found.append(("card", m))
    found += [("phone", m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    order = personal_data.KINDS.index
    return [f"{k}:{m.start()}:{m.end()}" for k, m in sorted(found, key=lambda x: (x[1].start(), order(x[0])))]


def test_personal_data_matches_plain_patterns(spark):
    rng = random.Random(9)
    # invented addresses and numbers
    parts = ["a.b@c.de", "@", "x@y", ".", "+1 (042) 555-7845", "192.168.1.1", "300.1.1.1", "4111 1111 1111 1111", "4111111111111112", " ", "-", "1", "é🎉", "+", "w"]
    texts = [None, "", "a" * 90000 + "@b.c", "7" * 90000] + ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(1500)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    for r in personal_data.find_personal_data(spark, docs).collect():
        text = texts[r.doc_id] or ""
        base = plain_spans(text) if len(text) < 1000 else ["email:0:90004"] if "@" in text else []
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest(), text
        assert set(base) <= set(r.spans.split(","))
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(b.startswith(k) for b in base) for k in personal_data.KINDS]


def test_repeated_numbers_share_a_label():
    field = personal_data.Field()
    text = "call +1 (042) 555-7845 now, or 1-042-555-7845"
    base = personal_data.pattern_spans(text)
    assert (31, 3, 45) in personal_data.all_spans(field, text, base)


def test_repeated_numbers_are_found_however_they_are_grouped(spark):
    # invented numbers
    texts = [f"order {i} of 2019: call +1 (042) 555-{1000 + i} now, or 1 (042) 555-{1000 + i} 12 times" for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for field in (personal_data.Field(), personal_data.train_field(docs)):
        for number in ("1 (042) 555-7845", "1 042 555 7845", "1.042.555.7845", "10425557845"):
            text = f"call +1 (042) 555-7845 now, or {number} 12 times in 2019"
            base = personal_data.pattern_spans(text)
            assert personal_data.all_spans(field, text, base) == [(5, 3, 22), (31, 3, 31 + len(number))]


def test_more_than_a_hundred_languages(spark, monkeypatch):
    # made-up languages, each of one repeated word
    rows = [(i, f"{chr(97 + i % 150 // 15)}{chr(97 + i % 15)} " * 20, f"l{i % 150}") for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify_language(spark, docs).collect()
    assert len(found) == 1200 and {r.lang_pred for r in found} <= {r[2] for r in rows}
    monkeypatch.setattr("parcelflow.llm.learning.LARGEST", 300)
    _, labels = language.sample_texts(docs, docs.select("doc_id", "lang"), "lang", 600)
    assert sorted(list(labels).count(f"l{i}") for i in range(150)) == [2] * 150


def test_folds_follow_the_checksum(spark):
    ids = spark.range(200).selectExpr("id as doc_id")
    found = ids.select("doc_id", language.fold(5).alias("fold")).collect()
    assert all(r.fold == zlib.crc32(str(r.doc_id).encode()) % 5 for r in found)
