"""Text quality by co-training two classifiers with separate views of a document.

One classifier sees the text: its characters, words, lines and repetition.  The
other sees what is known about the page without reading it: size, source and language.
Over several rounds each labels the unlabelled texts it is surest of for the
other.  A last regression on labelled texts calibrates and combines the two.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm.batches import map_text, slices
from parcelflow.llm.learning import fit_logistic, fold, sampled, sigmoid
from parcelflow.llm.shingles import flat_bytes, word_hashes

#: Labelled texts of each class that the classifiers learn from, and so many unlabelled ones, however many there are.
PER_CLASS = 1500
ROUNDS, EXCHANGED = 5, 60
#: Character classes: marks that have their own, then letters, digits and the rest.
MARKS = ".,!?#$%&*|-@:'\"/"
CLASSES = len(MARKS) + 8
PAGE_COLUMNS = ("source", "lang", "n_chars")
CLASS = np.full(256, len(MARKS), np.int64)
CLASS[[ord(c) for c in MARKS]] = np.arange(len(MARKS))
for _n, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), range(128, 256), [32], [9, 10, 13]), len(MARKS) + 1):
    CLASS[list(_bytes)] = _n
#: Buckets for the names of sources and languages, and for sizes by powers of the square root of 2.
NAMES, SIZES = 24, 64
TEXT_FEATURES, PAGE_FEATURES = CLASSES ** 2 + 10, NAMES + SIZES


def text_view(data: np.ndarray, offsets: np.ndarray, words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Shares of pairs of neighbouring character classes and of words that repeat a recent one; words, lines and their lengths."""
    count, size = len(offsets) - 1, np.diff(offsets)
    kinds = CLASS[data]
    text = np.repeat(np.arange(count), size)
    pairs = (text[:-1] * CLASSES + kinds[:-1]) * CLASSES + kinds[1:]
    shares = np.bincount(pairs[text[:-1] == text[1:]], minlength=count * CLASSES ** 2).reshape(count, -1) / np.maximum(size, 1)[:, None]
    owner = np.repeat(np.arange(count), np.diff(first))
    repeats = []
    for back in (1, 2):
        same = (words[back:] == words[:-back]) & (owner[back:] == owner[:-back])
        repeats.append(np.bincount(owner[back:][same], minlength=count) / np.maximum(np.diff(first), 1))
    words_in = np.diff(first)
    ends = np.concatenate([[0], np.cumsum(data == 10)])
    lines = ends[offsets[1:]] - ends[offsets[:-1]] + 1
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(first, first[1:])])
    per_word = size / np.maximum(words_in, 1)
    return np.column_stack([np.sqrt(shares) * 4, np.sqrt(repeats).T * 4, np.log1p(size), np.log1p(words_in), np.log1p(lines),
                            np.log1p(words_in / lines), per_word, per_word ** 2 / 10, np.log1p(distinct),
                            np.log1p(distinct) - np.log1p(words_in)])


def page_view(batch: pa.RecordBatch) -> np.ndarray:
    """The stated size and the names of source and language; what is missing has a place of its own."""
    known = np.zeros((batch.num_rows, PAGE_FEATURES))
    for row, source, language, size in zip(known, *(batch[c].to_pylist() for c in PAGE_COLUMNS)):
        for name in (source, language):
            row[zlib.crc32((name or "").encode()) % NAMES] = 1
        row[NAMES + (0 if size is None else min(1 + int(2 * math.log2(max(size, 0) + 1)), SIZES - 1))] = 1
    return known


def views(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    flat = flat_bytes(batch["text"].cast(pa.binary()))
    return text_view(*flat, *word_hashes(*flat)), page_view(batch)


@dataclass(frozen=True)
class Classifier:
    """A set of weights for each view, and one that combines the two views' log-odds."""

    text: np.ndarray
    page: np.ndarray
    both: np.ndarray

    def score(self, batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """The probability of good quality by text, by page and by both."""
        odds = np.column_stack([np.clip(x @ w[:-1] + w[-1], -8, 8) for x, w in zip(views(batch), (self.text, self.page))])
        return sigmoid(odds[:, 0]), sigmoid(odds[:, 1]), sigmoid(odds @ self.both[:-1] + self.both[-1])


def train(x: tuple[np.ndarray, np.ndarray], label: np.ndarray) -> Classifier:
    """Co-train on rows labelled 0 or 1 and unlabelled rows (2)."""
    known, free = np.flatnonzero(label < 2), np.flatnonzero(label == 2)
    if len(set(label[known])) < 2:
        constant = 4.0 if not len(known) or label[known][0] else -4.0
        return Classifier(np.zeros(x[0].shape[1] + 1), np.zeros(x[1].shape[1] + 1), np.array([0.0, 0.0, constant]))
    given: list[dict[int, int]] = [{}, {}]
    fitted = [np.zeros(0)] * 2
    for turn in range(ROUNDS):
        for view in (0, 1):
            rows = np.concatenate([known, np.array(list(given[view]), int)])
            target = np.concatenate([label[known], np.array(list(given[view].values()), int)])
            weight = np.where(target == 1, (target == 0).mean(), (target == 1).mean())
            fitted[view] = fit_logistic(x[view][rows], target, weight, ridge=0.3)
        for view in (0, 1) if turn < ROUNDS - 1 else ():
            odds = x[view][free] @ fitted[view][:-1] + fitted[view][-1]
            order = np.argsort(odds)
            for target, sure in ((0, order[:EXCHANGED]), (1, order[::-1][:EXCHANGED])):
                for row in sure[odds[sure] * (2 * target - 1) > 2]:
                    given[1 - view].setdefault(int(free[row]), target)
            free = np.setdiff1d(free, list(given[1 - view]))
    odds = np.column_stack([np.clip(x[view][known] @ fitted[view][:-1] + fitted[view][-1], -8, 8) for view in (0, 1)])
    return Classifier(*fitted, fit_logistic(odds, label[known], ridge=0.1))


def learn(docs: DataFrame, labels: DataFrame, held_out: int | None) -> Classifier:
    """Train on a bounded sample of labelled and unlabelled documents outside the held-out fold.

    What the two views see is computed where the texts are; the driver gets a few kilobytes of each document.
    """
    marked = docs.select("doc_id").join(labels.select("doc_id", "quality"), "doc_id", "left").select(
        "doc_id", F.coalesce(F.col("quality").cast("int"), F.lit(2)).alias("quality")).where("quality in (0, 1, 2)")
    if held_out is not None:
        marked = marked.where(fold(5) != held_out)

    def see(batch: pa.RecordBatch) -> pa.RecordBatch:
        text, page = (pa.array([row.tobytes() for row in view], pa.binary()) for view in views(batch))
        return pa.record_batch({"doc_id": batch["doc_id"], "label": batch["label"], "text": text, "page": page})

    rows = map_text(sampled(docs, marked, "quality", PER_CLASS, *PAGE_COLUMNS), see, "doc_id long, label int, text binary, page binary")
    rows = sorted(rows.collect(), key=lambda r: r.doc_id)
    text, page = (np.frombuffer(b"".join(r[view] for r in rows)).reshape(-1, size)
                  for view, size in (("text", TEXT_FEATURES), ("page", PAGE_FEATURES)))
    return train((text, page), np.array([r.label for r in rows], int))


def score_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame, held_out: int = 0) -> DataFrame:
    """Score every ``doc_id, text, source, lang, n_chars``, learning from ``labels`` (``doc_id, quality``).

    Returns one row per input row: ``doc_id, held_out, text_score, page_score,
    score, predicted``; higher is better.  Documents of fold ``held_out`` of five
    are never learned from.  Null and empty texts are scored by what is known of
    them; without labels of both kinds every document gets the known one, or good.
    """
    model = spark.sparkContext.broadcast(learn(docs, labels, held_out))

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                text, page, both = model.value.score(part)
                yield pa.record_batch({"doc_id": part["doc_id"], "text_score": text, "page_score": page, "score": both,
                                       "predicted": pa.array((both >= 0.5).astype(np.int32))})

    scored = docs.select("doc_id", F.col("text").cast("binary").alias("text"), *PAGE_COLUMNS).mapInArrow(
        run, "doc_id long, text_score double, page_score double, score double, predicted int")
    return scored.select("doc_id", (fold(5) == held_out).alias("held_out"), "text_score", "page_score", "score", "predicted")


def keep_good(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that are not found to be of poor quality."""
    model = spark.sparkContext.broadcast(learn(docs, labels, None))

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                *_, score = model.value.score(part)
                yield part.filter(pa.array(score >= 0.5))

    return docs.mapInArrow(run, docs.schema)
