"""Toxicity by a support vector machine over a gap-tolerant string kernel.

Two words are similar as they share letter triples that appear in the same
order, with up to two letters between them; each skipped letter costs a factor.
Landmark words give the kernel a finite set of features (Nystroem), on which a
linear machine separates the words that make sentences toxic from the others.
Only whole texts are labelled, so the machine is fitted in rounds: each takes
from every toxic text the two words that the last one found worst.  A text's
score comes from its two worst words.

Characters that are not letters are dropped inside words, and runs of single
letters are joined, before words are compared.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm.batches import map_text
from parcelflow.llm.learning import fit_logistic, fold, sample_texts, sigmoid
from parcelflow.llm.shingles import flat_bytes

#: Labelled texts of each class that the machine learns from.
PER_CLASS = 1000
LANDMARKS = 256
#: Steps from the first to the second and third letter of a triple, and the factor per skipped letter.
STEPS = [(1, 1), (1, 2), (2, 1), (1, 3), (3, 1), (2, 2)]
DECAY = 0.5
#: Letter classes: 1-26 for a-z, 27-30 for others by their last UTF-8 byte, in either case; 31 begins a word.
KIND = np.zeros(256, np.int32)
KIND[97:123] = KIND[65:91] = np.arange(1, 27)
KIND[128:192] = 27 + np.arange(64) % 32 % 4
BEGIN = 31
ROUNDS = 6
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Words count as at most one margin to either side; texts without words as the clean side.
NOTHING = -1.0


def letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter classes of all words, one after the other, with each word's start and text."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    kinds = KIND[data]
    kept = (kinds > 0) | SPACES[data]
    kinds, text = kinds[kept], text[kept]
    letter = kinds > 0
    begins = letter.copy()
    begins[1:] &= ~letter[:-1] | (text[1:] != text[:-1])
    kinds, text = kinds[letter], text[letter]
    starts = np.flatnonzero(begins[letter])
    single = np.diff(np.append(starts, len(kinds))) == 1
    follows = np.zeros(len(starts), bool)
    follows[1:] = single[1:] & single[:-1] & (text[starts[1:]] == text[starts[:-1]])
    starts = starts[~follows]
    return np.insert(kinds, starts, BEGIN), starts + np.arange(len(starts)), text[starts]


def triples(kinds: np.ndarray, left: np.ndarray):
    """For each pair of steps, the code of every letter's triple (0 past the word's end) and its factor."""
    for first, second in STEPS:
        span = first + second
        size = max(len(kinds) - span, 0)
        code = kinds[:size] << 10 | kinds[first:first + size] << 5 | kinds[span:span + size]
        yield np.where(left[:size] > span, code, 0), DECAY ** (span - 2)


def lengths(starts: np.ndarray, total: int) -> np.ndarray:
    return np.diff(np.append(starts, total))


def norm(length: np.ndarray) -> np.ndarray:
    """The size that a word's features have if no triple repeats; makes kernels of words comparable."""
    squares = sum(np.maximum(length - a - b, 0) * DECAY ** (2 * (a + b - 2)) for a, b in STEPS)
    return np.sqrt(np.maximum(squares, 1))


def word_scores(table: np.ndarray, kinds: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of each word's triples in ``table``, by the word's size."""
    if not len(starts):
        return np.zeros(0, np.float32)
    size = lengths(starts, len(kinds))
    left = np.repeat(starts + size, size) - np.arange(len(kinds))
    total = np.zeros(len(kinds), np.float32)
    for code, factor in triples(kinds, left):
        total[:len(code)] += table[code] * np.float32(factor)
    return np.add.reduceat(total, starts) / norm(size).astype(np.float32)


def features(word: str) -> np.ndarray:
    """The kernel's features of a word: a weight for each triple."""
    kinds, _, _ = letters(np.frombuffer(word.encode(), np.uint8), np.array([0, len(word.encode())]))
    out = np.zeros(1 << 15, np.float32)
    for code, factor in triples(kinds, len(kinds) - np.arange(len(kinds))):
        np.add.at(out, code, factor)
    out[0] = 0
    return out / norm(np.array([len(kinds)])).astype(np.float32)


def worst_two(scores: np.ndarray, text: np.ndarray, count: int) -> np.ndarray:
    """The two largest scores of each text's words, ``NOTHING`` where it has fewer."""
    out = np.full((count, 2), NOTHING)
    if len(scores):
        first = np.flatnonzero(np.diff(text, prepend=-1))
        best = np.maximum.reduceat(scores, first)
        top = scores == np.repeat(best, np.diff(np.append(first, len(scores))))
        again = np.add.reduceat(top, first, dtype=np.int64) > 1
        rest = np.maximum.reduceat(np.where(top, np.float32(NOTHING), scores), first)
        out[text[first]] = np.maximum(np.column_stack([best, np.where(again, best, rest)]), NOTHING)
    return out


@dataclass(frozen=True)
class Machine:
    """``table`` has each triple's weight; ``combine`` turns a text's two worst words into its log-odds."""

    table: np.ndarray
    constant: float
    combine: np.ndarray

    def decide(self, column: pa.Array) -> np.ndarray:
        kinds, starts, text = letters(*flat_bytes(column))
        return np.minimum(worst_two(word_scores(self.table, kinds, starts) + np.float32(self.constant), text, len(column)), 1)

    def score(self, column: pa.Array) -> np.ndarray:
        return sigmoid(self.decide(column) @ self.combine[:-1] + self.combine[-1])


def sentence_words(text: bytes) -> set[str]:
    """The distinct words of three letters or more in a text's sentences."""
    return set(re.findall(r"[^\W\d_]{3,40}", text.decode("utf-8", "replace").lower()))


def witnesses(toxic: Counter, toxic_count: int, clean: Counter, clean_count: int) -> list[str]:
    """Words that toxic texts share and clean ones hardly have, most frequent first.

    The counts are of texts that have the word.
    """
    least = max(3, 0.01 * toxic_count)
    found = [(-n, w) for w, n in toxic.items() if n >= least and n / toxic_count > 20 * clean[w] / max(clean_count, 1)]
    return [w for _, w in sorted(found)]


def disturbed(words: list[str], random: np.random.Generator) -> list[str]:
    """Variants of words with a letter put in."""
    out = []
    for word in words:
        for _ in range(3):
            place = random.integers(1, len(word))
            out.append(word[:place] + chr(97 + random.integers(26)) + word[place:])
    return out


def fit_svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """A linear machine with squared hinge loss, by Newton steps over the rows inside the margin."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        inside = y * (x @ w) < 1
        z, c = x[inside], weight[inside]
        new = np.linalg.solve((z * c[:, None]).T @ z + ridge * np.eye(x.shape[1]), (z * c[:, None]).T @ y[inside])
        if np.allclose(new, w, atol=1e-9):
            break
        w = new
    return w


def train(texts: list[bytes], toxic: np.ndarray) -> Machine:
    """Fit the machine to labelled texts; without both classes it finds every text clean."""
    words = [sorted(sentence_words(text)) for text in texts]
    clean, bad = (Counter(w for s, t in zip(words, toxic) if t == kind for w in s) for kind in (0, 1))
    insults = witnesses(bad, int((toxic == 1).sum()), clean, int((toxic == 0).sum()))
    if not insults or not clean:
        return Machine(np.zeros(1 << 15, np.float32), NOTHING, np.array([1.0, 1.0, -4.0]))
    random = np.random.default_rng(11)
    ordinary = [w for w, _ in sorted(clean.items(), key=lambda x: (-x[1], x[0]))]
    usual = ordinary[:1000] + [ordinary[i] for i in random.integers(0, len(ordinary), 1000)]
    every = [w for s in words for w in s]
    text = np.repeat(np.arange(len(words)), [len(s) for s in words])
    joined = pa.array([w.encode() for w in every], pa.binary())
    kinds, starts, _ = letters(*flat_bytes(joined))
    positive, negative = [], []
    for _ in range(ROUNDS):
        rows = [*insults, *positive, *disturbed(insults, random), *negative, *usual]
        bad = len(rows) - len(negative) - len(usual)
        confusing = [w for w, _ in Counter(negative).most_common()]
        landmarks = np.array([features(w) for some in (insults + positive, confusing + ordinary)
                              for w in list(dict.fromkeys(some))[:LANDMARKS // 2]])
        values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
        root = vectors / np.sqrt(np.maximum(values, 1e-3))
        sample = letters(*flat_bytes(pa.array([w.encode() for w in rows], pa.binary())))[:2]
        x = np.column_stack([word_scores(row, *sample) for row in landmarks]) @ root
        y = np.repeat([1.0, -1.0], [bad, len(rows) - bad])
        w = fit_svm(x, y, np.where(y > 0, (len(rows) - bad) / bad, 1.0))
        table, constant = (landmarks.T @ (root @ w[:-1])).astype(np.float32), float(w[-1])
        scores = word_scores(table, kinds, starts) + np.float32(constant)
        order = np.lexsort((-scores, text))
        place = np.arange(len(order)) - np.searchsorted(text, text)
        worst = order[place < 2]
        positive = [every[i] for i in worst if toxic[text[i]] and scores[i] > 0]
        negative += [every[i] for i in worst if not toxic[text[i]] and scores[i] > -1]
    machine = Machine(table, constant, np.zeros(3))
    decided = [machine.decide(pa.array(texts[i:i + 250], pa.binary())) for i in range(0, len(texts), 250)]
    return Machine(table, constant, fit_logistic(np.concatenate(decided), toxic, ridge=0.1))


def score_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, held_out: int = 0) -> DataFrame:
    """Score every ``doc_id, text`` by a machine trained on ``labels`` (``doc_id, toxic``).

    Returns one row per input row: ``doc_id, held_out, score, predicted``.
    Documents of fold ``held_out`` of five are never learned from.  Null and
    empty texts score as a text without words, near 0; null labels are ignored.
    """
    texts, toxic = sample_texts(docs, labels.select("doc_id", "toxic").where(fold(5) != held_out), "toxic", PER_CLASS)
    machine = spark.sparkContext.broadcast(train(texts, toxic))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        score = np.clip(machine.value.score(batch["text"]), 0, 1)
        return pa.record_batch({"doc_id": batch["doc_id"], "score": score, "predicted": pa.array((score >= 0.5).astype(np.int32))})

    scored = map_text(docs.select("doc_id", F.col("text").cast("binary").alias("text")), run, "doc_id long, score double, predicted int")
    return scored.select("doc_id", (fold(5) == held_out).alias("held_out"), "score", "predicted")
