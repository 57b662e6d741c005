"""Language identification by a bidirectional gated recurrent network over bytes.

Texts are cut into short windows that run through the network side by side.
Every byte gets a probability for each language; a text's probabilities are the
mean over its bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm.batches import slices
from parcelflow.llm.learning import fold, sample_texts
from parcelflow.llm.shingles import flat_bytes

#: Labelled texts of each language that the network learns from, unless there are over a hundred languages.
PER_CLASS = 600
WINDOW = 48
HIDDEN = 8
STEPS, ROWS, RATE = 160, 384, 0.03
#: Bytes of text handled at once, and probabilities held at once, however many languages there are.
SLICE = 768 << 10
HELD = 4 << 20
UNKNOWN = "und"


def cut(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes, each window's first place in them and its size, and each text's number of windows."""
    data, offsets = flat_bytes(column)
    size = np.diff(offsets)
    count = -(-size // WINDOW)
    begin = np.repeat(offsets[:-1], count) + WINDOW * (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count))
    return data, begin, np.minimum(np.repeat(offsets[1:], count) - begin, WINDOW), count


def side_by_side(data: np.ndarray, begin: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Bytes by place and window, 0 past a text's end."""
    place = np.arange(WINDOW)[:, None]
    index = np.minimum(begin + place, max(len(data) - 1, 0))
    return np.where(place < used, data[index], 0) if len(data) else np.zeros((WINDOW, 0), np.uint8)


def windows(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes by place and window (0 past a text's end), each window's size, and each text's number of windows."""
    data, begin, used, count = cut(column)
    return side_by_side(data, begin, used), used, count


class Network:
    """One gated recurrent layer in each direction and a softmax over languages at each byte.

    Weights of a direction (``f`` or ``b``): ``xg`` and ``xn``, a row for each
    byte value, and ``hg`` and ``hn``, from the last state, to the gate and to the
    new state; ``o`` from the state to languages.  The gate, ``(1 + tanh) / 2``,
    says how much of the last state stays and counts towards the new one.
    """

    def __init__(self, languages: list[str], random: np.random.Generator):
        self.languages = languages
        shapes = {"xg": (256, HIDDEN), "xn": (256, HIDDEN), "hg": (HIDDEN, HIDDEN), "hn": (HIDDEN, HIDDEN), "o": (HIDDEN, len(languages))}
        self.weights = {way + part: random.normal(0, 0.3, shape).astype(np.float32) for way in "fb" for part, shape in shapes.items()}
        self.weights["c"] = np.zeros(len(languages), np.float32)

    def run(self, way: str, data: np.ndarray, keep: list | None = None) -> np.ndarray:
        """The direction's part of the languages' scores at each place; ``keep`` collects what learning needs."""
        xg, xn, hg, hn, o = (self.weights[way + part] for part in ("xg", "xn", "hg", "hn", "o"))
        state = np.zeros((data.shape[1], HIDDEN), np.float32)
        out = np.empty((*data.shape, len(self.languages)), np.float32)
        for t in range(len(data)) if way == "f" else reversed(range(len(data))):
            gate = xg.take(data[t], axis=0)
            gate += state @ hg
            np.tanh(gate, out=gate)
            gate += 1
            gate *= 0.5
            past = state @ hn
            new = past * gate
            new += xn.take(data[t], axis=0)
            np.tanh(new, out=new)
            before, state = state, state - new
            state *= gate
            state += new
            np.matmul(state, o, out=out[t])
            if keep is not None:
                keep.append((t, before, gate, new, past, state))
        return out

    def probabilities(self, data: np.ndarray, *keep: list) -> np.ndarray:
        """Each language's probability at each byte."""
        forward, backward = keep or (None, None)
        scores = self.run("f", data, forward)
        scores += self.run("b", data, backward)
        scores += self.weights["c"]
        scores -= scores.max(axis=-1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=-1, keepdims=True)
        return scores

    def slopes(self, data: np.ndarray, used: np.ndarray, language: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean loss over all bytes, by backpropagation through time."""
        kept = {"f": [], "b": []}
        error = self.probabilities(data, kept["f"], kept["b"])
        error[:, np.arange(len(language)), language] -= 1
        error *= (np.arange(WINDOW)[:, None] < used)[..., None] / np.float32(used.sum())
        found = {"c": error.sum(axis=(0, 1))}
        for way, steps in kept.items():
            found |= {way + part: np.zeros_like(self.weights[way + part]) for part in ("xg", "xn", "hg", "hn", "o")}
            hg, hn, o = (self.weights[way + part] for part in ("hg", "hn", "o"))
            later = np.zeros((data.shape[1], HIDDEN), np.float32)
            for t, before, gate, new, past, state in reversed(steps):
                found[way + "o"] += state.T @ error[t]
                later += error[t] @ o.T
                d_new = later * (1 - gate) * (1 - new * new)
                d_gate = (later * (before - new) + d_new * past) * 2 * gate * (1 - gate)
                np.add.at(found[way + "xg"], data[t], d_gate)
                np.add.at(found[way + "xn"], data[t], d_new)
                d_new *= gate
                found[way + "hg"] += before.T @ d_gate
                found[way + "hn"] += before.T @ d_new
                later = later * gate + d_gate @ hg.T + d_new @ hn.T
        return found


def train(texts: list[bytes], labels: np.ndarray) -> Network | None:
    """Fit a network to labelled texts by Adam; None if there are none."""
    random = np.random.default_rng(23)
    texts, labels = [t for t in texts if t], [x for t, x in zip(texts, labels) if t]
    if not texts:
        return None
    languages = sorted(set(labels))
    network = Network(languages, random)
    data, begin, used, count = cut(pa.array(texts, pa.binary()))
    language = np.repeat([languages.index(x) for x in labels], count)
    # texts weigh the same, however long
    chance = np.repeat(1 / count / len(texts), count)
    mean = {k: np.zeros_like(w) for k, w in network.weights.items()}
    square = {k: np.zeros_like(w) for k, w in network.weights.items()}
    picks = random.choice(len(used), (STEPS, ROWS), p=chance / chance.sum())
    for step, pick in enumerate(picks, 1):
        rate = RATE * min(1, 2 - 2 * step / (STEPS + 1))
        for k, slope in network.slopes(side_by_side(data, begin[pick], used[pick]), used[pick], language[pick]).items():
            mean[k] += 0.1 * (slope - mean[k])
            square[k] += 0.01 * (slope * slope - square[k])
            network.weights[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
    return network


def predict(network: Network | None, column: pa.Array) -> tuple[list[str], np.ndarray]:
    """Each text's language and its probability; ``und`` with 0 for texts without a letter."""
    names, scores = [UNKNOWN] * len(column), np.zeros(len(column))
    if network is None:
        return names, scores
    data, used, count = windows(column)
    filled = np.flatnonzero(count)
    if not len(filled):
        return names, scores
    by_window = np.empty((len(used), len(network.languages)), np.float32)
    step = max(HELD // (WINDOW * len(network.languages)), 1)
    for part in (slice(i, i + step) for i in range(0, len(used), step)):
        by_byte = network.probabilities(data[:, part])
        by_byte *= (np.arange(WINDOW)[:, None] < used[part])[..., None]
        by_window[part] = by_byte.sum(axis=0)
    sums = np.add.reduceat(by_window, (np.cumsum(count) - count)[filled], axis=0)
    sums /= sums.sum(axis=1, keepdims=True)
    for i, row in zip(filled, sums):
        if any(map(str.isalpha, column[int(i)].as_py().decode("utf-8", "replace"))):
            best = int(row.argmax())
            names[i], scores[i] = network.languages[best], min(float(row[best]), 1.0)
    return names, scores


def identify_language(spark: SparkSession, docs: DataFrame, held_out: int = 1) -> DataFrame:
    """Predict the language of every ``doc_id, text``, learning from ``lang`` of other documents.

    Returns one row per input row: ``doc_id, held_out, lang_pred, score``.
    Documents of fold ``held_out`` of three are never learned from.  Null texts
    and those without a letter are ``und`` with score 0, as is every text if no
    document has a language.
    """
    texts, labels = sample_texts(docs, docs.select("doc_id", "lang").where(fold(3) != held_out), "lang", PER_CLASS)
    network = spark.sparkContext.broadcast(train(texts, labels))

    def run(batches):
        for batch in batches:
            for part in slices(batch, limit=SLICE):
                names, scores = predict(network.value, part["text"])
                yield pa.record_batch({"doc_id": part["doc_id"], "lang_pred": names, "score": scores})

    found = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, "doc_id long, lang_pred string, score double")
    return found.select("doc_id", (fold(3) == held_out).alias("held_out"), "lang_pred", "score")
