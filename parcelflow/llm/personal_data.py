"""Personal data by patterns and a skip-chain conditional random field.

Patterns find addresses and numbers in their usual form.  Other pieces of text
with digits or an ``@`` are labelled by a random field over all such pieces of a
document: neighbours share potentials, and so do pieces that repeat the same
value anywhere in the document, so that a number recognised once is recognised
wherever it stands.  The field is trained on what the patterns find.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm.batches import map_text, texts

KINDS = ("email", "ip", "card", "phone")
#: Documents with digits or an ``@`` that the field is trained on.
SAMPLE = 2000
TRAINING_STEPS = 150
#: Rounds of message passing, at most, and the share of the old message that stays.
PASSES, DAMPING = 30, 0.3

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
PIECE = re.compile(r"\+?[0-9@]\S*")
SOME = re.compile("[0-9@]")
#: Groups of digits that may belong to one number.
GROUPS = re.compile(r"[0-9]+(?:[\x20().-]+[0-9]+)*")
GROUP = re.compile("[0-9]+")

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * d - 9 * (d > 4) for d in values[1::2])) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def emails(text: str) -> list[Span]:
    """Each ``@`` with the longest name before it and the domain after it."""
    found, last = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            last = match.end()
            found.append((start, 0, last))
        else:
            last = max(last, at + 1)
        at = text.find("@", last)
    return found


def pattern_spans(text: str) -> list[Span]:
    """``start, kind, end`` of everything in its usual form, by start and kind."""
    if not SOME.search(text):
        return []
    found = emails(text) if "@" in text else []
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = digits_of(m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(digits_of(m[0])) <= 15]
    return sorted(found)


def repeats(text: str, spans: list[Span]) -> list[Span]:
    """Where the digits of a card or phone number among the spans stand again, however they are grouped (kind -1)."""
    known = {digits_of(text[s:e]) for s, k, e in spans if KINDS[k] in ("card", "phone")}
    if not known:
        return []
    longest, found, at = max(map(len, known)), [], 0
    for start, end in [*((s, e) for s, _, e in sorted(spans)), (len(text), len(text))]:
        for run in GROUPS.finditer(text, at, max(at, start)):
            groups = [m.span() for m in GROUP.finditer(text, *run.span())]
            i = 0
            while i < len(groups):
                digits, j = "", i
                while j < len(groups) and len(digits) + groups[j][1] - groups[j][0] <= longest:
                    digits += text[slice(*groups[j])]
                    j += 1
                    if digits in known:
                        found.append((groups[i][0], -1, groups[j - 1][1]))
                        i = j - 1
                        break
                i += 1
        at = max(at, end)
    return found


def pieces(text: str, spans: list[Span]) -> list[Span]:
    """The given spans, their repeats and all other pieces with a digit or ``@`` (kind -1), in order."""
    others, k, at = [], 0, 0
    ordered = sorted(spans + repeats(text, spans))
    while match := PIECE.search(text, at):
        start, end = match.span()
        while k < len(ordered) and ordered[k][2] <= start:
            k += 1
        if k < len(ordered) and ordered[k][0] < end:
            at = max(ordered[k][2], start + 1)
            continue
        at = end
        end = start + len(match[0].rstrip(".,;:!?)\"'"))
        if end > start:
            others.append((start, -1, end))
    return sorted(ordered + others)


def shape(piece: str) -> list[float]:
    """What a piece looks like, for the field."""
    digits = digits_of(piece)
    n = len(digits)
    return [1, n < 4, 4 <= n < 7, 7 <= n < 10, 10 <= n < 14, 14 <= n < 20, n >= 20, "@" in piece, piece.count(".") == 3,
            piece[0] == "+", n == len(piece), 14 <= n < 20 and luhn(digits)]


def value_of(piece: str) -> str:
    """What makes two pieces the same: their digits if these are many, else the text."""
    digits = digits_of(piece)
    return digits if len(digits) > 6 else piece.lower()


def graph(text: str, units: list[Span]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shapes, links between neighbours, and links between each value and its last occurrence."""
    found = [text[s:e] for s, _, e in units]
    last: dict[str, int] = {}
    skips = []
    for i, value in enumerate(map(value_of, found)):
        if value in last:
            skips.append((last[value], i))
        last[value] = i
    chain = np.column_stack([np.arange(len(units) - 1), np.arange(1, len(units))])
    return np.array([shape(x) for x in found], float), chain, np.array(skips, int).reshape(-1, 2)


class Field:
    """Potentials over the labels none, email, ip, card and phone: of shapes, neighbours and repeats."""

    labels = len(KINDS) + 1

    def __init__(self) -> None:
        self.own = np.zeros((12, self.labels))
        self.next = np.zeros((self.labels, self.labels))
        self.same = np.eye(self.labels) * 3

    def train(self, documents: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]) -> None:
        """Fit to ``shapes, labels, chain, skips`` of documents by the pseudo-likelihood."""
        if not documents:
            return
        first = np.cumsum([0, *(len(d[1]) for d in documents)])
        x, y = np.concatenate([d[0] for d in documents]), np.concatenate([d[1] for d in documents])
        chain, skips = (np.concatenate([d[k] + f for d, f in zip(documents, first)]) for k in (2, 3))
        target = np.eye(self.labels)[y]
        rate = 2.0 / np.sqrt(np.arange(1, TRAINING_STEPS + 1))
        for step in rate:
            score = x @ self.own
            np.add.at(score, chain[:, 0], self.next[:, y[chain[:, 1]]].T)
            np.add.at(score, chain[:, 1], self.next[y[chain[:, 0]]])
            np.add.at(score, skips[:, 0], self.same[y[skips[:, 1]]])
            np.add.at(score, skips[:, 1], self.same[y[skips[:, 0]]])
            score = np.exp(score - score.max(axis=1, keepdims=True))
            error = (target - score / score.sum(axis=1, keepdims=True)) / len(y)
            self.own += step * (x.T @ error - 1e-4 * self.own)
            a, b = chain.T
            self.next += step * (error[a].T @ target[b] + target[a].T @ error[b] - 1e-4 * self.next)
            a, b = skips.T
            both = error[a].T @ target[b] + error[b].T @ target[a]
            self.same += step * (both + both.T) / 2

    def marginals(self, x: np.ndarray, known: np.ndarray, chain: np.ndarray, skips: np.ndarray) -> np.ndarray:
        """Each piece's label probabilities by loopy message passing; ``known`` labels (or -1) are held."""
        own = x @ self.own
        own[known >= 0] = -50
        own[known >= 0, known[known >= 0]] = 0
        ends = np.concatenate([chain, skips, chain[:, ::-1], skips[:, ::-1]])
        back = np.roll(np.arange(len(ends)), len(ends) // 2)
        tables = np.concatenate([np.repeat(t[None], n, axis=0) for t, n in (
            (self.next, len(chain)), (self.same, len(skips)), (self.next.T, len(chain)), (self.same, len(skips)))])
        messages = np.zeros((len(ends), self.labels))
        for _ in range(PASSES):
            belief = own.copy()
            np.add.at(belief, ends[:, 1], messages)
            sent = (belief[ends[:, 0]] - messages[back])[:, :, None] + tables
            top = sent.max(axis=1)
            new = top + np.log(np.exp(sent - top[:, None]).sum(axis=1))
            new -= new.max(axis=1, keepdims=True)
            new = DAMPING * messages + (1 - DAMPING) * new
            settled = np.abs(new - messages).max(initial=0) < 1e-3
            messages = new
            if settled:
                break
        np.add.at(own, ends[:, 1], messages)
        own = np.exp(own - own.max(axis=1, keepdims=True))
        return own / own.sum(axis=1, keepdims=True)


def all_spans(field: Field, text: str, base: list[Span]) -> list[Span]:
    """The given spans and the pieces that the field labels as personal data."""
    if not SOME.search(text):
        return base
    units = pieces(text, base)
    known = np.array([k + 1 if k >= 0 else -1 for _, k, _ in units], int)
    if not len(units) or (known >= 0).all():
        return base
    x, chain, skips = graph(text, units)
    likely = field.marginals(x, known, chain, skips)
    best = likely.argmax(axis=1)
    return sorted(base + [(s, int(b) - 1, e) for (s, k, e), b in zip(units, best) if k < 0 and b])


def render(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)


def train_field(docs: DataFrame, sample: int = SAMPLE) -> Field:
    """Train on the first 500 pieces of each document in a bounded sample, chosen by hash and labelled by the patterns.

    Repeats of known numbers are left out: the patterns miss them, so they would
    teach the field that a number's repeat is none.
    """
    def examples(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        keys, rows = [], defaultdict(list)
        for key, text in zip(batch["key"].to_pylist(), texts(batch)):
            base = pattern_spans(text)
            again = set(repeats(text, base))
            units = [unit for unit in pieces(text, base) if unit not in again][:500]
            if units:
                x, chain, skips = graph(text, units)
                for name, value in (("x", x), ("chain", chain), ("skips", skips)):
                    rows[name].append(value.ravel().astype(float))
                rows["y"].append([float(k + 1) for _, k, _ in units])
                keys.append(key)
        return pa.record_batch({"key": pa.array(keys, pa.int64()), **{k: pa.array(v, pa.list_(pa.float64())) for k, v in rows.items()}}) if rows else None

    candidates = docs.select("text", F.xxhash64("doc_id", "text").alias("key")).where(F.col("text").rlike("[0-9@]"))
    chosen = candidates.select("key").distinct().orderBy("key").limit(sample)
    some = candidates.join(F.broadcast(chosen), "key").dropDuplicates(["key"])
    found = map_text(some, examples, "key long, x array<double>, chain array<double>, skips array<double>, y array<double>").collect()
    field = Field()
    field.train([(np.array(r.x).reshape(len(r.y), -1), np.array(r.y, int),
                  np.array(r.chain, int).reshape(-1, 2), np.array(r.skips, int).reshape(-1, 2)) for r in sorted(found, key=lambda r: r.key)])
    return field


def find_personal_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Personal data in every ``doc_id, text``: counts by kind and the places of all spans.

    One row per input row; null and empty texts have none.  Counts and
    ``base_sha256`` are of what the patterns find, ``spans`` has the field's too.
    """
    field = spark.sparkContext.broadcast(train_field(docs))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, digests, spans = [], [], []
        for text in texts(batch):
            base = pattern_spans(text)
            counts.append([sum(k == kind for _, k, _ in base) for kind in range(len(KINDS))])
            digests.append(hashlib.sha256(render(base).encode()).hexdigest())
            spans.append(render(all_spans(field.value, text, base)))
        by_kind = {f"n_{kind}": pa.array(c, pa.int64()) for kind, c in zip(KINDS, zip(*counts))}
        return pa.record_batch({"doc_id": batch["doc_id"], **by_kind, "base_sha256": digests, "spans": spans})

    return map_text(docs.select("doc_id", "text"), run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
                                                        "base_sha256 string, spans string")
