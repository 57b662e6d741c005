"""Byte-level BPE as a finite-state transducer, and streaming decoding.

An encoding's prefixes are encodings too, and a token may follow another
exactly when BPE leaves the two apart.  So the last token of every prefix can
be found from left to right, and as soon as all ways to go on share a first
token, that token is final.  A transducer state is what is still open: the last
final token and the bytes after it.  States are built when first reached and
remembered, up to a bound.
"""

from __future__ import annotations

import gc
import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from parcelflow.llm.batches import map_text, texts
from parcelflow.llm.vocabulary import SPLIT, chunks, read_ranks, ship, shipped

#: States and token pairs that a task process remembers, and encoded strings of each of two generations.
REMEMBERED, REMEMBERED_STRINGS = 500_000, 300_000
START = -1
BYTES = [bytes((b,)) for b in range(256)]


class Transducer:
    """Encodes the bytes of one split-pattern match at a time."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        #: What each beginning of a token is: twice its id if it is a token itself, else -2; one more if a longer token begins so.
        self.begun = {t[:n]: -1 for t in ranks for n in range(1, len(t))}
        self.begun |= {t: 2 * i + (t in self.begun) for t, i in ranks.items()}
        self.apart: dict[tuple[int, int], bool] = {}
        self.clear()

    def clear(self) -> None:
        """Forget all states but the start.

        Of a state, ``lasts`` has the last token of each prefix of its pending
        bytes, beginning with the final token before them, and ``live`` the places
        in them where the next token may begin.
        """
        self.numbers = {(START, b""): 0}
        self.pending = [b""]
        self.lasts: list[tuple[int | None, ...]] = [(START,)]
        self.live: list[tuple[int, ...]] = [(0,)]
        self.moves: dict[int, tuple[int, tuple[int, ...]]] = {}
        self.ends: list[tuple[int, ...] | None] = [()]

    def merge(self, text: bytes) -> list[int]:
        """BPE by its definition: merge the neighbours of lowest rank, leftmost first."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while True:
            ranked = [(self.ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ranks]
            if not ranked:
                return [self.ranks[x] for x in parts]
            _, i = min(ranked)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether BPE of the two tokens' joined bytes gives the two tokens."""
        known = self.apart.get((left, right))
        if known is None:
            if len(self.apart) >= REMEMBERED:
                self.apart.clear()
            own = self.tokens[right]
            if left == START:
                known = self.merge(own) == [right]
            else:
                known = self.merge(self.tokens[left] + own) == [left, right]
            self.apart[left, right] = known
        return known

    def tokens_to(self, last: tuple[int | None, ...], end: int, start: int = 0) -> tuple[int, ...]:
        """The tokens that cover the pending bytes from ``start`` to ``end``."""
        found = []
        while end > start:
            found.append(last[end])
            end -= len(self.tokens[last[end]])
        return tuple(found[::-1])

    def move(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """The state after one more byte and the tokens that have become final."""
        pending, last = self.pending[state] + BYTES[byte], self.lasts[state]
        size, newest, live, known = len(pending), None, [], self.begun.get
        for start in self.live[state]:
            begun = known(pending[start:])
            if begun is None:
                continue
            if begun & 1:
                live.append(start)
            if newest is None and begun >= 0:
                token = begun >> 1
                fits = self.apart.get((last[start], token))
                if self.may_follow(last[start], token) if fits is None else fits:
                    newest = token
        if newest is not None:
            live.append(size)
        last += (newest,)
        shared, others = live[0], live[1:]
        while others:
            end = others.pop()
            while end > shared:
                end -= len(self.tokens[last[end]])
            if end < shared:
                others.append(shared)
                shared = end
        emitted = self.tokens_to(last, shared)
        key = last[shared], pending[shared:]
        target = self.numbers.get(key)
        if target is None:
            target = self.numbers[key] = len(self.pending)
            self.pending.append(key[1])
            self.lasts.append(last[shared:])
            self.live.append(tuple(start - shared for start in live))
            self.ends.append(None)
        step = self.moves[state << 8 | byte] = target << 8, emitted
        return step

    def end(self, state: int) -> tuple[int, ...]:
        """The tokens still open when the input ends in this state."""
        if self.ends[state] is None:
            self.ends[state] = self.tokens_to(self.lasts[state], len(self.pending[state]))
        return self.ends[state]

    def encode(self, match: bytes) -> list[int]:
        whole = self.ranks.get(match)
        if whole is not None:
            return [whole]
        if len(self.pending) > REMEMBERED:
            self.clear()
        state, out, known = 0, [], self.moves.get
        for byte in match:
            step = known(state | byte) or self.move(state >> 8, byte)
            state = step[0]
            if step[1]:
                out += step[1]
        return [*out, *self.end(state >> 8)]


class Utf8Stream:
    """Turns byte strings cut anywhere into text, holding back at most three bytes.

    ``need`` is the automaton's state: how many continuation bytes the open
    character still lacks.  Bytes that can't be UTF-8 become U+FFFD.
    """

    def __init__(self) -> None:
        self.held = b""

    def feed(self, piece: bytes) -> str:
        data = self.held + piece
        cut = len(data)
        for back in range(1, min(3, len(data)) + 1):
            lead = data[-back]
            if lead >= 0xC0:
                need = (lead >= 0xC2) + (lead >= 0xE0) + (lead >= 0xF0) - 3 * (lead > 0xF4) - (back - 1)
                cut -= back if need > 0 else 0
                break
            if lead < 0x80:
                break
        self.held = data[cut:]
        return data[:cut].decode("utf-8", "replace")

    def close(self) -> str:
        rest, self.held = self.held, b""
        return rest.decode("utf-8", "replace")


def decode(ids: Iterable[int], tokens: dict[int, bytes], step: int = 4096) -> Iterator[str]:
    """Stream the text of ids, ``step`` tokens at a time."""
    stream, ids = Utf8Stream(), list(ids)
    for start in range(0, len(ids), step):
        yield stream.feed(b"".join(map(tokens.__getitem__, ids[start:start + step])))
    yield stream.close()


class Encoder:
    """Whole texts to ids and back, remembering the ids of each chunk.

    When as many strings are known as may be, they become the older generation; those
    that come up again are taken over from there, and the rest are forgotten next time.
    """

    def __init__(self, path: str):
        import regex

        self.transducer = Transducer(read_ranks(path))
        self.matches = regex.compile(SPLIT).findall
        self.known: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def encode(self, text: str) -> list[int]:
        known, out = self.known.get, []
        for chunk in chunks(text):
            out += known(chunk) or self.learn(chunk)
        return out

    def learn(self, chunk: str) -> tuple[int, ...]:
        """Encode a chunk that is not among the known ones; its matches may be."""
        if len(self.known) >= REMEMBERED_STRINGS:
            self.known, self.older = {}, self.known
        found = self.older.get(chunk)
        if found is None:
            if chunk.isascii() and chunk.removeprefix(" ").isalpha():  # one match, as the pattern would find
                found = self.transducer.encode(chunk.encode())
            else:
                found = [i for match in self.matches(chunk) for i in self.encode_match(match)]
            found = tuple(found)
        self.known[chunk] = found
        return found

    def encode_match(self, match: str) -> tuple[int, ...]:
        part = self.known.get(match) or self.older.get(match)
        if part is None:
            part = self.known[match] = tuple(self.transducer.encode(match.encode()))
        return part


@lru_cache(maxsize=1)
def task_encoder(name: str) -> Encoder:
    gc.set_threshold(200_000)  # the remembered tuples hold no cycles; searching them often is wasted
    return Encoder(shipped(name))


def encode_documents(spark: SparkSession, docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, ids``: the BPE ids of every whole text; null and empty texts give an empty list."""
    name = ship(spark, rank_file)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = task_encoder(name)
        return pa.record_batch({"doc_id": batch["doc_id"], "ids": pa.array(map(encoder.encode, texts(batch)), pa.list_(pa.int32()))})

    return map_text(docs.select("doc_id", "text"), run, "doc_id long, ids array<int>")


def round_trip_digests(spark: SparkSession, docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode every text and decode the ids again; returns digests of both.

    One row per input row: ``doc_id, n_tokens, ids_sha256`` (of the decimal ids
    joined by spaces) and ``decoded_sha256`` (of the decoded text in UTF-8).
    Null and empty texts have no tokens and the digests of an empty string.
    """
    name = ship(spark, rank_file)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = task_encoder(name)
        counts, ids_digests, text_digests = [], [], []
        for text in texts(batch):
            ids = encoder.encode(text)
            decoded = hashlib.sha256()
            for piece in decode(ids, encoder.transducer.tokens):
                decoded.update(piece.encode())
            counts.append(len(ids))
            ids_digests.append(hashlib.sha256(str(ids)[1:-1].replace(",", "").encode()).hexdigest())
            text_digests.append(decoded.hexdigest())
        return pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": pa.array(counts, pa.int64()),
                                "ids_sha256": ids_digests, "decoded_sha256": text_digests})

    return map_text(docs.select("doc_id", "text"), run,
                    "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
