"""Packing documents into fixed-length training sequences of balanced attention cost."""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Generator, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from parcelflow.llm.batches import slices, texts
from parcelflow.llm.vocabulary import SPLIT, chunks, read_ranks, ship, shipped

CAPACITY = 2048
#: Attention cost of a piece of n tokens: LINEAR * n + QUADRATIC * n * n.
LINEAR, QUADRATIC = 1.0, 1 / CAPACITY
#: Tokens packed together inside a task.
GROUP_TOKENS = 4 << 20
#: Pieces that a task hands over at once.
PIECES = 512
#: Encoded chunks that a task remembers.
REMEMBERED = 400_000
SEPARATOR = 1

PIECE = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
         "sequence_id long, offset long")


class Encoder:
    """Texts to packed little-endian 32-bit ids, remembering each chunk's ids."""

    def __init__(self, rank_file: str, tokenizer_file: str):
        import tiktoken

        ranks = read_ranks(rank_file)
        self.bpe = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.tokenizer_file = tokenizer_file
        self.special: dict[str, object] = {}
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        if "<|endoftext|>" in text:
            return self.with_special(text)
        parts, known = chunks(text), self.known
        try:
            return b"".join(map(known.__getitem__, parts))
        except KeyError:
            if len(known) > REMEMBERED:
                known.clear()
            for part in set(parts).difference(known):
                known[part] = np.array(self.bpe.encode_ordinary(part), "<u4").tobytes()
            return b"".join(map(known.__getitem__, parts))

    def with_special(self, text: str) -> bytes:
        """The tokenizer file reads the end mark's text as one id, which plain ranks don't hold."""
        if not self.special:
            from tokenizers import Tokenizer

            self.special["tokenizer"] = Tokenizer.from_file(self.tokenizer_file)
        return np.array(self.special["tokenizer"].encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def cost(tokens: int) -> float:
    return LINEAR * tokens + QUADRATIC * tokens * tokens


def room(total: int, capacity: int) -> list[int]:
    """Sequence lengths that hold ``total`` tokens exactly: full ones, then powers of two."""
    rest = total % capacity
    return [capacity] * (total // capacity) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def assign(lengths: list[int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Place documents, most costly first, each into the cheapest sequence with room left.

    Returns pieces ``(document, start, length, sequence, offset)``.  A document
    that outgrows a sequence goes on in the then cheapest one, so sequences fill
    completely and at most one cut is made per sequence.
    """
    free = room(sum(lengths), capacity)
    used = [0] * len(free)
    cheapest = [(0.0, sequence) for sequence in range(len(free))]
    pieces = []
    for document in sorted(range(len(lengths)), key=lambda d: (-lengths[d], d)):
        start, left = 0, lengths[document]
        while left:
            spent, sequence = cheapest[0]
            length = min(left, free[sequence] - used[sequence])
            pieces.append((document, start, length, sequence, used[sequence]))
            used[sequence] += length
            start, left = start + length, left - length
            if used[sequence] == free[sequence]:
                heapq.heappop(cheapest)
            else:
                heapq.heapreplace(cheapest, (spent + cost(length), sequence))
    return pieces


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_dir: str,
                   capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Tokenise ``doc_id, text`` and pack the ids, each document closed by id 1.

    Returns one row per piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset`` and, if asked for, the piece's ``ids``.  Null and empty
    texts are a single closing id.  Rows that repeat an id are packed as separate
    documents.  Each task packs the rows it reads, so nothing is shuffled; only
    the last few sequences of a task are shorter than ``capacity``, and these are
    powers of two, which need no padding.
    """
    names = [ship(spark, os.path.join(tokenizer_dir, f"byte_bpe_50k.{kind}")) for kind in ("tiktoken", "json")]

    def pack(ids: list[int | None], tokens: list[bytes], first: int) -> Generator[pa.RecordBatch, None, int]:
        """Give the pieces, some at a time, and return the number of the next sequence."""
        lengths = [len(x) // 4 for x in tokens]
        placed = assign(lengths, capacity)
        fields = [f.split()[0] for f in PIECE.split(", ")] + ["ids"] * with_ids
        for start in range(0, len(placed), PIECES):
            pieces = placed[start:start + PIECES]
            bits = [tokens[d][4 * s: 4 * (s + n)] for d, s, n, _, _ in pieces]
            columns = [
                pa.array([ids[p[0]] for p in pieces], pa.int64()), *(pa.array([p[k] for p in pieces], pa.int64()) for k in (1, 2)),
                pa.array(map(zlib.crc32, bits), pa.int64()), pa.array([lengths[p[0]] for p in pieces], pa.int64()),
                pa.array([first + p[3] for p in pieces], pa.int64()), pa.array([p[4] for p in pieces], pa.int64())]
            if with_ids:
                ends = np.cumsum([0, *(p[2] for p in pieces)], dtype=np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(bits), "<i4"))))
            yield pa.record_batch(columns, fields)
        return first + max(p[3] for p in placed) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # It ends with the task: processes live on, and later steps need the memory of what it remembers.
        encoder = Encoder(*map(shipped, names))
        close = np.array([SEPARATOR], "<u4").tobytes()
        ids, tokens, held, first = [], [], 0, TaskContext.get().partitionId() << 36
        for some, written in ((part["doc_id"].to_pylist(), texts(part)) for batch in batches for part in slices(batch)):
            ids += some
            new = [encoder.encode(text) + close for text in written]
            tokens += new
            held += sum(map(len, new)) // 4
            if held >= GROUP_TOKENS:
                first = yield from pack(ids, tokens, first)
                ids, tokens, held = [], [], 0
        if tokens:
            yield from pack(ids, tokens, first)

    return docs.select("doc_id", "text").mapInArrow(run, PIECE + ", ids array<int>" * with_ids)
