"""Byte-level BPE vocabularies and the splitting of texts into independent chunks."""

from __future__ import annotations

import base64
import os
import re

from pyspark import SparkFiles
from pyspark.sql import SparkSession

#: The vocabulary's split pattern: contractions, words, numbers, symbols, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Unicode white space for a character class, as \s has it in the split pattern (Python's own \s has more).
SPACE = "\t-\r \x85\xa0  -     　"
#: Where a space stands between other white space, or ends such a run, cutting at it would cut a token.
UNSAFE = re.compile(f"[{SPACE}] (?:[{SPACE}]|\\Z)")
CHUNK = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


def chunks(text: str) -> list[str]:
    """Cut a text into pieces that BPE encodes independently of each other.

    Every boundary is also one of the split pattern's.  Most texts are cut at
    single spaces, which is several times faster than the pattern itself.
    """
    if UNSAFE.search(text):
        return CHUNK.findall(text)
    first, *rest = text.split(" ")
    return [first, *map(" ".__add__, rest)] if first else [" " + x for x in rest]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to id, from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def ship(spark: SparkSession, path: str) -> str:
    """Send a vocabulary file to every executor; returns the name :func:`shipped` takes."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def shipped(name: str) -> str:
    """Path of a shipped file inside a task."""
    return SparkFiles.get(name)
