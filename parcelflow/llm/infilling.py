"""Texts rearranged so that a model learns to fill in the middle.

A text is cut into units, a word with the white space before it, and at two
places drawn from its id into prefix, middle and suffix.  A document keeps its
plain text, or gets the pieces in the order suffix-prefix-middle or
prefix-suffix-middle, each behind its mark.  Whole batches of texts are handled
by Arrow's kernels as lists of units.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.batches import map_text

#: A word with the white space before it, or white space at the end.
UNIT = rb"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
#: Ends a unit while texts are cut; never part of UTF-8.
BREAK = b"\xff"
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"


def draws(seed: int) -> list[Column]:
    """Four 32-bit numbers of each document, from the SHA-256 of seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]


def remainder(number: pa.Array, by: pa.Array | int) -> pa.Array:
    return pc.subtract(number, pc.multiply(pc.divide(number, by), by))


def pieces(texts: pa.Array, first: pa.Array, second: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array, pa.Array]:
    """The number of units of each text, and its prefix, middle and suffix.

    ``first`` and ``second`` are any numbers; their remainders by the number of units
    plus one are the two places to cut at.
    """
    units = pc.split_pattern(pc.replace_substring_regex(texts, pattern=UNIT, replacement=rb"\0" + BREAK), pattern=BREAK)
    counts = pc.cast(pc.list_value_length(units), pa.int64())  # one more than there are units: what follows the last is empty
    one, two = remainder(first, counts), remainder(second, counts)
    start, end = pc.min_element_wise(one, two), pc.max_element_wise(one, two)
    flat, parent = pc.list_flatten(units), pc.list_parent_indices(units)
    begins = pc.subtract(pc.cumulative_sum(counts), counts)
    ordinal = pc.subtract(pa.array(np.arange(len(flat))), pc.take(begins, parent))
    before, inside = pc.less(ordinal, pc.take(start, parent)), pc.less(ordinal, pc.take(end, parent))

    def joined(role: pa.Array, lengths: pa.Array) -> pa.Array:
        ends = pc.cast(pc.cumulative_sum(lengths), pa.int32())
        lists = pa.ListArray.from_arrays(pa.concat_arrays([pa.array([0], pa.int32()), ends]), flat.filter(role))
        return pc.binary_join(lists, b"")

    return (pc.subtract(counts, 1), joined(before, start), joined(pc.and_not(inside, before), pc.subtract(end, start)),
            joined(pc.invert(inside), pc.subtract(counts, end)))


def infill(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` of each ``doc_id, text``.

    ``percent`` of the documents are rearranged, ``suffix_first`` percent of those as
    ``spm`` and the rest as ``psm``; ``n`` counts units, the lengths are in code points
    and null for plain texts.  Null counts as empty.  Empty texts and those that hold a
    mark stay plain.  Bytes that are not UTF-8 become U+FFFD.  Rows that repeat an id
    are cut at the same places; other columns are not read.  Texts are handled whole; a
    batch holds a few MB or one text.
    """
    def arrange(batch: pa.RecordBatch) -> pa.RecordBatch:
        text = batch["text"]
        n, prefix, middle, suffix = pieces(text, batch["h1"], batch["h2"])
        marked = [pc.match_substring(text, pattern=mark) for mark in (PREFIX, SUFFIX, MIDDLE)]
        plain = pc.or_(pc.or_(pc.or_(*marked[:2]), marked[2]),
                       pc.or_(pc.equal(n, 0), pc.greater_equal(remainder(batch["h3"], 100), percent)))
        spm = pc.less(remainder(batch["h4"], 100), suffix_first)
        moved = pc.if_else(
            spm, pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, b""),
            pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, b""))
        length = [pc.if_else(plain, None, pc.cast(pc.utf8_length(pc.cast(x, pa.string())), pa.int64())) for x in (prefix, middle)]
        return pa.record_batch({
            "doc_id": batch["doc_id"], "n": n, "form": pc.if_else(plain, "plain", pc.if_else(spm, "spm", "psm")),
            "prefix_chars": length[0], "middle_chars": length[1],
            "output": pc.cast(pc.if_else(plain, text, moved), pa.string())})

    text = F.make_valid_utf8(F.coalesce("text", F.lit(""))).cast("binary").alias("text")
    return map_text(docs.select("doc_id", text, *draws(seed)), arrange,
                    "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: str = "output", form: str = "form") -> Column:
    """The original text of an arranged one."""
    parts = f"split({output}, '<[PSM]>', -1)"
    return F.expr(f"case {form} when 'spm' then concat({parts}[2], {parts}[3], {parts}[1])"
                  f" when 'psm' then concat({parts}[1], {parts}[3], {parts}[2]) else {output} end")


def infill_digests(docs: DataFrame) -> DataFrame:
    """:func:`infill` with digests of each output and of the text restored from it."""
    arranged = infill(docs)
    return arranged.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                           F.sha2(restored(), 256).alias("restored_sha256"))
