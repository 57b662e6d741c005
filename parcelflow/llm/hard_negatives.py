"""Hard negatives: near vectors of another label, found by threshold joins.

For every anchor the nearest vectors of its own label are its positives; its
hard negatives are the nearest of other labels whose score lies in a window
under each positive's.  Both are the same search: the best few scores in a
window.  Anchors and rows meet in blocks.  Within a block, an index of the rows
leaves out the dimensions that can't lift a row over the threshold alone; scores
are accumulated over the rest, and rows are given up once the lengths of what
remains can't make up for what is missing.  Thresholds start high and fall until
every window is filled or exhausted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.session import scratch_path
from parcelflow.sinks.tables import materialize

#: Anchors and rows in a block, on average, and anchors that are scored at once.
ANCHOR_BLOCK, ROW_BLOCK, TILE = 16384, 16384, 256
#: Dimensions that are accumulated between two looks at what remains.
GROUP = 16
#: Shares of the way from a window's top to its end at which the threshold rests.
FALLS = (0.25, 0.5, 1.0)
#: Whole numbers up to this size are exact in double precision.
EXACT = 2.0**53


class BlockIndex:
    """A block's vectors of whole numbers, by groups of dimensions from the weakest to the strongest."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.argsort((vectors.astype(np.float64) ** 2).sum(axis=0), kind="stable")
        self.groups = [slice(i, i + GROUP) for i in range(0, vectors.shape[1], GROUP)]
        self.vectors = vectors[:, self.order]
        self.lengths = self.partial_lengths(self.vectors)

    def partial_lengths(self, x: np.ndarray) -> np.ndarray:
        """Length of each row's first 0, 1, 2, ... groups, rounded up."""
        squares = [(x[:, g].astype(np.float64) ** 2).sum(axis=1) for g in self.groups]
        return np.sqrt(np.cumsum([np.zeros(len(x)), *squares], axis=0)).T * (1 + 1e-9)

    def above(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(query, row, score)`` of all pairs that score ``least[query]`` or more."""
        q = queries[:, self.order]
        q_lengths = self.partial_lengths(q)
        needed = np.min(np.where(least > 0, least / np.maximum(q_lengths[:, -1], 1e-300), 0))
        # The first groups of a row stay out of the index as long as they can't reach any threshold alone.
        omitted = np.maximum((self.lengths < needed).sum(axis=1), 1) - 1
        rows = np.argsort(omitted, kind="stable")
        rows = rows[omitted[rows] < len(self.groups)]
        omitted, x, lengths = omitted[rows], self.vectors[rows], self.lengths[rows]
        scores = np.zeros((len(q), len(rows)), x.dtype)
        for g in reversed(range(len(self.groups))):
            listed = int(np.searchsorted(omitted, g, side="right"))
            scores[:, :listed] += q[:, self.groups[g]] @ x[:listed, self.groups[g]].T
            rest = np.maximum(omitted, g)
            most = scores + q_lengths[:, rest] * lengths[np.arange(len(rows)), rest]
            live = (most >= least[:, None]).any(axis=0)
            if not live.all():
                rows, omitted, x, lengths, scores = rows[live], omitted[live], x[live], lengths[live], scores[:, live]
        for g, part in enumerate(self.groups):
            unlisted = int(np.searchsorted(omitted, g, side="right"))
            scores[:, unlisted:] += q[:, part] @ x[unlisted:, part].T
        query, row = np.nonzero(scores >= least[:, None])
        return query, rows[row], scores[query, row]


def fill_windows(index: BlockIndex, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, anchor_ids: np.ndarray,
                 anchor_labels: np.ndarray, windows: list[list[dict]], count: int,
                 same: bool) -> Iterator[tuple[int, int | None, np.ndarray, np.ndarray]]:
    """``(anchor, window key, ids, scores)`` of the best ``count`` rows in each window.

    A window is ``{key, top, end}``; without ``top`` and ``end`` it takes every score.
    Only rows of the anchor's own label count, or only those of others, and never the
    anchor itself.  Higher scores come first, then smaller ids.
    """
    reach = np.floor(index.partial_lengths(anchors[:, index.order])[:, -1] * index.lengths[:, -1].max()) + 1
    waiting = {(a, w["key"]): ((reach[a], -reach[a]) if w["top"] is None else (w["top"], w["end"]))
               for a, ws in enumerate(windows) for w in ws}
    for share in FALLS:
        level = {k: end if share == 1 else top - np.floor((top - end) * share) for k, (top, end) in waiting.items()}
        least = np.full(len(anchors), np.inf)
        for (a, _), value in level.items():
            least[a] = min(least[a], value)
        active = np.flatnonzero(least < np.inf)
        if not len(active):
            return
        found, row, score = index.above(anchors[active], least[active])
        found = active[found]
        fits = ((labels[row] == anchor_labels[found]) == same) & (ids[row] != anchor_ids[found])
        found, row, score = found[fits], row[fits], score[fits]
        order = np.lexsort((ids[row], -score, found))
        found, row, score = found[order], row[order], score[order]
        for (a, key), value in level.items():
            start, stop = np.searchsorted(found, [a, a + 1])
            first, last = start + np.searchsorted(-score[start:stop], [-waiting[a, key][0], np.nextafter(-value, np.inf)])
            if last - first >= count or share == 1:
                best = slice(first, min(last, first + count))
                yield a, key, ids[row[best]], score[best]
                del waiting[a, key]


def best_in_windows(anchors: DataFrame, rows: DataFrame, count: int, same: bool) -> DataFrame:
    """``anchor_id, key, vec_id, score, rank``: the best ``count`` rows in each window of each anchor.

    ``rows`` has ``vec_id, label, x``, ``anchors`` also ``windows``.  Every anchor meets
    every row, in blocks that hash of id deals out, so no label or vector fills one.
    """
    parts = -(-anchors.count() // ANCHOR_BLOCK) or 1
    blocks = -(-rows.count() // ROW_BLOCK) or 1
    place, cells = "int(pmod(xxhash64(vec_id), {})) as {}", "explode(sequence(0, {} - 1)) as {}"
    left = anchors.selectExpr("vec_id as anchor_id", "label as anchor_label", "x as anchor", "windows", "size(x) as width",
                              place.format(parts, "part"), cells.format(blocks, "block"))
    right = rows.selectExpr("*", "size(x) as width", place.format(blocks, "block"), cells.format(parts, "part"))
    schema = pa.schema([("anchor_id", pa.int64()), ("key", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def meet(some: pa.Table, others: pa.Table) -> pa.Table:
        if not some.num_rows or not others.num_rows:
            return schema.empty_table()
        anchor_ids, anchor_labels, ids, labels = (c.to_numpy() for c in (some["anchor_id"], some["anchor_label"],
                                                                         others["vec_id"], others["label"]))
        x, y = (c.combine_chunks().flatten().to_numpy().reshape(len(c), -1) for c in (some["anchor"], others["x"]))
        longest = [np.sqrt((v.astype(np.float64) ** 2).sum(axis=1).max()) for v in (x, y)]
        if longest[0] * longest[1] < EXACT:
            x, y = x.astype(np.float64), y.astype(np.float64)
        index, found = BlockIndex(y), []
        for start in range(0, len(x), TILE):
            tile = slice(start, start + TILE)
            for a, key, near, score in fill_windows(index, ids, labels, x[tile], anchor_ids[tile], anchor_labels[tile],
                                                    some["windows"][tile].to_pylist(), count, same):
                found += [(int(anchor_ids[start + a]), key, int(i), int(s)) for i, s in zip(near, score)]
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema) if found else schema.empty_table()

    keys = ["part", "block", "width"]
    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(meet, "anchor_id long, key long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(spark: SparkSession, vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95) -> DataFrame:
    """The nearest rows of other labels for each anchor and positive.

    Takes ``vec_id, embedding, label``; ``is_anchor`` is an SQL condition on ``vec_id``.
    Components are rounded down to 256ths and scores are inner products of these whole
    numbers.  A negative scores ``low`` to ``high`` percent of the positive.  Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``, ranked
    from 1, ties by smaller id; fewer rows where a window holds fewer.  Rows without id or
    label and vectors that are null, empty or hold null or non-finite components take no
    part; only vectors of equal length are compared.  Repeated rows count once, other
    columns are not read.  Products of 2 ** 63 and more are not defined.
    """
    rows = vectors.where(
        "vec_id is not null and label is not null and size(embedding) > 0"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) != double('infinity'))").selectExpr(
        "vec_id", "cast(label as long) as label", "transform(embedding, x -> floor(256D * x)) as x").distinct()
    rows = materialize(spark, rows, scratch_path(spark, "vectors"))
    anchors = rows.where(is_anchor)
    window = "array(named_struct('key', cast(null as long), 'top', cast(null as long), 'end', cast(null as long)))"
    near = best_in_windows(anchors.selectExpr("*", f"{window} as windows"), rows, positives, same=True)
    near = materialize(spark, near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
                       scratch_path(spark, "positives"))
    under = near.where("positive_score >= 0").groupBy("anchor_id").agg(F.expr(
        f"collect_list(named_struct('key', positive_id, 'top', {high} * positive_score div 100,"
        f" 'end', ({low} * positive_score + 99) div 100)) as windows"))
    found = best_in_windows(anchors.join(under, anchors.vec_id == under.anchor_id).drop("anchor_id"), rows, negatives, same=False)
    return found.withColumnsRenamed({"key": "positive_id", "vec_id": "negative_id", "score": "negative_score"}).join(
        near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
