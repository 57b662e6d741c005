"""Near-duplicate groups by b-bit MinHash, with every link confirmed on full sets.

Each text's shingle set is reduced to minima under many permutations.  Bands of
minima give candidate pairs; two low bits of each minimum, packed into words,
estimate a pair's similarity by counting bits; what may reach the threshold is
compared on the full shingle sets.

Large groups are never expanded into all pairs.  The members of a bucket are first
estimated against one of them, picked by hash, and each text is compared in full with
the most similar only; then the most similar pair of any two groups that may still
belong together.  Texts of a bucket that are in different groups after that are looked up by
their rarest shingles: two texts at the threshold share one of the rarest that each has.
Those with such a shingle are compared with the most central text that has it, and then
with each other only where they differ from it in the same way.  Variants of one text
that each changed something else never meet, however many there are.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm.batches import map_text
from parcelflow.llm.components import components
from parcelflow.operators.marking import marked
from parcelflow.llm.shingles import mix, shingle_sets
from parcelflow.session import scratch_path
from parcelflow.sinks.tables import materialize

#: Minima whose low bits are packed, two bits each.
PACKED = 252
LOW_BITS = 2
#: Standard errors of the estimate by which a pair may fall short and still be compared in full.
SLACK = 5
#: A shingle in more texts than this is one that many have, which only decides how few pairs are made.
MANY = 16
#: Picked members that a text is estimated against, at most; its rarest shingles find the rest.
PICKS = 4


@dataclass(frozen=True)
class Banding:
    """Bands of ``rows`` minima, as many as miss a pair at ``percent`` similarity once in a million."""

    percent: int
    rows: int = 7

    @property
    def bands(self) -> int:
        hit = (self.percent / 100) ** self.rows
        return max(math.ceil(math.log(1e-6) / math.log1p(-hit)), -(-PACKED // self.rows))

    @property
    def least_estimate(self) -> float:
        """Estimates under this can't come from a pair at the threshold."""
        blind = 2.0 ** -LOW_BITS
        share = self.percent / 100 + (1 - self.percent / 100) * blind
        return self.percent / 100 - SLACK * math.sqrt(share * (1 - share) / PACKED) / (1 - blind)


def minima(values: np.ndarray, count: int) -> np.ndarray:
    """The smallest value of a set under each of ``count`` permutations of 32-bit values."""
    random = np.random.default_rng(7)
    factor = random.integers(0, 2**31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shift = random.integers(0, 2**32, count, dtype=np.uint32)
    short = (values >> np.uint64(32)).astype(np.uint32)
    best = np.full(count, 2**32 - 1, np.uint32)
    for start in range(0, len(short), 512):
        np.minimum(best, (short[start:start + 512, None] * factor + shift).min(axis=0), out=best)
    return best


def pack(best: np.ndarray) -> np.ndarray:
    """The low bits of mixed minima, 32 to a 64-bit word."""
    low = mix(best[:PACKED].astype(np.uint64)) & np.uint64(2**LOW_BITS - 1)
    low = np.concatenate([low, np.zeros(-len(low) % 32, np.uint64)]).reshape(-1, 32)
    return (low << np.arange(0, 64, 2, dtype=np.uint64)).sum(axis=1, dtype=np.uint64).view(np.int64)


def band_keys(best: np.ndarray, banding: Banding) -> np.ndarray:
    """One 64-bit bucket key for each band."""
    keys = np.arange(banding.bands, dtype=np.uint64)
    for column in best[:banding.bands * banding.rows].reshape(banding.bands, banding.rows).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def signatures(docs: DataFrame, banding: Banding) -> DataFrame:
    """``doc_id, n_shingles, digest, packed, keys`` of each text."""
    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch["text"])
        digests, packed, keys = [], [], []
        for values in sets:
            best = minima(values, banding.bands * banding.rows)
            one = (mix(values) * np.uint64(3)).sum(dtype=np.uint64), mix(values ^ np.uint64(STRANGE)).sum(dtype=np.uint64)
            digests.append(np.array(one, np.uint64).tobytes() if len(values) else None)
            packed.append(pack(best))
            keys.append(band_keys(best, banding) if len(values) else None)
        return pa.record_batch({
            "doc_id": batch["doc_id"], "n_shingles": pa.array(map(len, sets), pa.int64()),
            "digest": pa.array(digests, pa.binary()), "packed": pa.array(packed, pa.list_(pa.int64())),
            "keys": pa.array(keys, pa.list_(pa.int64()))})

    return map_text(docs.select("doc_id", F.col("text").cast("binary").alias("text")), sign,
                    "doc_id long, n_shingles long, digest binary, packed array<long>, keys array<long>")


#: Separates the two halves of a set's digest.
STRANGE = 0xA5A5F00DCAFE1234


def estimate() -> Column:
    """The similarity of sides ``x`` and ``y`` by their packed bits, less the share that agrees by chance."""
    words = -(-PACKED // 32)
    differ = " + ".join(
        f"bit_count(((x.packed[{i}] ^ y.packed[{i}]) | shiftrightunsigned(x.packed[{i}] ^ y.packed[{i}], 1))"
        f" & {0x5555555555555555}L)" for i in range(words))
    blind = 2.0 ** -LOW_BITS
    return F.expr(f"(1 - ({differ}) / {PACKED}D - {blind}D) / {1 - blind}D")


def may_link(banding: Banding) -> Column:
    """Whether the sizes and the estimate of sides ``x`` and ``y`` allow the threshold."""
    sizes = f"100 * least(x.n_shingles, y.n_shingles) >= {banding.percent} * greatest(x.n_shingles, y.n_shingles)"
    return F.expr(sizes) & (estimate() >= banding.least_estimate)


def shared_shingles(spark: SparkSession, texts: DataFrame) -> Broadcast:
    """Two maps of 2 ** 26 bits: one with those of shingles that several texts have, one of those that many have."""
    def listed(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch({"shingles": pa.array([x.view(np.int64) for x in shingle_sets(batch["text"])], pa.list_(pa.int64()))})

    several = (map_text(texts, listed, "shingles array<long>").select(F.explode("shingles").alias("shingle"))
               .groupBy("shingle").count().where("count > 1"))
    place = F.pmod("shingle", F.lit(2**26))
    rows = (several.withColumn("many", F.explode(F.expr(f"if(count > {MANY}, array(0, 1), array(0))")))
            .groupBy("many", F.floor(place / 32768).cast("int").alias("row")).agg(F.bitmap_construct_agg(place % 32768).alias("bits")).collect())
    bits = np.zeros((2, 2048, 4096), np.uint8)
    for row in rows:
        bits[row.many, row.row] = np.frombuffer(row.bits, np.uint8)
    return spark.sparkContext.broadcast(bits.reshape(2, -1))


def by_rarity(values: np.ndarray, bits: np.ndarray) -> list[np.ndarray]:
    """The shingles that one text has alone, those that several have, and those that many have."""
    at = (values & np.uint64(2**26 - 1)).astype(np.int64)
    several, many = (bits[:, at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
    return [values[~several], values[several & ~many], values[many]]


def rarest(texts: DataFrame, percent: int, shared: Broadcast) -> DataFrame:
    """``doc_id, own, shingle``: so many of each text's rarest shingles that texts at ``percent`` similarity share one.

    The ``own`` shingles that a text has alone count as its rarest and are left out.
    """
    def first(batch: pa.RecordBatch) -> pa.RecordBatch:
        owns, lists = [], []
        for values in shingle_sets(batch["text"]):
            own, several, many = by_rarity(values, shared.value)
            owns.append(len(own))
            lists.append(np.concatenate([several, many])[:max(len(values) + percent * -len(values) // 100 + 1 - len(own), 0)].view(np.int64))
        return pa.record_batch({"doc_id": batch["doc_id"], "own": pa.array(owns, pa.int64()), "shingles": pa.array(lists, pa.list_(pa.int64()))})

    return map_text(texts, first, "doc_id long, own long, shingles array<long>").select("doc_id", "own", F.explode("shingles").alias("shingle"))


def texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc_id, text`` as bytes of the ids in ``wanted`` and a few others; no text is moved."""
    return marked(docs.select("doc_id", F.col("text").cast("binary").alias("text")), ["doc_id"], wanted)


def with_sets(spark: SparkSession, docs: DataFrame, pairs: DataFrame, repeats: bool) -> DataFrame:
    """The pairs ``a, b`` with their full shingle sets, ``text`` and ``other``.

    ``repeats`` says that rows of ``docs`` may repeat an id with the same text.
    """
    pairs = materialize(spark, pairs, scratch_path(spark, "pairs"))
    wanted = pairs.select(F.col("a").alias("doc_id")).distinct().union(pairs.select("b").distinct()).distinct()
    texts = texts_of(docs, wanted)

    def sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch({"doc_id": batch["doc_id"],
                                "shingles": pa.array([x.tobytes() for x in shingle_sets(batch["text"])], pa.binary())})

    full = map_text(texts, sets, "doc_id long, shingles binary")
    full = materialize(spark, full.dropDuplicates(["doc_id"]) if repeats else full, scratch_path(spark, "shingles"))
    return (pairs.join(full.select(F.col("doc_id").alias("a"), F.col("shingles").alias("text")), "a")
            .join(full.select(F.col("doc_id").alias("b"), F.col("shingles").alias("other")), "b")
            .select("a", "b", "text", "other"))


def confirmed(pairs: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose full shingle sets reach the threshold."""
    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        keep = []
        for one, two in zip(batch["text"], batch["other"]):
            x, y = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(two.as_buffer(), np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * both >= percent * (len(x) + len(y) - both))
        return batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return map_text(pairs, compare, "a long, b long")


def differences(pairs: DataFrame, percent: int, shared: Broadcast) -> DataFrame:
    """How each text ``a`` differs from the text ``b``: ``a, b, linked, size, own, shingles``.

    A shingle is in the difference if one of the two texts has it; there are ``size``.
    Two texts that link, but not both with ``b``, have parts of their differences from
    ``b`` in common: else each would be as far from the other as both ways over ``b``.
    The order begins with the ``own`` shingles that ``a`` has alone, which are left
    out; ``shingles`` has the next, as many as can be the first in common with such a text.
    """
    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        linked, sizes, owns, lists = [], [], [], []
        for one, two in zip(batch["text"], batch["other"]):
            x, y = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(two.as_buffer(), np.uint64)
            added, missing = np.setdiff1d(x, y, assume_unique=True), np.setdiff1d(y, x, assume_unique=True)
            both, size = len(x) - len(added), len(added) + len(missing)
            link = 100 * both >= percent * (len(x) + len(y) - both)
            # Texts that link with x differ from it by ``room`` shingles at most, and from y by ``least`` at least.
            room = (100 - percent) * len(x) / percent
            least = max(size - room, (100 - percent) * (percent * len(x) / 100 + len(y)) / (100 + percent) if link else 0)
            common = max(math.ceil((size + least - room) / 2 - 1e-6), 1)
            own, several, many = by_rarity(added, shared.value)
            *rare, usual = by_rarity(missing, shared.value)
            linked.append(link)
            sizes.append(size)
            owns.append(len(own))
            # Few texts lack what many have; what only ``b`` has or lacks sets all of them apart from it and comes last.
            order = np.concatenate([several, usual, many, *rare])
            lists.append(order[:max(size - common + 1 - len(own), 0)].view(np.int64))
        return pa.record_batch({"a": batch["a"], "b": batch["b"], "linked": pa.array(linked, pa.bool_()), "size": pa.array(sizes, pa.int64()),
                                "own": pa.array(owns, pa.int64()), "shingles": pa.array(lists, pa.list_(pa.int64()))})

    return map_text(pairs, compare, "a long, b long, linked boolean, size long, own long, shingles array<long>")


def may_meet(percent: int) -> Column:
    """Whether sides ``x`` and ``y`` may link if this is the first shingle that their differences from one text share."""
    return F.expr(f"(100 + {percent}) * (2 * least(x.size - x.place, y.size - y.place) - x.size - y.size)"
                  f" + (100 - {percent}) * (x.n_shingles + y.n_shingles) >= 0")


def near_copies(spark: SparkSession, docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group texts whose shingle sets overlap by ``percent`` or more of their union.

    Takes ``doc_id, text`` and returns one row per input row: ``doc_id,
    n_shingles, component_id, kept``.  The component is the smallest id reachable
    over links, its own row is the one kept.  Null, empty and blank texts have no
    shingles and link with nothing.  Rows that repeat an id with the same text
    share a component and are all kept or all dropped.
    """
    banding = Banding(percent)
    signed = materialize(spark, signatures(docs, banding), scratch_path(spark, "signatures"))
    repeats = not signed.groupBy("doc_id").count().where("count > 1").isEmpty()
    same = signed.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("one"))
    same = materialize(spark, same, scratch_path(spark, "same"))
    ones = signed.join(same, (signed.doc_id == same.one) & (signed.digest == same.digest), "left_semi")
    ones = materialize(spark, ones.dropDuplicates(["doc_id"]) if repeats else ones, scratch_path(spark, "distinct"))
    light = ones.select("doc_id", "n_shingles", "packed")

    entries = ones.select("doc_id", F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.count("*").alias("members")).where("members > 1").select("key")
    entries = materialize(spark, entries.join(shared, "key", "left_semi"), scratch_path(spark, "buckets"))
    pick = F.min(F.struct(F.xxhash64("doc_id", F.col("key") % PICKS).alias("order"), F.col("doc_id").alias("hub"))).alias("pick")
    tried = (entries.join(entries.groupBy("key").agg(pick), "key").where("doc_id != pick.hub")
             .groupBy(F.col("doc_id").alias("a")).agg(F.collect_set("pick").alias("picks"))
             .select("a", F.explode(F.slice(F.array_sort("picks"), 1, PICKS)).alias("pick")).select("a", F.col("pick.hub").alias("b")))
    likely = (tried.join(light.alias("x"), F.col("a") == F.col("x.doc_id")).join(light.alias("y"), F.col("b") == F.col("y.doc_id"))
              .where(may_link(banding)).select("a", "b", estimate().alias("estimate")))
    likely = materialize(spark, likely, scratch_path(spark, "likely"))
    # Local rows, even none, would start a second set of Python processes on every executor.
    links = spark.range(0).selectExpr("id as a", "id as b")
    joined = components(spark, links)

    def compare(pairs: DataFrame) -> None:
        link(materialize(spark, confirmed(with_sets(spark, docs, pairs, repeats), percent), scratch_path(spark, "confirmed")))

    def link(more: DataFrame) -> None:
        nonlocal links, joined
        if not more.isEmpty():
            links = links.unionByName(more)
            joined = materialize(spark, components(spark, links), scratch_path(spark, "components"))

    def component(ids: DataFrame, column: str, name: str) -> DataFrame:
        found = joined.select(F.col("id").alias(column), F.col("component").alias(name))
        return ids.join(found, column, "left").withColumn(name, F.coalesce(name, column))

    nearest = likely.groupBy("a").agg(F.max(F.struct("estimate", "b")).alias("best")).select("a", "best.b")
    nearest = materialize(spark, nearest, scratch_path(spark, "nearest"))
    compare(nearest)
    across = component(component(likely.join(nearest, ["a", "b"], "left_anti"), "a", "one"), "b", "two").where("one != two")
    compare(across.groupBy(F.least("one", "two"), F.greatest("one", "two")).agg(F.max(F.struct("estimate", "a", "b")).alias("best"))
            .select("best.a", "best.b"))

    placed = component(entries, "doc_id", "component")
    split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = placed.join(split.select("key"), "key", "left_semi").select("doc_id", "component").distinct()
    apart = materialize(spark, apart, scratch_path(spark, "apart"))
    texts = texts_of(docs, apart.select("doc_id"))
    shared = shared_shingles(spark, texts)
    rare = rarest(texts, percent, shared).join(apart, "doc_id")
    rare = materialize(spark, rare.distinct() if repeats else rare, scratch_path(spark, "rare"))
    met = (rare.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min(F.struct("own", "doc_id")).alias("hub"))
           .where("low < high").select("shingle", F.col("hub.doc_id").alias("b")))
    beside = rare.join(met, "shingle").where("doc_id != b").select(F.col("doc_id").alias("a"), "b").distinct()
    apart_by = materialize(spark, differences(with_sets(spark, docs, beside, repeats), percent, shared), scratch_path(spark, "differences"))
    link(apart_by.where("linked").select("a", "b"))
    entries = (component(apart_by, "a", "component").select("a", "b", "component", "size", "own", F.posexplode("shingles").alias("at", "shingle"))
               .withColumn("place", F.expr("own + at")))
    met = entries.groupBy("b", "shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    meeting = entries.join(met.select("b", "shingle"), ["b", "shingle"], "left_semi").join(light, F.col("a") == F.col("doc_id"))
    meeting = materialize(spark, meeting.drop("a", "own", "at"), scratch_path(spark, "meeting"))
    compare(meeting.alias("x").join(meeting.alias("y"), F.expr("x.b = y.b and x.shingle = y.shingle and x.component < y.component")
                                    & may_meet(percent) & may_link(banding))
            .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct())

    found = same.join(joined, same.one == joined.id, "left").select("digest", F.coalesce("component", "one").alias("group"))
    return (signed.select("doc_id", "n_shingles", "digest").join(found, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("group", "doc_id").alias("component_id"))
            .withColumn("kept", F.expr("doc_id <=> component_id")))
