"""Choosing rows by key without moving them.

Documents and messages are large, and the tables that say which of them to keep are
narrow.  A map of bits of fixed size goes to every task and tells of most rows at once
whether they are meant; only the few that share a bit with another key are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.session import scratch_path
from parcelflow.sinks.tables import materialize

#: Rows of 32,768 bits in a map: 8 MB at most.
MAP_ROWS = 2048
#: So many keys at most are sent to every task as they are, tens of MB.
FEW_KEYS = 200_000


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to differ from all columns."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def marked(rows: DataFrame, keys: list[str], wanted: DataFrame, found: bool = True) -> DataFrame:
    """The rows whose keys may be in ``wanted``, or with ``found=False`` all others.

    The keys are columns of both tables; nulls are keys like others.  All rows with a
    wanted key are found, and some more where the map is full.
    """
    place = F.pmod(F.xxhash64(*keys), F.lit(MAP_ROWS * 32768))
    row, bit = F.floor(place / 32768).cast("int"), (place % 32768).cast("long")
    part, at, bits = (free_name(rows, name) for name in ("_part", "_at", "_bits"))
    full = wanted.groupBy(row.alias(part)).agg(F.bitmap_construct_agg(bit).alias(bits))
    byte = f"cast(conv(hex(substring({bits}, cast({at} div 8 as int) + 1, 1)), 16, 10) as bigint)"
    hit = f"coalesce(getbit({byte}, cast({at} % 8 as int)) = 1, false)"
    return (rows.withColumns({part: row, at: bit}).join(F.broadcast(full), part, "inner" if found else "left")
            .where(hit if found else f"not {hit}").select(rows.columns))


def left_out(rows: DataFrame, keys: list[str], unwanted: DataFrame) -> DataFrame:
    """The rows whose keys are not in the stored table ``unwanted``, also on a stream.

    A few keys go to every task; of many only the map does, and the rows that it marks are joined.
    """
    if unwanted.limit(FEW_KEYS + 1).count() <= FEW_KEYS:
        return rows.join(F.broadcast(unwanted), keys, "left_anti")
    return marked(rows, keys, unwanted, found=False).unionByName(marked(rows, keys, unwanted).join(unwanted, keys, "left_anti"))


def one_of_each(spark: SparkSession, rows: DataFrame, keys: list[str], counted: DataFrame) -> DataFrame:
    """One row for each key that is to stay.

    ``counted`` has every key of ``rows`` once, with ``copies``, the number of its rows,
    and ``stays``.  Rows of keys that go, or that several rows share, set the map's bits;
    a row without its bit stays where it is.
    """
    unsure = counted.where("not stays or copies > 1")
    back = materialize(spark, marked(counted.where("stays"), keys, unsure).select(*keys, "copies"), scratch_path(spark, "unsure"))
    some = marked(rows, keys, back).alias("r")
    same = [F.col(f"r.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
    again = some.join(back.alias("b"), same, "left_semi")
    if not back.where("copies > 1").isEmpty():
        again = again.dropDuplicates(keys)
    return marked(rows, keys, unsure, found=False).unionByName(again)
