"""Streams over several files: equal to batch, restartable, late rows by mode."""

import os

import pytest

from parcelflow.operators import marking
from parcelflow.sources.topic import read_stored_topic, stream_stored_topic

from tests.cdc_messages import RECORD_SCHEMA, image, message, record


def append_file(spark, folder, recs, arrival):
    """Append one Parquet file and stamp its modification time as its arrival."""
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    spark.createDataFrame(recs, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    for name in set(os.listdir(folder)) - before:
        if name.endswith(".parquet"):
            os.utime(os.path.join(folder, name), (1.7e9 + arrival, 1.7e9 + arrival))


@pytest.mark.parametrize("few", [0, 100])
def test_repeated_positions_are_delivered_once(spark, scratch, monkeypatch, few):
    # Made-up records; two positions are stored twice, in one file and in different ones.
    monkeypatch.setattr(marking, "FEW_KEYS", few)
    recs = [record(message(after=image(customer=c, sid=i), op="c"), offset=i) for i, c in enumerate("ABCD")]
    append_file(spark, f"{scratch}/topic", recs[:3] + recs[:1], arrival=0)
    append_file(spark, f"{scratch}/topic", recs[2:], arrival=1)
    topic = read_stored_topic(spark, f"{scratch}/topic")
    assert sorted(r.offset for r in topic.collect()) == [0, 1, 2, 3]
    if few:  # no message moves
        assert "Exchange hashpartitioning" not in topic._jdf.queryExecution().executedPlan().toString()
    stream = stream_stored_topic(spark, f"{scratch}/topic", max_files_per_trigger=1)
    query = (stream.writeStream.option("checkpointLocation", f"{scratch}/cp").trigger(availableNow=True)
             .format("parquet").start(f"{scratch}/out"))
    query.awaitTermination()
    assert sorted(r.offset for r in spark.read.parquet(f"{scratch}/out").collect()) == [0, 1, 2, 3]
    assert query.lastProgress["stateOperators"] == []


def test_a_cluster_needs_a_shared_folder():
    from types import SimpleNamespace

    from parcelflow.session import checkpoint_root

    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError):
        checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
