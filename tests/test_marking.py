import pytest

from parcelflow.operators import marking
from parcelflow.operators.marking import marked, one_of_each


def test_marked_rows_hold_all_wanted_keys_and_few_others(spark):
    docs = spark.range(0, 20000).selectExpr("id - 5000 AS doc_id", "'x' AS text", "1 AS _part")
    wanted = spark.range(0, 3000).selectExpr("id * 7 - 5000 AS doc_id").where("doc_id < 15000")
    found = marked(docs, ["doc_id"], wanted)
    assert found.columns == docs.columns
    assert wanted.join(found, "doc_id", "left_anti").isEmpty()
    assert wanted.count() - 1 <= found.count() < wanted.count() + 50
    others = marked(docs, ["doc_id"], wanted, found=False)
    assert others.count() + found.count() == 20000 and others.join(wanted, "doc_id").isEmpty()


@pytest.mark.parametrize("map_rows", [2048, 0.01])
def test_one_of_each_key_that_stays(spark, monkeypatch, map_rows):
    """With a small map most keys share bits, and the join must tell them apart."""
    monkeypatch.setattr(marking, "MAP_ROWS", map_rows)
    rows = spark.range(0, 3000).selectExpr("if(id % 1000 = 0, null, id % 1000) AS a", "cast(if(id % 1000 < 500, id, 1) AS string) AS b",
                                           "id AS value")
    counted = rows.groupBy("a", "b").count().selectExpr("a", "b", "count AS copies", "coalesce(a, 0) % 3 = 0 AS stays")
    kept = one_of_each(spark, rows.repartition(7), ["a", "b"], counted).collect()
    want = {(r.a, r.b) for r in counted.where("stays").collect()}
    assert len(kept) == len(want) and {(r.a, r.b) for r in kept} == want
