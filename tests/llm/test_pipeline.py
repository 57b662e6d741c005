import os

from corpus_pipeline import STAGES, run, without_exact_copies, without_near_copies
from parcelflow.sources.tables import read_table


def test_stages_keep_columns_and_drop_copies(spark, data_root):
    data_dir = f"{data_root}/odd"
    docs = read_table(spark, data_dir, "documents").selectExpr("*", "doc_id as _id", "'clash' as kept")
    columns, before = docs.columns, docs.count()
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, data_dir).cache()
        assert docs.columns == columns
        assert before * 0.5 < docs.count() <= before
        before = docs.count()
    assert docs.selectExpr("lower(text)").distinct().count() == before
    assert docs.where("text rlike '[0-9a-f]{32}'").isEmpty()


def test_whole_run(spark, data_root):
    assert os.environ["TOKENIZER_DIR"]
    pieces = run(spark, f"{data_root}/odd")
    assert pieces.where("size(ids) != length").isEmpty() and pieces.count() > 100


def test_different_texts_stay_whatever_their_ids(spark):
    words = [" ".join(f"{name}{i}" for i in range(60)) for name in "abcdef"]
    rows = [(None, words[0]), (None, words[0]), (None, words[1]), (7, words[2]), (7, words[3]), (7, words[3]), (8, words[4]), (9, words[4]),
            (9, words[5]), (None, words[2])]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, _id int")
    for stage in (without_exact_copies, without_near_copies):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert sorted(r.text for r in kept.collect()) == words
    near = docs.limit(0).unionByName(spark.createDataFrame([(None, words[0], 1), (None, words[0] + " end", 1), (None, words[1], 1)], docs.schema))
    assert without_near_copies(spark, near, "").count() == 2
