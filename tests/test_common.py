from pyspark.sql import functions as F

from parcelflow.operators.common import computed_once


def test_computed_once_keeps_rows_and_columns(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "n int, s string")
    out = computed_once(df.withColumn("u", F.upper("s")))
    assert out.columns == ["n", "s", "u"]
    assert sorted(out.collect(), key=str) == sorted(
        df.withColumn("u", F.upper("s")).collect(), key=str)
    plan = out.where(F.col("u").isNull())._jdf.queryExecution().executedPlan().toString()
    assert "Generate" in plan

