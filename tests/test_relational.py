from pyspark.sql import functions as F

from setlist.operators.relational import preview_rows
from setlist.sources.tables import sql_over_views


def test_sql_over_views_rebinds_names(spark):
    first = spark.createDataFrame([(1,), (2,)], "k int")
    second = spark.createDataFrame([(5,)], "k int")
    assert sql_over_views(spark, "SELECT sum(k) AS s FROM raw", raw=first).first()["s"] == 3
    assert sql_over_views(spark, "SELECT sum(k) AS s FROM raw", raw=second).first()["s"] == 5


def test_preview_is_ordered_top_k(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("v"))
    got = preview_rows(df, ["v"], 5)
    assert [r["v"] for r in got.collect()] == [0, 1, 2, 3, 4]
    assert "TakeOrderedAndProject" in got._jdf.queryExecution().executedPlan().toString()
