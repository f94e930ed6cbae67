from pyspark.sql import functions as F

from marketlens.llm.membership import KeyFilter


def test_no_key_is_denied_and_few_others_pass(spark):
    keys = spark.range(0, 200_000, 20).union(spark.sql("select cast(null as long)"))
    held = KeyFilter(keys)
    rows = spark.range(200_000).union(spark.sql("select cast(null as long)")).where(held.may_hold(F.col("id")))
    got = rows.agg(F.count_if(F.col("id") % 20 == 0), F.count("*"), F.count_if(F.col("id").isNull())).first()
    assert got[0] == 10_000 and got[1] < 10_500 and got[2] == 0


def test_no_keys(spark):
    held = KeyFilter(spark.range(0))
    assert spark.range(10).where(held.may_hold(F.col("id"))).count() == 0
