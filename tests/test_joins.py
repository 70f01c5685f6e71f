"""Lookups on nullable keys: same matches as a plain join, no NULL-key hot spot."""

from pyspark.sql import functions as F

from shoplake.operators.joins import lookup


def test_lookup_matches_plain_join(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (None, "c"), (3, "d")],
                                 "k long, v string")
    right = spark.createDataFrame([(1, "x"), (3, "y"), (3, "z")], "k long, w string")
    for how in ["left", "left_anti", "left_semi"]:
        got = sorted(map(tuple, lookup(left, right, ["k"], how).collect()), key=repr)
        want = sorted(map(tuple, left.join(right, "k", how).select(
            *left.columns, *(["w"] if how == "left" else [])).collect()), key=repr)
        assert got == want, how
        assert sorted(map(tuple, lookup(left, right, ["k"], how, buckets=0).collect()), key=repr) == want, how


def test_null_keys_spread_over_partitions(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    previous = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        left = spark.range(20000).select(
            F.when(F.col("id") % 3 == 0, F.col("id")).alias("k"), F.col("id").alias("v"))
        right = spark.range(0, 20000, 3).select(F.col("id").alias("k"), F.lit("hit").alias("w"))
        joined = lookup(left, right, ["k"]).withColumn("p", F.spark_partition_id())
        nulls_per_partition = (joined.where(F.col("k").isNull()).groupBy("p").count()
                               .agg(F.max("count").alias("m"), F.count(F.lit(1)).alias("n")).first())
        assert nulls_per_partition.n > 1
        assert nulls_per_partition.m < left.where(F.col("k").isNull()).count()
        assert joined.where(F.col("w") == "hit").count() == right.count()
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
