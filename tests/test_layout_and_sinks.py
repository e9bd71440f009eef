import ast

from pyspark.sql import functions as F

from linkrank.operators.layout import coalesce_partitions, partition_by_key, partition_profile, rebalance
from linkrank.operators.ranking import planned_partitions


def test_partition_profile_laws(spark):
    # A hub source with a third of the edges, plus many small sources.
    pairs = [("hub", f"t{i}") for i in range(300)] + [(f"s{i}", f"t{i % 50}") for i in range(600)]
    edges = spark.createDataFrame(pairs, "src string, dst string")
    keyed = partition_by_key(edges, 30, "src")
    profile = partition_profile(keyed).collect()
    assert len(profile) <= 30 and all(0 <= r.partition < 30 and r.rows >= 1 for r in profile)
    assert sum(r.rows for r in profile) == len(pairs)
    assert max(r.rows for r in profile) >= 300
    per_source = keyed.withColumn("p", F.spark_partition_id()).groupBy("src").agg(F.countDistinct("p").alias("n"))
    assert {r.n for r in per_source.collect()} == {1}


def test_rebalance_and_coalesce_keep_every_row(spark):
    df = spark.range(0, 5000).withColumn("k", F.lit("same key"))
    spread = rebalance(df, 200)
    assert planned_partitions(spread) == 200 and spread.count() == 5000
    merged = coalesce_partitions(spread, 30)
    used = merged.select(F.spark_partition_id().alias("p")).distinct().count()
    assert 1 <= used <= 30 and merged.count() == 5000
    assert sorted(r.id for r in merged.select("id").collect()) == list(range(5000))
