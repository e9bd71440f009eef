"""Failure injection for tests."""

from pyspark.sql import SparkSession


def drop_cached_blocks(spark: SparkSession) -> list[int]:
    """Remove every cached block while the cache entries stay registered,
    as happens to the blocks of a lost executor; later reads rebuild them
    from lineage."""
    sc = spark.sparkContext
    master = sc._jsc.sc().env().blockManager().master()
    ids = [int(i) for i in sc._jsc.getPersistentRDDs().keySet().toArray()]
    for rdd_id in ids:
        master.removeRdd(rdd_id, True)
    return ids
