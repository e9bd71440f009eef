"""A stored table of distinct edges that follows the dumps of a crawl.

The table is a folder.  ``base-<number>`` holds all edges as of a dump and
``changes-<number>`` what later dumps added and removed, so an update writes
the changes only.  A folder counts once its write is complete: an update that
was stopped leaves the table as it was, and repeating it gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.edges import distinct_edges
from linkrank.session import complete_folders, new_folder

BASE, CHANGES = "base-", "changes-"


def edge_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """``src, dst, change``: the edges found in one of the tables only, 'added' (later) or 'removed' (earlier).

    Both tables are counted together by edge, which takes one shuffle and no
    join; a hub's edges are spread over all partitions.
    """
    side = lambda edges, number: edges.select("src", "dst", F.lit(number).alias("side"))
    both = side(earlier, 0).unionByName(side(later, 1)).groupBy("src", "dst").agg(F.min("side").alias("a"), F.max("side").alias("b"))
    return both.where("a = b").select("src", "dst", F.when(F.col("a") == 1, "added").otherwise("removed").alias("change"))


def create_edge_table(edges: DataFrame, path: str, number: int = 0) -> None:
    """Store the distinct ``edges`` as those of dump ``number``."""
    distinct_edges(edges).write.parquet(new_folder(path, BASE, number))


def _versions(spark: SparkSession, path: str) -> tuple[int, str, dict[int, str]]:
    """Number and folder of the latest complete base, and the changes after it by number."""
    bases = complete_folders(spark, path, BASE)
    if not bases:
        raise FileNotFoundError(f"{path} holds no complete edge table")
    last = max(bases)
    changes = complete_folders(spark, path, CHANGES)
    return last, bases[last], {n: changes[n] for n in sorted(changes) if n > last}


def read_edge_table(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The distinct ``src, dst`` of the latest dump, or of the last one ``before`` a number."""
    _, base, changes = _versions(spark, path)
    edges = spark.read.parquet(base)
    chosen = [p for n, p in changes.items() if before is None or n < before]
    if not chosen:
        return edges
    sign = F.when(F.col("change") == "added", 1).otherwise(-1)
    changed = spark.read.schema("src string, dst string, change string").parquet(*chosen).select("src", "dst", sign.alias("sign"))
    # An edge is there if it was added once more than removed.
    counted = edges.select("src", "dst", F.lit(1).alias("sign")).unionByName(changed).groupBy("src", "dst").agg(F.sum("sign").alias("times"))
    return counted.where("times > 0").select("src", "dst")


def update_edge_table(spark: SparkSession, path: str, later: DataFrame, number: int) -> DataFrame:
    """Bring the table up to date with the full dump ``later``; return what that changed.

    An update that is already complete isn't done again.
    """
    base, _, changes = _versions(spark, path)
    if number not in changes:
        if number <= max([base, *changes]):
            raise ValueError(f"{path} is already at dump {max([base, *changes])}")
        edge_changes(read_edge_table(spark, path), later).write.parquet(new_folder(path, CHANGES, number))
        changes = _versions(spark, path)[2]
    return spark.read.schema("src string, dst string, change string").parquet(changes[number])


def compact_edge_table(spark: SparkSession, path: str) -> None:
    """Write all edges as a new base, so that readers needn't add up earlier changes."""
    changes = _versions(spark, path)[2]
    if changes:
        create_edge_table(read_edge_table(spark, path), path, max(changes))
