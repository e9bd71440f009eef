"""Links after their pages have moved to new titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import split_tabs
from linkrank.session import stored


def parse_moves(lines: DataFrame, value: str = "value") -> DataFrame:
    """``title, new`` from lines ``Old title<TAB>New title``, lower-cased; lines without a tab are left out."""
    parts = lines.where(F.col(value).contains("\t")).select(split_tabs(F.lower(F.col(value))).alias("parts"))
    return parts.select(F.col("parts")[0].alias("title"), F.col("parts")[1].alias("new"))


def final_titles(moves: DataFrame) -> DataFrame:
    """``title, final``: where each moved title leads in the end.

    Left out are titles whose way meets one that moved to several places, or
    comes back to a title.  Every round doubles how many moves a title has
    followed, so chains of a thousand moves take ten rounds; what is still
    under way after as many moves as there are titles goes in a circle.
    """
    several = F.min("new") != F.max("new")
    ways = moves.groupBy("title").agg(F.when(~several, F.min("new")).alias("to"), several.alias("done"))
    ways = stored(ways, "moves")
    total, followed = ways.count(), 1
    while followed <= total and not ways.where("NOT done").isEmpty():
        next_ = ways.select(F.col("title").alias("to"), F.col("to").alias("further"), F.col("done").alias("next_done"))
        ahead = ways.where("NOT done").join(next_, "to", "left").select(
            "title",
            F.when(F.col("next_done").isNull(), F.col("to")).otherwise(F.col("further")).alias("to"),
            F.coalesce("next_done", F.lit(True)).alias("done"),
        )
        ways, followed = stored(ways.where("done").unionByName(ahead), "moves"), 2 * followed
    return ways.where("done AND to IS NOT NULL").select("title", F.col("to").alias("final"))


def resolve_edges(edges: DataFrame, moves: DataFrame) -> DataFrame:
    """Distinct ``src, dst`` with both ends of every link taken to their final titles."""
    final = final_titles(moves)
    for end in ("src", "dst"):
        # Pairs are unique here, so copies of a link don't add to a popular title's share of the join.
        edges = edges.select("src", "dst").distinct().join(final.withColumnRenamed("title", end), end, "left")
        edges = edges.withColumn(end, F.coalesce("final", end)).drop("final")
    return edges.select("src", "dst").distinct()
