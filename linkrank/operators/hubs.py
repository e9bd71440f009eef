"""Hub and authority scores (Kleinberg, "Authoritative sources in a
hyperlinked environment", 1999)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.edges import distinct_edges
from linkrank.operators.ranking import LinkTable, attach_ranks, build_links
from linkrank.session import checkpoint_dir


def _passed_on(table: LinkTable, scores: DataFrame) -> DataFrame:
    """``node, rank``: the scores of all nodes that link to each node, added up."""
    return attach_ranks(table, scores).groupBy(F.col("dst").alias("node")).agg(F.sum("rank").alias("rank"))


def _scaled(scores: DataFrame) -> DataFrame:
    """``scores`` (already computed) divided by the square root of the sum of their squares."""
    norm = scores.agg(F.sqrt(F.sum(F.col("rank") * F.col("rank")))).first()[0]
    return scores.select("node", (F.col("rank") / F.lit(norm or 1.0)).alias("rank"))


def hubs_and_authorities(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """``node, hub, authority`` for every node of ``edges``, each scaled to a length of 1.

    An authority is the sum of the hubs that link to it, a hub the sum of the
    authorities it links to; all hubs start at 1.  A node without out-links
    has hub 0, one without in-links authority 0.  The links are kept in
    memory once by source and once by target, with hot nodes split, so each
    half step shuffles partial sums only.  As both steps are linear, scaling
    once in an iteration gives the same scores as after each half.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    checkpoint_dir(edges.sparkSession)
    unique = distinct_edges(edges).checkpoint()
    forward = build_links(unique)
    backward = build_links(unique.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    try:
        hubs = forward.sources.select(F.col("src").alias("node"), F.lit(1.0).alias("rank"))
        for _ in range(iterations):
            authorities = _passed_on(forward, hubs).checkpoint()
            hubs = _scaled(_passed_on(backward, authorities).checkpoint())
        authorities = _scaled(authorities)
        names = lambda rows, name: rows.select("node", F.col("rank").alias(name))
        joined = names(hubs, "hub").join(names(authorities, "authority"), "node", "full").na.fill(0.0, ["hub", "authority"])
        return joined.checkpoint()
    finally:
        forward.release()
        backward.release()
