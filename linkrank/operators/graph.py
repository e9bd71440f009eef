"""Graph profiles over edge tables: degrees, special nodes, reciprocity,
hubs and weakly connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.edges import distinct_edges, out_degree
from linkrank.operators.ranking import encode_edges, node_dictionary
from linkrank.session import checkpoint_dir, stored


def node_degrees(edges: DataFrame) -> DataFrame:
    """``node, out_degree, in_degree`` for every id seen as src or dst.

    One pass over the distinct edges: each edge counts once for its source
    and once for its target, summed with partial aggregation, so hubs and
    popular targets never meet in one task and no table is joined.
    """
    unique = distinct_edges(edges)
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    ends = unique.select(F.col("src").alias("node"), one.alias("o"), zero.alias("i")).unionByName(
        unique.select(F.col("dst").alias("node"), zero.alias("o"), one.alias("i"))
    )
    return ends.groupBy("node").agg(F.sum("o").alias("out_degree"), F.sum("i").alias("in_degree"))


def graph_profile(edges: DataFrame) -> DataFrame:
    """One row: lines, distinct_edges, nodes, sources, self_loops, no_in_links, dangling.

    Three aggregations (lines, distinct edges, node degrees) are stacked and
    summed, each with partial aggregation, so no table is joined to another.
    """
    zero = F.lit(0).cast("long")
    names = ["lines", "distinct_edges", "self_loops", "nodes", "sources", "no_in_links", "dangling"]

    def row(**values):
        return [values.get(n, zero).alias(n) for n in names]

    lines = edges.select(*row(lines=F.lit(1).cast("long")))
    unique = distinct_edges(edges).select(
        *row(distinct_edges=F.lit(1).cast("long"), self_loops=(F.col("src") == F.col("dst")).cast("long"))
    )
    is_source, is_target = F.col("out_degree") > 0, F.col("in_degree") > 0
    roles = node_degrees(edges).select(
        *row(
            nodes=F.lit(1).cast("long"),
            sources=is_source.cast("long"),
            no_in_links=(is_source & ~is_target).cast("long"),
            dangling=(is_target & ~is_source).cast("long"),
        )
    )
    stacked = lines.unionByName(unique).unionByName(roles)
    order = ["lines", "distinct_edges", "nodes", "sources", "self_loops", "no_in_links", "dangling"]
    return stacked.agg(*[F.coalesce(F.sum(n), zero).alias(n) for n in order])


def degree_distribution(edges: DataFrame) -> DataFrame:
    """``kind ('out'|'in'), degree, nodes``: how many nodes have each degree (0 omitted)."""
    degrees = node_degrees(edges)
    kinds = degrees.select(
        F.explode(
            F.array(
                F.struct(F.lit("out").alias("kind"), F.col("out_degree").alias("degree")),
                F.struct(F.lit("in").alias("kind"), F.col("in_degree").alias("degree")),
            )
        ).alias("d")
    ).select("d.kind", "d.degree")
    return kinds.where(F.col("degree") > 0).groupBy("kind", "degree").agg(F.count(F.lit(1)).alias("nodes"))


def dangling_nodes(edges: DataFrame) -> DataFrame:
    """``node, in_degree`` for targets that never occur as a source."""
    return node_degrees(edges).where(F.col("out_degree") == 0).select("node", "in_degree")


def source_only_nodes(edges: DataFrame) -> DataFrame:
    """``node, out_degree`` for sources that never occur as a target."""
    return node_degrees(edges).where(F.col("in_degree") == 0).select("node", "out_degree")


def reciprocal_links(edges: DataFrame) -> DataFrame:
    """``node_a, node_b`` (a < b) for every pair linked both ways; self-links excluded.

    Each direction is keyed on the ordered pair, so the join key is unique
    per side and hub pages do not concentrate in one task.
    """
    unique = distinct_edges(edges)
    forward = unique.where(F.col("src") < F.col("dst")).select(
        F.col("src").alias("node_a"), F.col("dst").alias("node_b")
    )
    backward = unique.where(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("node_a"), F.col("src").alias("node_b")
    )
    return forward.join(backward, ["node_a", "node_b"])


def hub_sources(edges: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` sources with the most distinct targets: position, src, out_degree, share."""
    degrees = out_degree(edges)
    order = [F.col("out_degree").desc(), F.col("src").asc()]
    best = degrees.orderBy(*order).limit(n).withColumn("total", F.lit(None).cast("long"))
    total = degrees.agg(F.sum("out_degree").alias("total")).select(
        F.lit(None).cast("string").alias("src"), F.lit(None).cast("long").alias("out_degree"), "total"
    )
    # At most n + 1 rows meet here, so the global windows below are tiny.
    stacked = best.unionByName(total).withColumn("total", F.max("total").over(Window.partitionBy()))
    return stacked.where(F.col("src").isNotNull()).select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"),
        "src",
        "out_degree",
        (F.col("out_degree") / F.col("total")).alias("share"),
    )


def _linked_to_least(pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``m``, the least of ``u`` and its neighbours.

    A node may have most pairs of the graph.  The changed key makes Spark
    shuffle the aggregated side anew, and a join of two freshly shuffled
    sides is one whose large partitions adaptive execution splits.
    """
    flipped = F.bitwise_not("u").alias("flipped")
    least = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).select(flipped, "m")
    return pairs.select(flipped, "v").join(least, "flipped").select(F.bitwise_not("flipped").alias("u"), "v", "m")


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _round(pairs: DataFrame) -> DataFrame:
    """One large-star and one small-star step over pairs with ``v < u``."""
    large = _linked_to_least(_both_ways(pairs)).where(F.col("v") > F.col("u"))
    down = large.select(F.col("v").alias("u"), F.col("m").alias("v"))
    small = _linked_to_least(down)
    moved = small.select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))).alias("p"))
    return moved.select("p.*").where(F.col("u") != F.col("v")).distinct()


def component_labels(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (long columns ``u, v``).

    ``component`` is the least id that links lead to.  Null ends and links
    of a node to itself are left out, and so are nodes without other links.

    Alternates the large-star and small-star operations of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), until the
    pairs stay the same, which takes O(log^2 n) rounds.  Each round is
    checkpointed; a count and a hash over the pairs tell whether it changed
    anything.
    """
    checkpoint_dir(links.sparkSession)
    ends = links.where(F.col("u") != F.col("v"))
    pairs = ends.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    state = None
    while True:
        now = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state or not now[0]:
            break
        state, pairs = now, _round(pairs).checkpoint()
    labels = pairs.groupBy("u").agg(F.min("v").alias("component")).withColumnRenamed("u", "node")
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return labels.unionByName(roots)


def weakly_connected_components(edges: DataFrame) -> DataFrame:
    """``node, component``: each node with the least id (by code point) of its
    weakly connected component.

    Names get numbers of their own first, so no two nodes are ever taken for
    one; a component's least name is looked up once at the end.
    """
    checkpoint_dir(edges.sparkSession)
    unique = stored(distinct_edges(edges), "distinct-edges")
    names = node_dictionary(unique)
    labels = component_labels(encode_edges(unique, names).select(F.col("src").alias("u"), F.col("dst").alias("v")))
    placed = names.join(labels.withColumnRenamed("node", "node_id"), "node_id", "left").select(
        "node", F.coalesce("component", "node_id").alias("root")
    )
    least = placed.groupBy("root").agg(F.min("node").alias("component"))
    return placed.join(least, "root").select("node", "component")
