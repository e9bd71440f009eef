"""What links lead to: click depths, strongly connected components, and the
regions of a graph around its core.

All functions work on links between numbers (``src``, ``dst``); see
:func:`linkrank.operators.ranking.node_dictionary`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.edges import distinct_edges
from linkrank.operators.graph import node_degrees
from linkrank.operators.layout import KEEP
from linkrank.operators.ranking import encode_edges, node_dictionary
from linkrank.session import checkpoint_dir, scratch_path, stored

REACHED = "node long, depth int"


def _reversed(links: DataFrame) -> DataFrame:
    return links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def hops(links: DataFrame, starts: DataFrame) -> DataFrame:
    """``node, depth``: the fewest links from any of ``starts`` (column ``node``) to each node they lead to.

    Every round follows the links of the newly reached nodes only, and writes
    what it finds beside the earlier rounds.  There are as many rounds as the
    deepest node has clicks.
    """
    spark = links.sparkSession
    folder, depth = scratch_path(spark, "reached"), 0
    level = lambda d: f"{folder}/round={d}"
    reached = lambda: spark.read.schema(REACHED).parquet(*[level(d) for d in range(depth + 1)])
    starts.select("node", F.lit(0).alias("depth")).distinct().write.parquet(level(0))
    while True:
        newest = spark.read.schema(REACHED).parquet(level(depth))
        if newest.isEmpty():
            return reached()
        found = links.join(newest.select(F.col("node").alias("src")), "src").select(F.col("dst").alias("node")).distinct()
        # The few found nodes look up the many reached ones, not the other way round.
        known = reached().join(found, "node", "left_semi").select("node", F.lit(True).alias("known"))
        fresh = found.join(known, "node", "left").where("known IS NULL")
        fresh.select("node", F.lit(depth + 1).alias("depth")).write.parquet(level(depth + 1))
        depth += 1


def _trimmed(links: DataFrame) -> DataFrame:
    """``links`` without those that lie on no cycle because nothing leads to them or they lead nowhere."""
    size = None
    while True:
        now = links.count()
        if now == size or not now:
            return links
        size = now
        entered = links.select(F.col("dst").alias("src")).distinct()
        left = links.select(F.col("src").alias("dst")).distinct()
        links = links.join(entered, "src", "left_semi").join(left, "dst", "left_semi").select("src", "dst").checkpoint()


def _least_leading_to(links: DataFrame) -> DataFrame:
    """``node, colour``: the least node from which links lead to each node, itself included."""
    nodes = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    colours, moved = nodes.select("node", F.col("node").alias("colour"), F.lit(True).alias("moved")).checkpoint(), True
    while moved:
        # Only nodes with a new colour pass it on.
        passed = links.join(colours.where("moved").select(F.col("node").alias("src"), "colour"), "src")
        offered = passed.groupBy(F.col("dst").alias("node")).agg(F.min("colour").alias("offer"))
        better = F.coalesce(F.col("offer") < F.col("colour"), F.lit(False))
        colours = colours.join(offered, "node", "left").select(
            "node", F.when(better, F.col("offer")).otherwise(F.col("colour")).alias("colour"), better.alias("moved")
        ).checkpoint()
        moved = not colours.where("moved").isEmpty()
    return colours.select("node", "colour")


def cyclic_components(links: DataFrame) -> tuple[DataFrame, DataFrame | None, int | None]:
    """``(components, sides, pivot)``: ``node, component`` for the nodes that lie on a cycle with another node, and perhaps a few others.

    Two nodes share a component if links lead both ways between them; it is
    named by one of its nodes.  A node left out is a component by itself.
    The component around the best-linked node is
    found by a search in both directions, which settles most of a typical
    graph.  The others lie within what only one of the searches, or neither,
    has reached.  There, each node takes the colour of the least node that
    leads to it, and those of a colour that lead back to that node are its
    component (Orzan, "On distributed verification and verified
    distribution", 2004).

    ``pivot`` is the best-linked node and ``sides`` says where the others lie
    around it: ``side`` is 1 where it leads, 2 where it is led to from, 3 for both.
    """
    spark = links.sparkSession
    checkpoint_dir(spark)
    links = links.where("src <> dst").select("src", "dst").distinct().persist(KEEP)
    try:
        linked = F.col("in_degree").cast("double") * F.col("out_degree")
        pivot = node_degrees(links).orderBy(linked.desc(), "node").select("node").first()
        if pivot is None:
            return links.sparkSession.createDataFrame([], "node long, component long"), None, None
        pivot = pivot["node"]
        start = spark.range(1).select(F.lit(pivot).alias("node"))
        after, before = hops(links, start), hops(_reversed(links), start)
        sides = after.select("node", F.lit(1).alias("side")).union(before.select("node", F.lit(2))).groupBy("node").agg(F.sum("side").alias("side"))
        sides = stored(sides, "sides")
        found = sides.where("side = 3").select("node", F.lit(pivot).alias("component"))
        side_of = lambda end: sides.select(F.col("node").alias(end), F.col("side").alias(f"{end}_side"))
        placed = links.join(side_of("src"), "src", "left").join(side_of("dst"), "dst", "left")
        same = F.col("src_side").eqNullSafe(F.col("dst_side")) & (F.coalesce("src_side", F.lit(0)) != 3)
        rest = _trimmed(placed.where(same).select("src", "dst").checkpoint())
    finally:
        links.unpersist()
    while not rest.isEmpty():
        colours = _least_leading_to(rest)
        colour_of = lambda end: colours.select(F.col("node").alias(end), F.col("colour").alias(f"{end}_colour"))
        inner = rest.join(colour_of("src"), "src").join(colour_of("dst"), "dst").where("src_colour = dst_colour").select("src", "dst").checkpoint()
        members = stored(hops(_reversed(inner), colours.where("node = colour")).select("node").join(colours, "node"), "cycle")
        found = found.unionByName(members.select("node", F.col("colour").alias("component")))
        settled = lambda end: members.select(F.col("node").alias(end))
        rest = _trimmed(inner.join(settled("src"), "src", "left_anti").join(settled("dst"), "dst", "left_anti").select("src", "dst").checkpoint())
    return found, sides, pivot


def click_depths(edges: DataFrame, start: str) -> DataFrame:
    """``node, depth``: the fewest links from the node named ``start`` to each node; null if none lead there."""
    unique = distinct_edges(edges).persist(KEEP)
    try:
        checkpoint_dir(edges.sparkSession)
        names = node_dictionary(unique)
        links = encode_edges(unique, names).where("src <> dst").persist(KEEP)
        try:
            found = hops(links, names.where(F.col("node") == start).select(F.col("node_id").alias("node")))
        finally:
            links.unpersist()
    finally:
        unique.unpersist()
    return names.join(found.withColumnRenamed("node", "node_id"), "node_id", "left").select("node", "depth")


def bow_tie(edges: DataFrame) -> DataFrame:
    """``node, component, region`` for every node of ``edges``.

    ``component`` is the least name among the nodes that links lead to and
    from; ``region`` is 'core' for the largest component (of equals, the one
    with the least name), 'in' for nodes that lead to it, 'out' for those it
    leads to, and 'other'.
    """
    unique = distinct_edges(edges).persist(KEEP)
    try:
        checkpoint_dir(edges.sparkSession)
        names = node_dictionary(unique)
        links = stored(encode_edges(unique, names).where("src <> dst"), "links")
    finally:
        unique.unpersist()
    cycles, sides, pivot = cyclic_components(links)
    placed = names.join(cycles.withColumnRenamed("node", "node_id"), "node_id", "left")
    placed = stored(placed.select("node", "node_id", F.coalesce("component", "node_id").alias("root")), "components")
    labels = stored(placed.groupBy("root").agg(F.min("node").alias("component"), F.count(F.lit(1)).alias("size")), "component-names")
    largest = labels.orderBy(F.desc("size"), "component").select("root").first()
    if largest is not None and largest["root"] != pivot:
        core = placed.where(F.col("root") == largest["root"]).select(F.col("node_id").alias("node"))
        side = lambda rows, number: rows.select("node", F.lit(number).alias("side"))
        found = side(hops(links, core), 1).union(side(hops(_reversed(links), core), 2))
        sides = found.groupBy("node").agg(F.sum("side").alias("side"))
    elif largest is None:
        return edges.sparkSession.createDataFrame([], "node string, component string, region string")
    name = F.element_at(F.array(F.lit("out"), F.lit("in"), F.lit("core")), F.col("side").cast("int"))
    regions = sides.select(F.col("node").alias("node_id"), name.alias("region"))
    return placed.join(labels.select("root", "component"), "root").join(regions, "node_id", "left").select(
        "node", "component", F.coalesce("region", F.lit("other")).alias("region")
    )
