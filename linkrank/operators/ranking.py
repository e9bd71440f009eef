"""Fixed-iteration, unnormalised PageRank as a chain of DataFrame steps.

With E the distinct edges and deg(u) the number of distinct targets of u::

    rank_0(u)   = 1.0                                    for every source u
    rank_k+1(v) = 0.15 + 0.85 * sum(rank_k(u) / deg(u))  over (u, v) in E with u ranked

A node that receives nothing in an iteration gets no row (it does not get
0.15), so the loss cascades; a dangling node receives rank but passes none
on; nothing is normalised.  Zero or negative iterations return the initial
ranks.

Each iteration is a join of the links with the current ranks, one
contribution per edge, and a grouped sum with map-side partial sums.  With
the default layout the links are hash-partitioned by source and kept in
memory, and the summed ranks come out of their shuffle already partitioned
the same way, so an iteration costs one shuffle of partial sums.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.operators.edges import distinct_edges
from linkrank.operators.layout import KEEP, Layout
from linkrank.session import checkpoint_dir, complete_folders, new_folder, shuffle_partitions

log = logging.getLogger(__name__)

# The fixed constants of the recurrence: share passed along links, and the
# amount every reached node gets.
DAMPING = 0.85
RESET = 0.15


@dataclass
class LinkTable:
    """Distinct edges with their source's out-degree, laid out for the loop.

    In keyed layouts the links are hash-partitioned by ``src``.  When some
    sources hold more than a partition's share of the edges, links of every
    layout have a ``salt`` column too: such a source's edges are split over
    several salt values, and ``hot_sources`` lists those sources with their
    salt count.
    """

    links: DataFrame
    sources: DataFrame
    partitions: int
    keyed: bool
    hot_sources: DataFrame | None = None
    dictionary: DataFrame | None = None
    kept: list[DataFrame] = field(default_factory=list)

    @property
    def salted(self) -> bool:
        return self.hot_sources is not None

    def decode(self, ranks: DataFrame) -> DataFrame:
        """Ranks keyed by node name (the loop may key them by node id)."""
        if self.dictionary is None:
            return ranks
        return ranks.withColumnRenamed("node", "node_id").join(self.dictionary, "node_id", "left").select("node", "rank")

    def encode(self, ranks: DataFrame) -> DataFrame:
        """Ranks keyed the way the loop keys them."""
        if self.dictionary is None:
            return ranks
        return ranks.join(self.dictionary, "node", "left").select(F.col("node_id").alias("node"), "rank")

    def release(self) -> None:
        for df in self.kept:
            df.unpersist()
        self.kept.clear()


def _degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))


def _edge_stats(degrees: DataFrame):
    """(distinct edges, largest out-degree) in one small aggregation."""
    row = degrees.agg(
        F.coalesce(F.sum("out_degree"), F.lit(0)).alias("edges"),
        F.coalesce(F.max("out_degree"), F.lit(0)).alias("largest"),
    ).first()
    return int(row["edges"]), int(row["largest"])


def _hot_sources(degrees: DataFrame, stats, partitions: int, layout: Layout) -> DataFrame | None:
    """Sources too large for one partition, with the number of salt values for each.

    A source is hot when it has more edges than both ``min_heavy_degree`` and
    an average partition (total / partitions).  Fewer than ``partitions``
    sources can pass that bar and their salt counts add up to less than
    2 * ``partitions``, so the table is small enough to broadcast whatever
    the size of the graph.
    """
    edges, largest = stats
    threshold = max(layout.min_heavy_degree, edges // partitions)
    if largest <= threshold:
        return None
    return degrees.where(F.col("out_degree") > threshold).select(
        F.col("src").alias("hot_src"),
        F.ceil(F.col("out_degree") / F.lit(threshold)).cast("int").alias("salts"),
        F.col("out_degree").alias("hot_degree"),
    )


def node_dictionary(unique: DataFrame) -> DataFrame:
    """``node, node_id``: a 64-bit id for every name seen as src or dst.

    Ids are unique but not dense; the table is checkpointed so every later
    use sees the same ids.
    """
    nodes = (
        unique.select(F.col("src").alias("node"))
        .unionByName(unique.select(F.col("dst").alias("node")))
        .distinct()
    )
    return nodes.select("node", F.monotonically_increasing_id().alias("node_id")).checkpoint(eager=True)


def encode_edges(unique: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace both endpoint names by their ids (two shuffle joins; adaptive
    execution splits a skewed endpoint's partition)."""
    src_ids = dictionary.select(F.col("node").alias("src"), F.col("node_id").alias("src_id"))
    dst_ids = dictionary.select(F.col("node").alias("dst"), F.col("node_id").alias("dst_id"))
    return (
        unique.join(src_ids, "src")
        .join(dst_ids, "dst")
        .select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"))
    )


def hashed_edges(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct edges with a 64-bit hash for each name, and ``node, node_id`` to find the names again.

    Unlike numbers, hashes need no join to get into the edges.  The names are
    counted against their hashes: should two share one, all are hashed anew.
    """
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node")).where("node IS NOT NULL")
    names = ends.distinct().checkpoint(eager=True)
    total = names.count()
    for salt in count():
        hashed = lambda name: F.when(F.col(name).isNotNull(), F.xxhash64(name, F.lit(salt)))
        dictionary = names.select("node", hashed("node").alias("node_id"))
        if dictionary.select("node_id").distinct().count() == total:
            return distinct_edges(edges.select(hashed("src").alias("src"), hashed("dst").alias("dst"))), dictionary


def build_links(edges: DataFrame, layout: Layout = Layout()) -> LinkTable:
    """Deduplicate ``edges`` (``src, dst``) and lay them out per ``layout``."""
    spark = edges.sparkSession
    n = layout.key_partitions or shuffle_partitions(spark)
    dictionary = None
    if layout.keyed and layout.integer_ids:
        checkpoint_dir(spark)
        unique, dictionary = hashed_edges(edges)
    else:
        unique = distinct_edges(edges)
    # Parsing and deduplicating the raw lines is the most expensive step;
    # keep the result while the laid-out link table is built from it.
    unique = unique.persist(KEEP)
    degrees = _degrees(unique).persist(KEEP)
    staged = [unique, degrees]

    stats = _edge_stats(degrees)
    hot = _hot_sources(degrees, stats, n, layout) if layout.split_heavy_sources else None
    key = ["src"]
    if hot is not None:
        hot = hot.persist(KEEP)
        key = ["src", "salt"]
        salts = F.coalesce(F.col("salts"), F.lit(1))
        unique = unique.join(F.broadcast(hot), F.col("src") == F.col("hot_src"), "left").select(
            "src", "dst", F.pmod(F.xxhash64("dst"), salts).cast("int").alias("salt"), "hot_degree"
        )
    # A source in one piece has all its edges in one group; a split one brings its degree along.
    part_degree = F.count(F.lit(1)).over(Window.partitionBy(*key))
    links = unique.repartition(n, *key).sortWithinPartitions(*key).select(
        *key, "dst", (part_degree if hot is None else F.coalesce("hot_degree", part_degree)).alias("out_degree")
    )
    if not layout.keyed:
        n = layout.spread_links
        links = links.repartition(n)
    table = LinkTable(
        links=links, sources=degrees, partitions=n, keyed=layout.keyed, hot_sources=hot, dictionary=dictionary
    )
    if hot is not None:
        table.kept.append(hot)
    if layout.cache_links:
        table.links = table.links.persist(KEEP)
        table.links.count()
        table.kept.append(table.links)
    else:
        # Read from the checkpoint folder by every iteration, in the same partitions.
        checkpoint_dir(spark)
        table.links = table.links.checkpoint(eager=True)
    # The rank vectors start from the (small) degree table, so it stays; the
    # staged edge tables go.
    table.kept.append(degrees)
    for df in staged:
        if df is not degrees:
            df.unpersist()
    return table


def initial_ranks(links: LinkTable | DataFrame) -> DataFrame:
    """Rank 1.0 for every node with an out-link (not 1/N)."""
    sources = links.sources if isinstance(links, LinkTable) else _degrees(distinct_edges(links))
    return sources.select(F.col("src").alias("node"), F.lit(1.0).alias("rank"))


def attach_ranks(table: LinkTable, ranks: DataFrame) -> DataFrame:
    """``src, dst, out_degree, rank``: the links whose source is ranked, with its rank.

    The ranks of hot sources are repeated once per salt value; every other
    node keeps a single row with salt 0.  The rank vector is used once, so
    the plan grows linearly with the iterations.
    """
    links, same = table.links, F.col("src") == F.col("node")
    if table.salted:
        salts = F.sequence(F.lit(0), F.coalesce(F.col("salts"), F.lit(1)) - 1)
        ranks = ranks.join(F.broadcast(table.hot_sources), F.col("node") == F.col("hot_src"), "left").select(
            "node", F.explode(salts).alias("node_salt"), "rank"
        )
        same = same & (F.col("salt") == F.col("node_salt"))
    return links.join(ranks, same).select("src", "dst", "out_degree", "rank")


def contributions(joined: DataFrame) -> DataFrame:
    """One contribution per edge: the source's rank shared evenly over its targets."""
    return joined.select(
        F.col("dst").alias("node"),
        (F.col("rank") / F.col("out_degree")).alias("contribution"),
    )


def sum_contributions(contribs: DataFrame) -> DataFrame:
    """``node, total``: contributions summed per target, partially before the shuffle."""
    return contribs.groupBy("node").agg(F.sum("contribution").alias("total"))


def damp(totals: DataFrame) -> DataFrame:
    """Next rank from summed contributions: 0.85 * total + 0.15."""
    return totals.select("node", (F.col("total") * DAMPING + RESET).alias("rank"))


def _iteration_contributions(links: LinkTable, ranks: DataFrame, layout: Layout) -> DataFrame:
    if links.keyed and layout.partition_ranks:
        ranks = ranks.repartition(links.partitions, "node")
    contribs = contributions(attach_ranks(links, ranks))
    if layout.contribution_partitions:
        contribs = contribs.repartition(layout.contribution_partitions)
    if layout.coalesce_contributions:
        contribs = contribs.coalesce(layout.coalesce_contributions)
    return contribs


def rank_step(links: LinkTable, ranks: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """One iteration: ranks_k -> ranks_k+1."""
    return damp(sum_contributions(_iteration_contributions(links, ranks, layout)))


def rank_change(links: LinkTable, ranks: DataFrame) -> DataFrame:
    """``node, rank, before``: the ranks after one more iteration beside those before it.

    A node without a rank in one of the two has null there.  The old ranks go
    through the shuffle that adds up the contributions, so no join compares them.
    """
    none = F.lit(None).cast("double")
    received = contributions(attach_ranks(links, ranks)).withColumn("before", none)
    held = ranks.select("node", none.alias("contribution"), F.col("rank").alias("before"))
    both = received.unionByName(held).groupBy("node").agg(F.sum("contribution").alias("total"), F.max("before").alias("before"))
    return both.select("node", (F.col("total") * DAMPING + RESET).alias("rank"), "before")


@dataclass
class IterationInfo:
    """What happened in one iteration (partition counts are plan-time values)."""

    iteration: int
    links_partitions: int
    ranks_partitions: int
    contributions_partitions: int


def planned_partitions(df: DataFrame) -> int:
    """Partition count of ``df``'s physical plan, read without running a job.

    Under adaptive execution this is the count planned before any runtime
    coalescing.
    """
    plan = df._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        # The plan with its shuffles; without them, the two sides of a join may differ in their partitions.
        plan = plan.initialPlan()
    return int(plan.outputPartitioning().numPartitions())


# Prefix of the rank state folders written for restarts.
_STATE_PREFIX = "ranks-"


def _latest_saved(spark: SparkSession, state_dir: str, limit: int) -> tuple[int, str] | None:
    """(iteration, path) of the latest complete saved state at or below ``limit``."""
    saved = {k: p for k, p in complete_folders(spark, state_dir, _STATE_PREFIX).items() if k <= limit}
    if not saved:
        return None
    best = max(saved)
    return best, saved[best]


def edge_fingerprint(edges: DataFrame) -> str:
    """Edge lines and the sum of their hashes: tells one input from another, whatever its order."""
    row = edges.agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")).alias("hashes")
    ).first()
    return f"{row['lines']}:{row['hashes'] or 0}"


def iterate_ranks(
    links: LinkTable,
    iterations: int,
    layout: Layout = Layout(),
    state_dir: str | None = None,
    save_every: int = 5,
    report: Callable[[IterationInfo], None] | None = None,
    input_id: str = "",
) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(k, ranks_k)`` for k = start .. iterations.

    ``start`` is 0, or with ``state_dir`` the last iteration saved there by
    an earlier, stopped run with the same inputs.  Ranks are written to
    ``state_dir`` every ``save_every`` iterations and at the end, so a
    restarted run repeats at most ``save_every - 1`` iterations.  Saved ranks
    carry ``input_id``, and those of another input are refused.

    The yielded frames are lazy unless a checkpoint or save has just cut
    their lineage; kept rank vectors are released when the generator ends.
    """
    spark = links.links.sparkSession
    start, ranks = 0, None
    if state_dir is not None:
        saved = _latest_saved(spark, state_dir, max(iterations, 0))
        rows = spark.read.parquet(saved[1]) if saved is not None else None
        first = rows.select("input_id").first() if rows is not None else None
        if first is not None:
            if first["input_id"] != input_id:
                raise ValueError(f"{state_dir} holds the ranks of another input; use a new folder")
            start, ranks = saved[0], links.encode(rows.select("node", "rank"))
            log.info("resuming ranking after saved iteration %d", start)
    if ranks is None:
        ranks = initial_ranks(links)
    checkpoint_dir(spark)

    kept: list[DataFrame] = []
    try:
        yield start, links.decode(ranks)
        for k in range(start + 1, iterations + 1):
            contribs = _iteration_contributions(links, ranks, layout)
            if layout.cache_contributions:
                contribs = contribs.persist(KEEP)
                kept.append(contribs)
            ranks = damp(sum_contributions(contribs))
            if report is not None:
                report(
                    IterationInfo(
                        iteration=k,
                        links_partitions=planned_partitions(links.links),
                        ranks_partitions=planned_partitions(ranks),
                        contributions_partitions=planned_partitions(contribs),
                    )
                )
            if state_dir is not None and (k % save_every == 0 or k == iterations):
                # Saved by node name, so a rerun can resume with a new dictionary;
                # each save goes to a fresh folder and counts once complete.
                path = new_folder(state_dir, _STATE_PREFIX, k)
                links.decode(ranks).withColumn("input_id", F.lit(input_id)).write.parquet(path)
                ranks = links.encode(spark.read.parquet(path).select("node", "rank"))
            elif layout.checkpoint_every and k % layout.checkpoint_every == 0:
                ranks = ranks.checkpoint(eager=True)
            elif layout.cache_ranks:
                ranks = ranks.persist(KEEP)
                kept.append(ranks)
            if layout.checkpoint_every and k % layout.checkpoint_every == 0:
                # The ranks just written need nothing that earlier iterations kept.
                while kept:
                    kept.pop().unpersist()
            yield k, links.decode(ranks)
    finally:
        for df in kept:
            df.unpersist()


def settle(ranks: DataFrame) -> DataFrame:
    """Materialise ``ranks`` into the checkpoint folder so caches can be released."""
    return ranks.checkpoint(eager=True)


def pagerank(
    edges: DataFrame,
    iterations: int,
    layout: Layout = Layout(),
    state_dir: str | None = None,
    save_every: int = 5,
    report: Callable[[IterationInfo], None] | None = None,
) -> DataFrame:
    """Ranks (``node, rank``) after ``iterations`` over the ``src, dst`` edges.

    The result is materialised in the session's checkpoint folder, and every table kept in memory on the way is released,
    so the returned frame is cheap to reuse.
    """
    links = build_links(edges, layout)
    try:
        final = None
        input_id = edge_fingerprint(edges) if state_dir is not None else ""
        for _, ranks in iterate_ranks(links, iterations, layout, state_dir, save_every, report, input_id):
            final = ranks
        return settle(final)
    finally:
        links.release()


def mean_rank(ranks: DataFrame) -> DataFrame:
    """One row ``avg_rank``: the mean over ranked nodes, 0.0 when there are none."""
    return ranks.agg(F.coalesce(F.avg("rank"), F.lit(0.0)).alias("avg_rank"))
