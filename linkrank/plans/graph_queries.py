"""Queries over the web and wiki link tables (``web_lines``, ``wiki_lines``).

Each function takes a session and the folder holding the tables and
returns a DataFrame.  The tables store one raw line per row together with
the file it came from and its position, exactly as a crawl or dump delivers
them; parsing, filtering and deduplication happen here on Spark.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.functions.text import parse_rank_line, split_tabs, split_whitespace
from linkrank.operators import edges as E
from linkrank.operators import graph as G
from linkrank.operators import sketches as S
from linkrank.operators.layout import KEEP, Layout, partition_by_key, partition_profile, rebalance
from linkrank.operators.random_walks import monte_carlo_ranks
from linkrank.operators.ranking import (
    attach_ranks,
    build_links,
    contributions,
    damp,
    initial_ranks,
    iterate_ranks,
    mean_rank,
    pagerank,
    planned_partitions,
    rank_change,
    settle,
    sum_contributions,
)
from linkrank.sources.lines import table_lines
from linkrank.sources.ranks import read_ranks, write_ranks
from linkrank.sources.tables import read_table
from linkrank.session import checkpoint_dir, scratch_path

log = logging.getLogger(__name__)

# Iteration counts of the two standard rankings.
WEB_ITERATIONS = 15
WIKI_ITERATIONS = 10

# Partition counts used by the layout demonstrations.
KEY_PARTITIONS = 30
SPREAD_PARTITIONS = 200

# Prefix of wiki link files; other files in a dump folder are not links.
LINK_FILE_PREFIX = "link"


# ---------------------------------------------------------------- inputs

def web_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The web edge-list lines as stored."""
    return read_table(spark, sf_dir, "web_lines")


def wiki_link_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows of wiki link files only (file name starts with 'link', case-sensitive)."""
    return read_table(spark, sf_dir, "wiki_lines").where(F.col("file_name").startswith(LINK_FILE_PREFIX))


def web_edges(spark: SparkSession, sf_dir: str, keep=()) -> DataFrame:
    """Per-line ``src, dst`` of the web edge list (no deduplication)."""
    return E.whitespace_edges(web_lines(spark, sf_dir), keep=keep)


def wiki_edges(spark: SparkSession, sf_dir: str, keep=()) -> DataFrame:
    """Per-kept-line ``src, dst`` of the wiki link files (no deduplication)."""
    return E.wiki_edges(wiki_link_lines(spark, sf_dir), keep=keep)


def web_ranks(
    spark: SparkSession,
    sf_dir: str,
    iterations: int = WEB_ITERATIONS,
    layout: Layout = Layout(),
    text_line_ends: bool = False,
) -> DataFrame:
    """Web ranks over the stored lines.  With ``text_line_ends`` a CR at the
    very end of a line counts as part of the line end, as when the lines are
    read from a text file."""
    lines = web_lines(spark, sf_dir)
    if text_line_ends:
        lines = table_lines(lines)
    return pagerank(E.whitespace_edges(lines), iterations, layout)


def wiki_ranks(
    spark: SparkSession,
    sf_dir: str,
    iterations: int = WIKI_ITERATIONS,
    layout: Layout = Layout(),
    text_line_ends: bool = False,
) -> DataFrame:
    """Wiki ranks over the stored link-file lines; without ``text_line_ends``
    a trailing CR stays part of the last title."""
    lines = wiki_link_lines(spark, sf_dir)
    if text_line_ends:
        lines = table_lines(lines)
    return pagerank(E.wiki_edges(lines), iterations, layout)


# ---------------------------------------------------------------- parsing

def edges_whitespace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``line_id, src, dst`` for every web line."""
    return web_edges(spark, sf_dir, keep=("line_id",))


def wiki_namespace_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``line_id, value`` of the wiki link lines the namespace filter keeps."""
    return E.filter_namespaces(wiki_link_lines(spark, sf_dir)).select("line_id", "value")


def edges_wiki(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``line_id, src, dst`` for every kept wiki link line, lower-cased."""
    return wiki_edges(spark, sf_dir, keep=("line_id",))


def edges_distinct(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct wiki edges with the number of kept lines giving each."""
    return E.edge_copies(wiki_edges(spark, sf_dir))


def web_line_triage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each web line: no_separator, comment, empty_source, extra_fields or edge."""
    lines = web_lines(spark, sf_dir)
    parts = split_whitespace("value")
    enough = F.size(parts) >= 2
    verdict = (
        F.when(~enough, F.lit("no_separator"))
        .when(F.get(parts, 0).startswith("#"), F.lit("comment"))
        .when(F.col("value").rlike(r"^(?U)[\s\x1c-\x1f]"), F.lit("empty_source"))
        .when(F.coalesce(F.get(parts, 2), F.lit("")) != "", F.lit("extra_fields"))
        .otherwise(F.lit("edge"))
    )
    return lines.select(
        "line_id",
        "file_name",
        verdict.alias("verdict"),
        F.when(enough, F.get(parts, 0)).alias("src"),
        F.when(enough, F.get(parts, 1)).alias("dst"),
    )


def wiki_line_triage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each wiki dump line: skipped_file, dropped_namespace, no_tab or edge."""
    lines = read_table(spark, sf_dir, "wiki_lines")
    value = F.col("value")
    verdict = (
        F.when(~F.col("file_name").startswith(LINK_FILE_PREFIX), F.lit("skipped_file"))
        .when(value.contains(":") & ~value.contains("Category:"), F.lit("dropped_namespace"))
        .when(~value.contains("\t"), F.lit("no_tab"))
        .otherwise(F.lit("edge"))
    )
    parts = split_tabs(F.lower(value))
    is_edge = verdict == "edge"
    return lines.select(
        "line_id",
        "file_name",
        verdict.alias("verdict"),
        F.when(is_edge, F.get(parts, 0)).alias("src"),
        F.when(is_edge, F.get(parts, 1)).alias("dst"),
    )


def wiki_namespace_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link lines per source-title namespace, and how many the filter keeps."""
    lines = wiki_link_lines(spark, sf_dir)
    first = F.substring_index(F.col("value"), "\t", 1)
    namespace = F.when(first.contains(":"), F.substring_index(first, ":", 1)).otherwise(F.lit(""))
    kept = (~F.col("value").contains(":") | F.col("value").contains("Category:")).cast("long")
    return lines.groupBy(namespace.alias("namespace")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(kept).alias("kept")
    )


def wiki_case_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lower-cased titles written in several spellings: title, spellings, uses."""
    kept = E.filter_namespaces(wiki_link_lines(spark, sf_dir))
    parts = split_tabs("value")
    titles = kept.select(F.explode(F.slice(parts, 1, 2)).alias("written"))
    return (
        titles.groupBy(F.lower("written").alias("title"))
        .agg(F.countDistinct("written").alias("spellings"), F.count(F.lit(1)).alias("uses"))
        .where(F.col("spellings") >= 2)
    )


# ---------------------------------------------------------------- edge tables and degrees

def adjacency_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each web source with its distinct targets as a sorted list."""
    return E.adjacency_lists(web_edges(spark, sf_dir))


def out_degree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each web source's number of distinct targets."""
    return E.out_degree(web_edges(spark, sf_dir))


def in_degree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each web target's number of distinct linking sources."""
    return E.in_degree(web_edges(spark, sf_dir))


def graph_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row: lines, distinct edges, nodes, sources, self-loops, sources without in-links, dangling nodes."""
    return G.graph_profile(web_edges(spark, sf_dir))


def degree_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many web nodes have each out-degree and each in-degree."""
    return G.degree_distribution(web_edges(spark, sf_dir))


def dangling_nodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Web targets without out-links, with their in-degree."""
    return G.dangling_nodes(web_edges(spark, sf_dir))


def source_only_nodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Web sources nobody links to, with their out-degree."""
    return G.source_only_nodes(web_edges(spark, sf_dir))


def reciprocal_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of wiki pages that link to each other."""
    return G.reciprocal_links(wiki_edges(spark, sf_dir))


def hub_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 web sources with the most distinct targets, with their share of all edges."""
    return G.hub_sources(web_edges(spark, sf_dir), 20)


def weakly_connected_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each web node with the least id of its weakly connected component."""
    return G.weakly_connected_components(web_edges(spark, sf_dir))


def approx_distinct_nodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct web node ids."""
    return S.approx_distinct_nodes(web_edges(spark, sf_dir))


def approx_top_targets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Web targets receiving at least 0.5% of all lines, with their line counts."""
    return S.top_targets(web_edges(spark, sf_dir))


def edge_sample(spark: SparkSession, sf_dir: str, seed: int = 42) -> DataFrame:
    """A reproducible 1% sample of the distinct web edges (seeded hash per edge)."""
    return S.edge_sample(web_edges(spark, sf_dir), 0.01, seed)


# ---------------------------------------------------------------- layout

def partition_by_key_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per source: its distinct edges and how many partitions hold them (always 1)."""
    keyed = partition_by_key(E.distinct_edges(web_edges(spark, sf_dir)), KEY_PARTITIONS, "src")
    return (
        keyed.withColumn("partition", F.spark_partition_id())
        .groupBy("src")
        .agg(F.count(F.lit(1)).alias("edges"), F.countDistinct("partition").alias("partitions"))
    )


def rebalance_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct wiki edges spread round robin over 200 partitions: rows and partitions."""
    spread = rebalance(E.distinct_edges(wiki_edges(spark, sf_dir)), SPREAD_PARTITIONS)
    n = planned_partitions(spread)
    return spread.agg(F.count(F.lit(1)).alias("rows")).select("rows", F.lit(n).cast("long").alias("partitions"))


def coalesce_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parsed web lines over 200 partitions merged into at most 30: rows and partitions."""
    merged = rebalance(web_edges(spark, sf_dir), SPREAD_PARTITIONS).coalesce(KEY_PARTITIONS)
    counted = merged.withColumn("partition", F.spark_partition_id())
    return counted.agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("partition").cast("long").alias("partitions")
    )


def cache_reuse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct web edges kept in memory while degree results reuse them, then released.

    The edges are materialised in the checkpoint folder before the cache is
    released, so the returned frame never reads the released cache.
    """
    checkpoint_dir(spark)
    held = E.distinct_edges(web_edges(spark, sf_dir)).persist(KEEP)
    try:
        edges = held.count()
        out_total = E.out_degree(held).agg(F.sum("out_degree")).first()[0] or 0
        in_total = E.in_degree(held).agg(F.sum("in_degree")).first()[0] or 0
        if not edges == out_total == in_total:
            raise AssertionError("degree totals disagree with the held edge table")
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()


def partition_profile_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per partition of the distinct web edges keyed by source into 30 partitions."""
    keyed = partition_by_key(E.distinct_edges(web_edges(spark, sf_dir)), KEY_PARTITIONS, "src")
    return partition_profile(keyed)


# ---------------------------------------------------------------- ranking steps

def rank_init(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank 1.0 for every wiki node with an out-link."""
    return initial_ranks(wiki_edges(spark, sf_dir))


def _first_iteration(spark: SparkSession, sf_dir: str):
    """Links and first-iteration ranks as lazy frames.

    The link table's build-time caches are released before returning, so
    the frames recompute from lineage and leave nothing cached behind.
    """
    links = build_links(web_edges(spark, sf_dir), Layout(cache_links=False))
    links.release()
    ranks1 = damp(sum_contributions(contributions(attach_ranks(links, initial_ranks(links)))))
    return links, ranks1


def links_ranks_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct web edges with the source's out-degree and its rank after one iteration."""
    links, ranks1 = _first_iteration(spark, sf_dir)
    return attach_ranks(links, ranks1)


def rank_contributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per distinct edge: the source's first-iteration rank divided by its out-degree."""
    links, ranks1 = _first_iteration(spark, sf_dir)
    joined = attach_ranks(links, ranks1)
    return joined.select("src", "dst", (F.col("rank") / F.col("out_degree")).alias("contribution"))


def contribution_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Contributions each node receives in the second iteration, summed."""
    links, ranks1 = _first_iteration(spark, sf_dir)
    return sum_contributions(contributions(attach_ranks(links, ranks1)))


def rank_damping(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Second-iteration ranks: 0.85 * summed contributions + 0.15."""
    return damp(contribution_sum(spark, sf_dir))


def web_rank_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean web rank after 15 iterations over ranked nodes (0.0 if none)."""
    return mean_rank(web_ranks(spark, sf_dir, text_line_ends=True))


def rank_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean wiki rank after 10 iterations over ranked nodes (0.0 if none)."""
    return mean_rank(wiki_ranks(spark, sf_dir))


# ---------------------------------------------------------------- rank reports

def _ranked_top(ranks: DataFrame, n: int) -> DataFrame:
    order = [F.col("rank").desc(), F.col("node").asc()]
    best = ranks.orderBy(*order).limit(n)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"), "node", "rank"
    )


def top_ranked_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 100 highest-ranked web pages after 15 iterations (ties by node)."""
    return _ranked_top(web_ranks(spark, sf_dir), 100)


def wiki_top_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 highest-ranked category pages after 10 iterations."""
    ranks = wiki_ranks(spark, sf_dir).where(F.col("node").startswith("category:"))
    return _ranked_top(ranks, 20)


def wiki_category_subgraph_ranks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Category pages ranked by the links among them alone, after 10 iterations."""
    edges = E.wiki_edges(table_lines(wiki_link_lines(spark, sf_dir)))
    return pagerank(E.edges_among(edges, "category:"), WIKI_ITERATIONS)


def approx_rank_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate quantiles of the web ranks after 15 iterations."""
    return S.rank_quantiles(web_ranks(spark, sf_dir))


def _traced(edges: DataFrame, iterations: int):
    """Yield every iteration's ranks, each materialised in the checkpoint folder."""
    layout = Layout(checkpoint_every=1)
    links = build_links(edges, layout)
    try:
        for k, ranks in iterate_ranks(links, iterations, layout):
            yield k, (settle(ranks) if k == 0 else ranks)
    finally:
        links.release()


def rank_survival_by_iteration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per iteration 0..15: ranked nodes, their mean rank (0.0 if none) and total."""
    rows = []
    for k, ranks in _traced(web_edges(spark, sf_dir), WEB_ITERATIONS):
        rows.append(
            ranks.agg(
                F.lit(k).cast("int").alias("iteration"),
                F.count(F.lit(1)).alias("nodes"),
                F.coalesce(F.avg("rank"), F.lit(0.0)).alias("mean_rank"),
                F.coalesce(F.sum("rank"), F.lit(0.0)).alias("total_rank"),
            )
        )
    return _union_all(rows)


def pagerank_iteration_trace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every wiki node's rank after each iteration 0..10 it is ranked in."""
    parts = [
        ranks.select("node", F.lit(k).cast("int").alias("iteration"), "rank")
        for k, ranks in _traced(wiki_edges(spark, sf_dir), WIKI_ITERATIONS)
    ]
    return _union_all(parts)


def rank_change_last_iteration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ranks after 14 and 15 iterations side by side, with their difference."""
    kept = {}
    for k, ranks in _traced(web_edges(spark, sf_dir), WEB_ITERATIONS):
        if k >= WEB_ITERATIONS - 1:
            kept[k] = ranks
    before = kept[WEB_ITERATIONS - 1].withColumnRenamed("rank", "rank_14")
    after = kept[WEB_ITERATIONS].withColumnRenamed("rank", "rank_15")
    return before.join(after, "node", "full_outer").select(
        "node", "rank_14", "rank_15", (F.col("rank_15") - F.col("rank_14")).alias("delta")
    )


def ranks_until_converged(
    edges: DataFrame, tolerance: float = 1e-6, max_iterations: int = 100
) -> DataFrame:
    """Iterate until the ranked node set stops changing and no rank moves by
    more than ``tolerance`` (or ``max_iterations``): ``node, rank, iterations``.

    Each iteration is checkpointed together with the ranks before it, of which
    only two numbers reach the driver.  So many iterations pay for replacing
    the node names by ids first.
    """
    links = build_links(edges, Layout(integer_ids=True))
    try:
        ranks, stop = settle(initial_ranks(links)), 0
        while stop < max_iterations:
            both, stop = settle(rank_change(links, ranks)), stop + 1
            change = both.agg(
                F.count_if(F.col("before").isNull() | F.col("rank").isNull()).alias("moved"),
                F.max(F.abs(F.col("rank") - F.col("before"))).alias("largest"),
            ).first()
            ranks = both.where("rank IS NOT NULL").select("node", "rank")
            if change["moved"] == 0 and (change["largest"] or 0.0) <= tolerance:
                break
        return settle(links.decode(ranks)).select("node", "rank", F.lit(stop).cast("int").alias("iterations"))
    finally:
        links.release()


def web_pagerank_until_converged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Web ranks iterated until they settle (set unchanged, no change above 1e-6)."""
    return ranks_until_converged(web_edges(spark, sf_dir))


# ---------------------------------------------------------------- rank text round trips

def rank_text_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Web ranks written as rank lines, then read back as ``node, rank``."""
    path = scratch_path(spark, "rank-lines")
    write_ranks(web_ranks(spark, sf_dir, text_line_ends=True), path)
    return read_ranks(spark, path)


def rank_text_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Web ranks written as part files of rank lines: each line with its parsed node and rank."""
    path = scratch_path(spark, "rank-lines")
    write_ranks(web_ranks(spark, sf_dir, text_line_ends=True), path)
    written = spark.read.text(path).withColumnRenamed("value", "line").where(F.col("line") != "")
    node, rank = parse_rank_line("line")
    return written.select("line", node.alias("node"), rank.alias("rank"))


def rank_text_sink_single(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Web ranks written into one data file: ``node, rank, data_files``."""
    path = scratch_path(spark, "rank-lines")
    write_ranks(web_ranks(spark, sf_dir, text_line_ends=True), path, single_file=True)
    lines = spark.read.text(path).where(F.col("value") != "")
    files = lines.select(F.col("_metadata.file_path")).distinct().count()
    return read_ranks(spark, path).withColumn("data_files", F.lit(files).cast("long"))


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out



def pagerank_monte_carlo(spark: SparkSession, sf_dir: str, walks_per_node: int = 16, seed: int = 7) -> DataFrame:
    """Web rank estimates from random walks: ``node, rank, visits``."""
    return monte_carlo_ranks(web_edges(spark, sf_dir), walks_per_node=walks_per_node, seed=seed)
