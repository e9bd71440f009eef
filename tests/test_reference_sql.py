"""Every table query against its DuckDB statement, on regular and odd data."""

import pytest

from linkrank.plans import export_queries as xq
from linkrank.plans import graph_queries as gq
from linkrank.plans.reference_sql import oracle_statements
from tests.compare import assert_same_rows, duck
from tests.conftest import data_root

QUERIES = {
    "web_rank_mean": gq.web_rank_mean,
    "rank_text_scan": gq.rank_text_scan,
    "rank_text_sink_single": gq.rank_text_sink_single,
    "weakly_connected_components": gq.weakly_connected_components,
    "web_line_triage": gq.web_line_triage,
    "wiki_line_triage": gq.wiki_line_triage,
    "csv_sink": xq.csv_sink,
    "edges_whitespace": gq.edges_whitespace,
    "wiki_namespace_filter": gq.wiki_namespace_filter,
    "edges_wiki": gq.edges_wiki,
    "edges_distinct": gq.edges_distinct,
    "adjacency_lists": gq.adjacency_lists,
    "out_degree": gq.out_degree,
    "in_degree": gq.in_degree,
    "rank_init": gq.rank_init,
    "links_ranks_join": gq.links_ranks_join,
    "rank_contributions": gq.rank_contributions,
    "contribution_sum": gq.contribution_sum,
    "rank_damping": gq.rank_damping,
    "rank_mean": gq.rank_mean,
    "partition_by_key": gq.partition_by_key_report,
    "rebalance": gq.rebalance_report,
    "coalesce_partitions": gq.coalesce_report,
    "approx_top_targets": gq.approx_top_targets,
    "cache_reuse": gq.cache_reuse,
    "graph_profile": gq.graph_profile,
    "degree_distribution": gq.degree_distribution,
    "dangling_nodes": gq.dangling_nodes,
    "source_only_nodes": gq.source_only_nodes,
    "reciprocal_links": gq.reciprocal_links,
    "hub_sources": gq.hub_sources,
    "top_ranked_pages": gq.top_ranked_pages,
    "wiki_top_categories": gq.wiki_top_categories,
    "rank_survival_by_iteration": gq.rank_survival_by_iteration,
    "pagerank_iteration_trace": gq.pagerank_iteration_trace,
    "rank_change_last_iteration": gq.rank_change_last_iteration,
    "wiki_namespace_counts": gq.wiki_namespace_counts,
    "wiki_case_collisions": gq.wiki_case_collisions,
    "sort_multi_key": xq.sort_multi_key,
    "sorted_top_n": xq.sorted_top_n,
    "export_sort_numeric_time": xq.export_sort_numeric_time,
    "export_country_counts": xq.export_country_counts,
    "export_dedup": xq.export_dedup,
    "export_latest_per_device": xq.export_latest_per_device,
    "export_timestamp_audit": xq.export_timestamp_audit,
    "export_top_n_per_country": xq.export_top_n_per_country,
    "export_late_rows": xq.export_late_rows,
    "export_partitioned_write": xq.export_partitioned_write,
    "export_hourly_counts": xq.export_hourly_counts,
    "export_device_summary": xq.export_device_summary,
    "export_typed_load": xq.export_typed_load,
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, name, dataset):
    folder = f"{data_root()}/{dataset}"
    result = QUERIES[name](spark, folder)
    expected = duck(folder).execute(oracle_statements()[name]).fetchall()
    assert_same_rows(result.collect(), expected, result.columns)
