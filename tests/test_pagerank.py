import pytest
from pyspark.sql import functions as F

from linkrank.operators.edges import edges_among, whitespace_edges, wiki_edges
from linkrank.operators.layout import Layout
from linkrank.operators.ranking import build_links, initial_ranks, iterate_ranks, mean_rank, pagerank, rank_change
from linkrank.plans.graph_queries import ranks_until_converged
from tests.conftest import data_root

# Graph with a duplicate edge, a self-loop, a source without in-links (s), a
# node fed only by it (t) and a dangling node (d).
SPECIAL = [("s", "t"), ("t", "a"), ("a", "b"), ("a", "b"), ("a", "c"), ("b", "b"), ("b", "c"), ("c", "a"), ("c", "d")]
SPECIAL_RANKS = {
    0: {"s": 1.0, "t": 1.0, "a": 1.0, "b": 1.0, "c": 1.0},
    1: {"t": 1.0, "a": 1.425, "b": 1.0, "c": 1.0, "d": 0.575},
    2: {"a": 1.425, "b": 1.180625, "c": 1.180625, "d": 0.575},
    3: {"a": 0.651765625, "b": 1.257390625, "c": 1.257390625, "d": 0.651765625},
}


def edges(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


def as_dict(df):
    return {r.node: r.rank for r in df.collect()}


def assert_ranks(got, expected):
    assert set(got) == set(expected)
    for node, rank in expected.items():
        assert got[node] == pytest.approx(rank, rel=1e-12)


@pytest.mark.parametrize("k", [0, 1, 2, 3])
def test_special_cases(spark, k):
    assert_ranks(as_dict(pagerank(edges(spark, SPECIAL), k)), SPECIAL_RANKS[k])


def test_negative_iterations_give_initial_ranks(spark):
    assert_ranks(as_dict(pagerank(edges(spark, SPECIAL), -2)), SPECIAL_RANKS[0])


def test_chain_empties_and_mean_is_zero(spark):
    chain = edges(spark, [("x", "y"), ("y", "z")])
    assert as_dict(pagerank(chain, 1)) == {"y": 1.0, "z": 1.0}
    assert as_dict(pagerank(chain, 2)) == {"z": 1.0}
    empty = pagerank(chain, 3)
    assert empty.count() == 0
    assert mean_rank(empty).first()["avg_rank"] == 0.0


@pytest.mark.parametrize("layout", [
    Layout(integer_ids=True),
    Layout(integer_ids=True, key_partitions=40, partition_ranks=True, min_heavy_degree=5),
    Layout(integer_ids=True, cache_links=False),
])
def test_integer_ids_do_not_change_ranks(spark, layout):
    lines = spark.read.parquet(f"{data_root()}/sf0.001/web_lines.parquet")
    base = as_dict(pagerank(whitespace_edges(lines), 15, Layout(integer_ids=False)))
    links = build_links(whitespace_edges(lines), layout)
    try:
        assert links.dictionary is not None
        assert dict(links.links.dtypes)["src"] == "bigint"
    finally:
        links.release()
    assert_ranks(as_dict(pagerank(whitespace_edges(lines), 15, layout)), base)


@pytest.mark.parametrize("partitions", [16, 40])
def test_salting_hot_sources_does_not_change_ranks(spark, partitions):
    lines = spark.read.parquet(f"{data_root()}/sf0.001/web_lines.parquet")
    base = as_dict(pagerank(whitespace_edges(lines), 15, Layout(split_heavy_sources=False)))
    layout = Layout(key_partitions=partitions, partition_ranks=True, min_heavy_degree=5)
    links = build_links(whitespace_edges(lines), layout)
    try:
        assert links.salted
        assert links.hot_sources.count() < partitions
    finally:
        links.release()
    assert_ranks(as_dict(pagerank(whitespace_edges(lines), 15, layout)), base)


def test_a_hub_is_split_in_spread_layouts(spark):
    # Half of all edges leave one page.
    pairs = [("hub", f"n{i}") for i in range(400)] + [(f"n{i}", f"n{(i * 7 + 1) % 400}") for i in range(399)] + [("n399", "hub")]
    layout = Layout(spread_links=8, cache_links=False, min_heavy_degree=5)
    links = build_links(edges(spark, pairs), layout)
    try:
        largest = links.links.groupBy("src", "salt").count().agg(F.max("count")).first()[0]
        assert largest < 200
        assert {r.out_degree for r in links.links.where("src = 'hub'").collect()} == {400}
    finally:
        links.release()
    base = as_dict(pagerank(edges(spark, pairs), 4, Layout(split_heavy_sources=False)))
    assert_ranks(as_dict(pagerank(edges(spark, pairs), 4, layout)), base)


def test_input_order_and_duplicates_do_not_matter(spark):
    doubled = SPECIAL + list(reversed(SPECIAL))
    df = edges(spark, doubled).repartition(5)
    assert_ranks(as_dict(pagerank(df, 3)), SPECIAL_RANKS[3])


def test_ranks_are_at_least_the_reset_term(spark):
    lines = spark.read.parquet(f"{data_root()}/sf0.001/web_lines.parquet")
    low = pagerank(whitespace_edges(lines), 5).agg(F.min("rank")).first()[0]
    assert low >= 0.15


def test_plan_has_no_python_udf(spark):
    links = build_links(edges(spark, SPECIAL))
    try:
        steps = list(iterate_ranks(links, 2, Layout(checkpoint_every=0)))
        plan = steps[-1][1]._jdf.queryExecution().executedPlan().toString()
    finally:
        links.release()
    assert "EvalPython" not in plan


class Stop(Exception):
    pass


@pytest.mark.parametrize("ids", [False, True])
def test_restart_resumes_after_last_saved_iteration(spark, tmp_path, ids):
    lines = spark.read.parquet(f"{data_root()}/sf0.001/web_lines.parquet")
    layout = Layout(integer_ids=ids)
    state = str(tmp_path / "state")
    seen = []

    def stop_at_seven(info):
        seen.append(info.iteration)
        if info.iteration == 7:
            raise Stop()

    with pytest.raises(Stop):
        pagerank(whitespace_edges(lines), 15, layout, state_dir=state, report=stop_at_seven)
    assert seen == list(range(1, 8))
    seen.clear()
    resumed = as_dict(pagerank(whitespace_edges(lines), 15, layout, state_dir=state, report=lambda i: seen.append(i.iteration)))
    assert seen == list(range(6, 16))
    assert_ranks(resumed, as_dict(pagerank(whitespace_edges(lines), 15)))


def test_saved_ranks_of_another_input_are_refused(spark, tmp_path):
    state = str(tmp_path / "state")
    pagerank(edges(spark, [("a", "b"), ("b", "a")]), 2, state_dir=state)
    with pytest.raises(ValueError, match="another input"):
        pagerank(edges(spark, [("x", "y"), ("y", "x")]), 2, state_dir=state)


def test_links_among_pages_of_one_prefix(spark):
    lines = ["Category:A\tCategory:B", "Category:B\tCategory:A", "Category:A\tPage"]
    read = lambda rows: edges_among(wiki_edges(spark.createDataFrame([(r,) for r in rows], "value string")), "category:")
    assert as_dict(pagerank(read(lines), 3)) == pytest.approx({"category:a": 1.0, "category:b": 1.0})
    with pytest.raises(Exception):
        read([*lines, "no tab"]).collect()


def _change(a, b):
    same_nodes = set(a) == set(b)
    largest = max((abs(a[n] - b[n]) for n in set(a) & set(b)), default=0.0)
    return same_nodes, largest


def test_until_converged_stops_at_first_settled_iteration(spark):
    lines = spark.read.parquet(f"{data_root()}/sf0.001/web_lines.parquet")
    got = ranks_until_converged(whitespace_edges(lines), tolerance=1e-4).collect()
    k = got[0].iterations
    assert {r.iterations for r in got} == {k} and 1 < k < 100
    at_k = as_dict(pagerank(whitespace_edges(lines), k))
    assert_ranks({r.node: r.rank for r in got}, at_k)
    same, largest = _change(as_dict(pagerank(whitespace_edges(lines), k - 1)), at_k)
    assert same and largest <= 1e-4 * (1 + 1e-9)
    same, largest = _change(
        as_dict(pagerank(whitespace_edges(lines), k - 2)), as_dict(pagerank(whitespace_edges(lines), k - 1))
    )
    assert not same or largest > 1e-4 * (1 - 1e-9)


def test_empty_graph_gives_no_ranks(spark):
    empty = spark.createDataFrame([], "src string, dst string")
    assert pagerank(empty, 3).count() == 0
    assert mean_rank(pagerank(empty, 0)).first()["avg_rank"] == 0.0


def test_partitions_are_reported_when_ranks_are_too_many_to_broadcast(spark):
    edges = spark.createDataFrame([(f"n{i}", f"n{(i * 7 + j) % 50}") for i in range(50) for j in range(3)], "src string, dst string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    seen = []
    try:
        assert pagerank(edges, 7, report=seen.append).count() == 50
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert [info.iteration for info in seen] == list(range(1, 8))
    assert {info.ranks_partitions for info in seen} == {int(spark.conf.get("spark.sql.shuffle.partitions"))}


def test_kept_contributions_are_released_when_ranks_are_checkpointed(spark):
    layout = Layout(cache_contributions=True, checkpoint_every=2)
    links = build_links(edges(spark, SPECIAL), layout)
    held = lambda: len(spark.sparkContext._jsc.getPersistentRDDs())
    before = held()
    try:
        for k, _ in iterate_ranks(links, 6, layout):
            assert held() <= before + k % 2
    finally:
        links.release()


@pytest.mark.parametrize("ids", [False, True])
def test_one_more_iteration_shows_gained_and_lost_ranks(spark, ids):
    edges = spark.createDataFrame([("start", "a"), ("a", "b"), ("b", "a"), ("b", "end")], "src string, dst string")
    links = build_links(edges, Layout(integer_ids=ids))
    try:
        both = rank_change(links, initial_ranks(links))
        changes = {}
        for name in ("rank", "before"):
            side = links.decode(both.where(f"{name} IS NOT NULL").select("node", F.col(name).alias("rank")))
            changes[name] = {r.node: round(r.rank, 9) for r in side.collect()}
    finally:
        links.release()
    assert changes["before"] == {"start": 1.0, "a": 1.0, "b": 1.0}
    assert changes["rank"] == {"a": 1.425, "b": 1.0, "end": 0.575}
