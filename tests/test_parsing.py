import ast

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from linkrank.functions.text import parse_rank_line, rank_line
from linkrank.operators.edges import edge_copies, whitespace_edges, wiki_edges


def lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, value string")


# Edge-list lines made up for the test, including odd separators and comments.
WHITESPACE_CASES = [
    ("1 2", ("1", "2")),
    ("1\t \t2 3", ("1", "2")),
    ("01 A", ("01", "A")),
    (" 1 2", ("", "1")),
    ("1 ", ("1", "")),
    ("# Nodes: 4", ("#", "Nodes:")),
    ("1 2", ("1", "2")),
    ("1 2", ("1", "2")),
    ("1\x1c2", ("1", "2")),
    ("1\t2\r", ("1", "2")),
]


def test_whitespace_dialect(spark):
    got = whitespace_edges(lines(spark, [c for c, _ in WHITESPACE_CASES]), keep=("line_id",))
    by_id = {r.line_id: (r.src, r.dst) for r in got.collect()}
    assert [by_id[i] for i in range(len(WHITESPACE_CASES))] == [e for _, e in WHITESPACE_CASES]


@pytest.mark.parametrize("bad", ["1", ""])
def test_line_without_separator_fails(spark, bad):
    with pytest.raises(PySparkException, match="fewer than 2 fields"):
        whitespace_edges(lines(spark, ["1 2", bad])).collect()


def test_malformed_lines_can_be_dropped(spark):
    got = whitespace_edges(lines(spark, ["1 2", "1", ""]), on_malformed="drop").collect()
    assert [(r.src, r.dst) for r in got] == [("1", "2")]


# Wiki link lines made up for the test.
WIKI_CASES = [
    ("New York\tParis", ("new york", "paris")),
    ("NEW YORK\t\tparis\tx", ("new york", "paris")),
    ("A\tCategory:B", ("a", "category:b")),
    ("Talk:A\tCategory:B", ("talk:a", "category:b")),
    ("A\tSubCategory:B", ("a", "subcategory:b")),
    ("A\tcategory:B", None),
    ("A\tFile:B", None),
    ("Film: Part 2\tB", None),
    ("Talk:A", None),
    ("ΣΟΦΑΣ\tİstanbul", ("σοφας", "i̇stanbul")),
    ("a\tb\r", ("a", "b\r")),
]


def test_wiki_dialect(spark):
    got = wiki_edges(lines(spark, [c for c, _ in WIKI_CASES]), keep=("line_id",))
    by_id = {r.line_id: (r.src, r.dst) for r in got.collect()}
    expected = {i: e for i, (_, e) in enumerate(WIKI_CASES) if e is not None}
    assert by_id == expected


@pytest.mark.parametrize("bad", ["A B", "Category:A"])
def test_kept_wiki_line_without_tab_fails(spark, bad):
    with pytest.raises(PySparkException, match="fewer than 2 fields"):
        wiki_edges(lines(spark, ["a\tb", bad])).collect()


def test_wiki_copies_count_case_and_tab_variants(spark):
    got = edge_copies(wiki_edges(lines(spark, ["A\tB", "a\t\tb", "A\tB\tC", "A\tC"]))).collect()
    assert sorted((r.src, r.dst, r.copies) for r in got) == [("a", "b", 3), ("a", "c", 1)]


node_text = st.text(
    alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00"), max_size=12
)
rank_value = st.floats(min_value=0.0, max_value=1e12, allow_nan=False, allow_infinity=False)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(node_text, rank_value), min_size=1, max_size=8, unique_by=lambda t: t[0]))
def test_rank_lines_are_python_tuple_literals(spark, rows):
    df = spark.createDataFrame(rows, "node string, rank double")
    text = df.select(rank_line("node", "rank").alias("line")).collect()
    assert sorted(ast.literal_eval(r.line) for r in text) == sorted(rows)
    node, rank = parse_rank_line("line")
    back = spark.createDataFrame([(r.line,) for r in text], "line string").select(node.alias("n"), rank.alias("r"))
    assert sorted((r.n, r.r) for r in back.collect()) == sorted(rows)


def test_no_python_udf_in_parsing_plans(spark):
    plan = wiki_edges(lines(spark, ["a\tb"]))._jdf.queryExecution().executedPlan().toString()
    plan += whitespace_edges(lines(spark, ["a b"])).select(rank_line(F.col("src"), F.lit(1.0)))._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan
