"""How near the words taken from each source come to its target."""

import random

import pytest

from linkrank.llm import mixing
from tests.conftest import data_root


def off_target(rows):
    """By what share of its target the words taken from each source miss it."""
    taken, target = {}, {}
    for r in rows:
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
        assert r.taken in (0, r.size, 2 * r.size)
    return {s: abs(taken[s] - target[s]) / target[s] for s in taken if target[s]}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_every_source_comes_near_its_target(spark, dataset):
    off = off_target(mixing.mixed_sizes(spark, f"{data_root()}/{dataset}").collect())
    assert max(off.values()) < 0.01, off


def test_long_documents_do_not_spoil_the_mix(spark):
    draw = random.Random(1)
    rows = [(i, "w " * draw.choice((1, 5, 20, 60)), f"s{i % 5}") for i in range(700)]
    rows += [(1000 + i, "w " * 2500, f"s{i}") for i in range(5)] + [(2000, None, "s1"), (2001, "only this", None), (2001, "only this", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(docs).selectExpr("*", "copies * size AS taken").collect()
    off = off_target(mixed)
    assert len(mixed) == len(rows) and max(v for s, v in off.items() if s) < 0.002, off
