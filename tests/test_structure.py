"""Graph structure, moved titles, stored edge tables and typed loads against
plain searches over small graphs."""

import datetime
import random

import numpy as np
import pytest

from linkrank.operators import dumps, hubs, moves, reach
from linkrank.operators.typed import EXPORT_TYPES, typed_rows
from linkrank.session import new_folder
from linkrank.operators.edges import wiki_edges


def edges_of(spark, pairs):
    return spark.createDataFrame(list(pairs), "src string, dst string")


def depths(pairs, starts):
    found, newest = {s: 0 for s in starts}, list(starts)
    after = {}
    for a, b in pairs:
        after.setdefault(a, set()).add(b)
    while newest:
        newest = [n for n in {b for a in newest for b in after.get(a, ())} if n not in found]
        found |= {n: max(found.values()) + 1 for n in newest}
    return found


def plain_bow_tie(pairs):
    nodes = {n for p in pairs for n in p}
    back = [(b, a) for a, b in pairs]
    label = {n: min(set(depths(pairs, [n])) & set(depths(back, [n]))) for n in nodes}
    sizes = {}
    for root in label.values():
        sizes[root] = sizes.get(root, 0) + 1
    best = min(sizes, key=lambda r: (-sizes[r], r))
    core = [n for n in nodes if label[n] == best]
    out, into = depths(pairs, core), depths(back, core)
    region = lambda n: "core" if label[n] == best else "out" if n in out else "in" if n in into else "other"
    return {n: (label[n], region(n)) for n in nodes}


def random_graphs():
    draw = random.Random(12)
    for nodes, links in ((12, 14), (50, 60)):
        yield {(f"n{draw.randrange(nodes)}", f"n{draw.randrange(nodes)}") for _ in range(links)}
    yield {("a", "a")}
    # The best-linked node is in the smaller cycle.
    yield {("x", "y"), ("y", "x")} | {(f"i{k}", "x") for k in range(5)} | {("x", f"o{k}") for k in range(5)} | {("1", "2"), ("2", "3"), ("3", "1")}


def test_bow_tie_matches_plain_search(spark):
    for pairs in random_graphs():
        got = {r.node: (r.component, r.region) for r in reach.bow_tie(edges_of(spark, [*pairs, *pairs])).collect()}
        assert got == plain_bow_tie(pairs)
    assert reach.bow_tie(edges_of(spark, []).limit(0)).count() == 0


def test_click_depths_match_plain_search(spark):
    chain = {(f"c{i}", f"c{i + 1}") for i in range(30)} | {("c9", "c3"), ("far", "c2"), ("c4", "c4")}
    for pairs, start in ((chain, "c0"), (chain, "missing"), (next(random_graphs()), "n1")):
        got = {r.node: r.depth for r in reach.click_depths(edges_of(spark, pairs), start).collect()}
        nodes = {n for p in pairs for n in p}
        found = depths(pairs, [start]) if start in nodes else {}
        assert got == {n: found.get(n) for n in nodes}


def test_hubs_and_authorities_match_dense_matrices(spark):
    draw = random.Random(4)
    pairs = sorted({(f"n{draw.randrange(30)}", f"n{draw.randrange(40)}") for _ in range(150)})
    names = sorted({n for p in pairs for n in p})
    table = np.zeros((len(names), len(names)))
    for a, b in pairs:
        table[names.index(a), names.index(b)] = 1
    hub = np.ones(len(names))
    for _ in range(10):
        authority = table.T @ hub
        authority /= np.linalg.norm(authority)
        hub = table @ authority
        hub /= np.linalg.norm(hub)
    got = {r.node: (r.hub, r.authority) for r in hubs.hubs_and_authorities(edges_of(spark, pairs + pairs[:9])).collect()}
    assert set(got) == set(names)
    assert np.allclose([got[n] for n in names], np.stack([hub, authority], 1), rtol=1e-12, atol=0)


def plain_resolve(pairs, moved):
    after = {}
    for a, b in moved:
        after.setdefault(a, set()).add(b)

    def end(title):
        at, seen = title, {title}
        while at in after:
            if len(after[at]) > 1:
                return title
            (at,) = after[at]
            if at in seen:
                return title
            seen.add(at)
        return at

    return {(end(a), end(b)) for a, b in pairs}


def test_moved_titles_match_plain_walks(spark):
    draw = random.Random(9)
    for titles in (8, 40, 200):
        moved = [(f"t{draw.randrange(titles)}", f"t{draw.randrange(titles)}") for _ in range(titles // 2)]
        pairs = [(f"t{draw.randrange(titles)}", f"t{draw.randrange(titles)}") for _ in range(150)]
        got = moves.resolve_edges(edges_of(spark, pairs), spark.createDataFrame(moved, "title string, new string")).collect()
        assert sorted(map(tuple, got)) == sorted(plain_resolve(pairs, moved))
    chain = spark.createDataFrame([(f"m{i}", f"m{i + 1}") for i in range(1000)], "title string, new string")
    assert [tuple(r) for r in moves.resolve_edges(edges_of(spark, [("m0", "m500"), ("m7", "m1000")]), chain).collect()] == [("m1000", "m1000")]


def test_edge_table_follows_dumps(spark, tmp_out):
    first, second, third = ({("a", "b"), ("b", "c"), ("c", "a")}, {("a", "b"), ("b", "d")}, {("b", "c"), ("b", "d"), ("", "x")})
    current = lambda: sorted(tuple(r) for r in dumps.read_edge_table(spark, tmp_out).collect())
    dumps.create_edge_table(edges_of(spark, [*first, ("a", "b")]), tmp_out, 1)
    # A write that was stopped leaves a folder without its marker.
    edges_of(spark, [("x", "y")]).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(new_folder(tmp_out, dumps.CHANGES, 2))
    assert current() == sorted(first)
    for _ in range(2):
        changed = {tuple(r) for r in dumps.update_edge_table(spark, tmp_out, edges_of(spark, second), 2).collect()}
        assert changed == {(*e, "removed") for e in first - second} | {(*e, "added") for e in second - first}
        assert current() == sorted(second)
    dumps.update_edge_table(spark, tmp_out, edges_of(spark, third), 3)
    assert current() == sorted(third)
    dumps.compact_edge_table(spark, tmp_out)
    assert current() == sorted(third)
    with pytest.raises(ValueError):
        dumps.update_edge_table(spark, tmp_out, edges_of(spark, third), 2)
    with pytest.raises(FileNotFoundError):
        dumps.read_edge_table(spark, tmp_out + "-none")


def test_cells_that_do_not_convert_reject_their_row(spark):
    good = {c: "1" for c in EXPORT_TYPES} | {"timestamp": "2026-03-04T05:06:07Z", "note": " keep "}
    # Invented cells, most of them wrong on purpose.
    cases = {
        "temp": {"-3.50": True, " 7 ": True, "": True, None: True, "1e3": False, ".5": False, "5.": False, "x": False, "1\n": False, "9" * 400: False},
        "humidity": {"+2147483647": True, "2147483648": False, "1.0": False, "٣": False},
        "device_id": {"-9223372036854775808": True, "9223372036854775808": False},
        "timestamp": {"2026-02-30T00:00:00Z": False, "1772600767000": True, " 1772600767 ": True, "17726007": False, "   ": True},
    }
    rows = [good | {c: cell, "note": f"{c}{fine}"} for c, cells in cases.items() for cell, fine in cells.items()]
    frame = spark.createDataFrame([tuple(r.values()) for r in rows], ", ".join(f"{c} string" for c in good))
    typed, rejected = typed_rows(frame, EXPORT_TYPES)
    assert sorted(r.note for r in typed.collect()) == sorted(r["note"] for r in rows if r["note"].endswith("True"))
    assert sorted(map(repr, (r.asDict() for r in rejected.collect()))) == sorted(repr(r) for r in rows if r["note"].endswith("False"))
    first = typed.where("note = 'tempTrue'").orderBy("temp").collect()[-1]
    assert first.temp == 7.0 and first.event_time == datetime.datetime(2026, 3, 4, 5, 6, 7)
