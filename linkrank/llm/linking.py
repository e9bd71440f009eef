"""Groups of similar items from shared keys, without comparing all pairs.

Items that may be similar share a key.  In a first step each item is
compared with one centre per key only.  Most members of a group meet through
a common centre, so in the second step just the items that are still apart
from their key's centre are compared with the rest of the key.  Every pair
with a common key is thus either compared or already in one group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import component_labels
from linkrank.session import short_lived, stored

Near = Callable[[str, str], Column]
Verify = Callable[[DataFrame], DataFrame]


# Rows of ids and short facts, some 100 MB in memory, that may be sent to every task.
MOST_SENT = 2_000_000


def small(rows: DataFrame) -> DataFrame:
    """``rows`` marked to be sent to every task if counted as few enough; else they join by a shuffle."""
    return F.broadcast(rows) if rows.count() <= MOST_SENT else rows


SHARED = "key long, id long, centre long, edge boolean"


def _shared_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose key occurs again, from a partition sorted by ``key, id``, with the first id of the key.

    ``edge`` marks the partition's first and last key, which may go on in
    other partitions; these are passed on even if they occur once here.
    """
    first_key, waiting = None, None  # waiting: (key, first id, whether the last row is still held back)

    def rows(key, ids, centre, edge):
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (key, ids, centre, edge)], ["key", "id", "centre", "edge"])

    for batch in batches:
        if not len(batch):
            continue
        key, ids = (batch.column(c).to_numpy() for c in range(2))
        held = waiting is not None and waiting[2]
        if held:
            key, ids = np.append(waiting[0], key), np.append(waiting[1], ids)
        first_key = key[0] if first_key is None else first_key
        begins = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        size = np.diff(np.append(begins, len(key)))
        centre = np.repeat(ids[begins], size)
        shared = np.repeat(size > 1, size) | (key == first_key)
        if waiting is not None and not held and key[0] == waiting[0]:
            centre[: size[0]], shared[: size[0]] = waiting[1], True
        # A single last row waits for the next batch.
        hold = size[-1] == 1 and not shared[-1]
        waiting = (key[-1], centre[-1], hold)
        if shared.any():
            yield rows(key[shared], ids[shared], centre[shared], key[shared] == first_key)
    if waiting is not None:
        # The last key's rows are out already, unless it has just one; this row tells where it began.
        last = [np.array([v], np.int64) for v in (waiting[0], waiting[1], waiting[1])]
        yield rows(*last, np.array([True]))


def shared_keys(keys: DataFrame, held: Callable[[DataFrame, str], DataFrame] = stored) -> DataFrame:
    """``key, id, centre`` for every key of at least two items, stored by ``held``.

    ``keys`` has ``id`` and the array ``keys``.  The centre is the least of
    them, so it is the same one in most keys of a group.  The rows are
    shuffled once, into ranges of key and id: a key with very many items
    covers several partitions.
    """
    keyed = keys.select(F.explode("keys").alias("key"), "id").repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    with short_lived(keys.sparkSession) as own:
        runs = own(keyed.mapInArrow(_shared_runs, SHARED), "key-runs")
        # At most two keys of each partition.
        ends = runs.where("edge").groupBy("key").agg(F.min("centre").alias("least"))
        placed = runs.join(F.broadcast(ends), "key", "left").select("key", "id", F.coalesce("least", "centre").alias("centre"), F.col("least").isNotNull().alias("edge"))
        inner = placed.where("NOT edge").select("key", "id", "centre")
        # Their rows may come twice, and a key may turn out to have one item.
        outer = placed.where("edge").select("key", "id", "centre").distinct()
        several = outer.groupBy("key").agg(F.max("id").alias("last"), F.min("centre").alias("least")).where("last <> least").select("key")
        return held(inner.unionByName(outer.join(F.broadcast(several), "key", "left_semi")), "shared-keys")


def linked_groups(facts: DataFrame, keys: DataFrame, near: Near, verify: Verify) -> DataFrame:
    """``id, component`` for the items linked with another one.

    ``keys`` has ``id`` (long) and ``keys`` (array of long); ``facts`` has
    ``id`` and the columns that ``near`` needs.  ``near(a, b)`` is a cheap condition on the columns
    of the frames aliased *a* and *b* that no similar pair fails.
    ``verify`` takes pairs ``a, b`` and returns those that are similar.
    """
    with short_lived(keys.sparkSession) as held:
        with short_lived(keys.sparkSession) as first:
            groups, placed = _star_groups(facts, shared_keys(keys, first), near, verify, held)
        more = stored(verify(_pairs_apart(placed, near)), "other-links")
    if more.isEmpty():
        return groups.select(F.col("node").alias("id"), "component")
    every = groups.select(F.col("node").alias("u"), F.col("component").alias("v")).unionByName(more.select(F.col("a").alias("u"), F.col("b").alias("v")))
    # Groups of one component only keep a link of their root to itself, which later labels repeat.
    return component_labels(every).select(F.col("node").alias("id"), "component")


def _star_groups(facts: DataFrame, shared: DataFrame, near: Near, verify: Verify, held: Callable[[DataFrame, str], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """``node, component`` of the groups around the centres, and ``shared`` with the groups and facts of its items."""

    def close(pairs: DataFrame) -> DataFrame:
        joined = pairs.join(facts.alias("x"), F.col("a") == F.col("x.id")).join(facts.alias("y"), F.col("b") == F.col("y.id"))
        return joined.where(near("x", "y")).select("a", "b")

    stars = shared.where("id <> centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct()
    links = held(verify(close(stars)), "star-links")
    groups = stored(component_labels(links.select(F.col("a").alias("u"), F.col("b").alias("v"))), "star-groups")

    grouped = lambda name, out: groups.select(F.col("node").alias(name), F.col("component").alias(out))
    placed = shared.join(small(grouped("id", "own")), "id", "left").join(small(grouped("centre", "main")), "centre", "left").select(
        "key", "id", "centre", F.coalesce("own", "id").alias("own"), F.coalesce("main", "centre").alias("main")
    )
    return groups, held(placed.join(facts, "id"), "placed-keys")


def _pairs_apart(placed: DataFrame, near: Near) -> DataFrame:
    """Pairs ``a, b`` with a common key that aren't in one group yet."""
    apart = placed.where("own <> main").alias("x")
    others = placed.where("id <> centre").alias("y")
    # Of two items apart from the centre, the smaller one starts the comparison.
    once = (F.col("x.own") != F.col("y.own")) & ((F.col("y.own") == F.col("y.main")) | (F.col("x.id") < F.col("y.id")))
    rest = apart.join(others, (F.col("x.key") == F.col("y.key")) & once & near("x", "y"))
    return rest.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()
