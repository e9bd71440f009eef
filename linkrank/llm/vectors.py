"""Near-duplicate vectors by exact comparison of shards.

The vectors of a label are dealt into shards that fit a task, and every pair
of shards of a label is compared completely, block by block.  At this size a
product of matrices is cheaper than building and searching a neighbour
graph, and it misses no link.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.graph import component_labels
from linkrank.session import stored

SHARD = 8192
# Vectors compared with a whole shard at once.
CHUNK = 256


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def groups_of(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least position each position is linked with, over any number of links ``a - b``."""
    label = np.arange(size)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        new = new[new[label]]
        if (new == label).all():
            return label
        label = new


def links_between(data: np.ndarray, queries: np.ndarray, weight: np.ndarray, same: bool, least: float) -> tuple[np.ndarray, np.ndarray]:
    """How much weight each vector is linked with, and the least position in its group.

    Positions are those of the queries, followed by those of ``data`` unless
    both are the same vectors.
    """
    shift = 0 if same else len(queries)
    size = shift + len(data)
    count, group = np.zeros(size), np.arange(size)
    for at in range(0, len(queries), CHUNK):
        close = queries[at : at + CHUNK] @ data.T >= least
        if same:
            close[np.arange(len(close)), at + np.arange(len(close))] = False
        row, node = np.nonzero(close)
        if len(row):
            row, node = row + at, node + shift
            count += np.bincount(row, weight[node], size)
            if not same:
                count += np.bincount(node, weight[row], size)
            group = groups_of(size, np.concatenate([row, np.arange(size)]), np.concatenate([node, group]))
    return count.astype(np.int64), group


def _shard(rows: pd.DataFrame) -> pd.DataFrame:
    """One row that holds all vectors of a shard."""
    data = unit(np.stack(rows["embedding"]).astype(np.float64))
    packed = {"ids": rows["id"].to_numpy(np.int64), "copies": rows["copies"].to_numpy(np.int64), "data": data}
    return pd.DataFrame([{c: rows[c].iloc[0] for c in ("label", "size", "shard")} | {k: v.tobytes() for k, v in packed.items()}])


def _searched(least: float):
    """Finds the links between two shards: how many each vector has, and its least id in their groups."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pair in (p for batch in batches for p in batch.itertuples()):
            read = lambda side: (
                np.frombuffer(getattr(pair, f"ids_{side}"), np.int64),
                np.frombuffer(getattr(pair, f"copies_{side}"), np.int64),
                np.frombuffer(getattr(pair, f"data_{side}"), np.float64).reshape(-1, pair.size_x),
            )
            (ids, copies, data), (others, other_copies, queries) = read("x"), read("y")
            same = pair.shard_x == pair.shard_y
            every, weight = (ids, copies) if same else (np.concatenate([others, ids]), np.concatenate([other_copies, copies]))
            count, group = links_between(data, queries, weight, same, least)
            least_id = np.full(len(every), np.iinfo(np.int64).max)
            np.minimum.at(least_id, group, every)
            yield pd.DataFrame({"id": every, "n_links": count, "peer": least_id[group]})

    return run


def near_duplicates(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Two vectors are linked when their labels are equal and their cosine is
    ``least`` or more.  Rows with a null label, and vectors that are null,
    empty or zero or have a null or non-finite component, are linked with
    nothing and kept.  Equal vectors are searched once and count as links of
    each other.  A shard task returns counts and groups, not pairs.
    """
    good = "label IS NOT NULL AND size(embedding) > 0 AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('Infinity')) AND exists(embedding, x -> x <> 0)"
    classes = stored(
        vectors.where(good).groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "vector-classes"
    ).withColumn("size", F.size("embedding"))
    counts = classes.groupBy("label", "size").agg(F.ceil(F.count(F.lit(1)) / SHARD).alias("shards"))
    dealt = classes.join(counts, ["label", "size"]).withColumn("shard", F.pmod(F.xxhash64("id"), "shards"))
    kinds = "label long, size int, shard long, ids binary, copies binary, data binary"
    shards = stored(dealt.groupBy("label", "size", "shard").applyInPandas(_shard, kinds), "shards")
    side = lambda name: shards.select(*[F.col(c).alias(f"{c}_{name}") for c in shards.columns])
    pairs = side("x").join(side("y"), F.expr("label_x = label_y AND size_x = size_y AND shard_x <= shard_y"))
    # Every pair of shards is a long task of its own.
    spread = pairs.repartition(F.col("label_x"), F.col("size_x"), F.col("shard_x"), F.col("shard_y"))
    found = stored(spread.mapInPandas(_searched(least), "id long, n_links long, peer long"), "vector-links")
    groups = component_labels(found.select(F.col("id").alias("u"), F.col("peer").alias("v"))).withColumnRenamed("node", "id")
    linked = classes.join(found.groupBy("id").agg(F.sum("n_links").alias("others")), "id", "left").join(groups, "id", "left")
    facts = linked.select("label", "embedding", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return vectors.select("vec_id", "label", "embedding").join(facts, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component_id", "vec_id")).alias("kept"),
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at cosine 0.98."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
