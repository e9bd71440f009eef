"""Exact Jaccard self-join of documents on their word n-grams.

The n-grams of a document are dealt by hash into segments, as many as there
can be differences between two similar sets of that size, plus one.  Two
similar sets then agree on at least one whole segment (pigeonhole), and the
hash of a segment is the key under which they meet (after Deng et al., "An
Efficient Partition Based Method for Exact Set Similarity Joins", PVLDB
2015).  Segments with few n-grams say little and would bring unrelated
documents together.  Large sets therefore get spare segments, and only their
fullest ones become keys: as many as two similar sets can differ in, plus
one.  Small sets have no room for that; they make up for empty segments by
the one-deletion neighbours of their filled ones, which bear one more
difference each.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.linking import linked_groups, small
from linkrank.llm.words import combine, distinct, mix, runs, slices
from linkrank.session import stored

# Sets of sizes up to 1.5 times each other's share their number of segments.
BANDS = np.unique(np.floor(1.5 ** np.arange(1, 90)).astype(np.int64))
SKETCH = 4


def gram_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The distinct ``width``-word n-grams of each text as sorted hashes.

    A text with fewer words has one n-gram of all its words; without words,
    none.
    """
    for part in slices(texts, lower=True):
        codes = part.codes()
        grams = runs(codes, width)
        for first, last in zip(part.begin[:-1], part.begin[1:]):
            n = last - first
            yield distinct(grams[first : last - width + 1] if n >= width else runs(codes[first:last], n) if n else codes[:0])


def most_apart(size: int, band: int, share: int) -> int:
    """In how many n-grams a set of ``size`` can differ from a similar one that has keys of this band too."""
    return (size + min(size * 100 // share, int(BANDS[band]))) * (100 - share) // (100 + share)


@lru_cache(maxsize=None)
def segments(band: int, share: int) -> tuple[int, bool]:
    """How many segments the sets of a band have, and whether a set can do without its emptiest ones.

    A segment with a single n-gram brings all texts with one common phrase
    together, an empty one still more.  Of the counts that leave no empty
    segment as a key, the one is taken that leaves the fewest with one n-gram.
    """
    least = most_apart(int(BANDS[band]), band, share) + 1
    sizes = (int(BANDS[band - 1]) + 1 if band else 1, int(BANDS[band]))
    found = []
    for count in range(least, 2 * least + 1, max(1, least // 64)):
        left_out = [count - most_apart(n, band, share) - 1 for n in sizes]
        empty = [count * math.exp(-n / count) for n in sizes]
        thin = [e * (1 + n / count) for n, e in zip(sizes, empty)]
        lack = [[f + 5 * math.sqrt(f) - out for f, out in zip(few, left_out)] for few in (empty, thin)]
        if max(lack[0]) <= 0:
            found.append((max(0, *lack[1]), count))
    return (min(found)[1], True) if found else (least, False)


def segment_keys(grams: np.ndarray, share: int) -> np.ndarray:
    """The keys of a set; every set with ``share`` percent Jaccard similarity has one of them too."""
    if not len(grams):
        return grams
    own = int(np.searchsorted(BANDS, len(grams)))
    # A similar set may be larger by so much that it falls into the next band.
    bands = [own, own + 1] if len(grams) * 100 // share > BANDS[own] else [own]
    keys = []
    for band in bands:
        count, spare = segments(band, share)
        seed = np.uint64(band * 0x1000003)
        place = (mix(grams ^ seed) % np.uint64(count)).astype(np.int64)
        code = mix(grams + seed)
        total = np.zeros(count, np.uint64)
        np.add.at(total, place, code)
        size = np.bincount(place, minlength=count)
        segment = mix(np.arange(count, dtype=np.uint64) + (seed << np.uint64(20)))
        every = combine(segment, total)
        if spare:
            # The fullest segment that two similar sets have in common is among these in both.
            ranked = np.minimum(size, 255).astype(np.uint64) << np.uint64(56) | every >> np.uint64(8)
            left_out = count - most_apart(len(grams), band, share) - 1
            keys.append(np.partition(ranked, left_out)[left_out:])
            continue
        filled = size > 0
        keys.append(every[filled])
        if not filled.all():
            keys.append(combine(segment[place], total[place] - code))
            if 2 * int(filled.sum()) <= count:
                keys.append(every[~filled])
    return distinct(np.concatenate(keys))


def parity(grams: np.ndarray) -> np.ndarray:
    """256 bits; each n-gram in only one of two sets changes one bit at most."""
    code = mix(grams ^ np.uint64(0x5BD1E995))
    bits = np.bincount((code % np.uint64(64 * SKETCH)).astype(np.int64), minlength=64 * SKETCH) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, code_a, code_b, s0..s3``: size, hash and sketch of each set."""
    names = ["doc_id", "n_shingles", "code_a", "code_b", *(f"s{i}" for i in range(SKETCH))]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for grams in gram_sets(batch.column(1), width):
                code = np.array([grams.sum(dtype=np.uint64), mix(grams).sum(dtype=np.uint64)]).view(np.int64)
                rows.append((len(grams), *code.tolist(), *parity(grams).tolist()))
            columns = np.array(rows, np.int64).reshape(-1, len(names) - 1).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns.copy())], names)

    return docs.select("doc_id", "text").mapInArrow(run, ", ".join(f"{n} long" for n in names))


def set_keys(docs: DataFrame, width: int, share: int) -> DataFrame:
    """``id, keys``: the keys under which each document meets similar ones."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [segment_keys(grams, share).view(np.int64) for grams in gram_sets(batch.column(1), width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.list_(pa.int64()))], ["id", "keys"])

    return docs.select("doc_id", "text").mapInArrow(run, "id long, keys array<long>")


def verified(pairs: DataFrame, docs: DataFrame, width: int, share: int) -> DataFrame:
    """The pairs ``a, b`` of document ids whose n-gram sets are similar, compared exactly."""
    pairs = stored(pairs, "document-pairs")
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    # What follows reads the candidates' texts only.
    texts = stored(docs.select("doc_id", "text").join(small(wanted), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "candidate-texts")
    both = (
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for x, y in zip(gram_sets(batch.column(2), width), gram_sets(batch.column(3), width)):
                common = len(np.intersect1d(x, y, assume_unique=True))
                alike.append(100 * common >= share * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return both.mapInArrow(run, "a long, b long")


def similar_documents(docs: DataFrame, width: int = 5, share: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two documents are linked when the Jaccard similarity of their distinct
    ``width``-word n-grams, A-Z lower-cased, is ``share`` percent or more;
    ``component_id`` is the least id that links lead to.  Null, empty and
    blank texts have no n-grams and are linked with nothing.  Rows with equal
    sets are one class, compared once.
    """
    signed = stored(signatures(docs, width), "signatures")
    same = ["n_shingles", "code_a", "code_b"]
    classes = signed.where("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("id"), *[F.min(f"s{i}").alias(f"s{i}") for i in range(SKETCH)]
    )
    classes = stored(classes, "gram-classes")

    def near(a: str, b: str) -> Column:
        n, m = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
        flipped = sum((F.bit_count(F.col(f"{a}.s{i}").bitwiseXOR(F.col(f"{b}.s{i}"))) for i in range(SKETCH)), F.lit(0))
        return (100 * F.least(n, m) >= share * F.greatest(n, m)) & ((100 + share) * flipped <= (100 - share) * (n + m))

    items = classes.drop("code_a", "code_b")
    copies = signed.select("doc_id").join(classes.select(F.col("id").alias("doc_id")), "doc_id", "left_anti")
    first = docs.join(small(stored(copies, "copies")), "doc_id", "left_anti")
    groups = linked_groups(items, set_keys(first, width, share), near, lambda pairs: verified(pairs, docs, width, share))
    labels = classes.select(*same, "id").join(groups, "id", "left").select(*same, F.coalesce("component", "id").alias("label"))
    return signed.select("doc_id", *same).join(labels, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("label", "doc_id").alias("component_id")
    )


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents grouped by 90% common three-word n-grams."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), width=3, share=90)
