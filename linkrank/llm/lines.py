"""Keep one occurrence of lines that repeat, exactly or with small edits.

Lines are normalised (A-Z lower-cased, white space joined) and compared by
edit similarity over their words.  Two lines meet if they share one of their
rarest runs of two or three words; each line has so many of these that the edits between
similar lines can't break them all (after Xiao et al., "Ed-Join: an efficient
algorithm for similarity joins with edit distance constraints", PVLDB 2008).
Similar lines form groups, of which the first occurrence stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from linkrank.llm.columns import unused_name
from linkrank.llm.linking import linked_groups, small
from linkrank.llm.words import combine, mix, runs, slices
from linkrank.session import short_lived, stored

SKETCH = [f"s{k}" for k in range(3)]
# Documents whose words are counted to tell common ones, and how many common ones are told apart.
SAMPLE = 2048
COMMON = 100_000
# Lines of so many words have enough runs of three words that no allowed edits break them all.
LONG_LINE = 24
# Rows of the edit table that are worked on together.
ROWS = 4096


def run_bands(share: float) -> list[tuple[int, float, float]]:
    """``(width, least, below)``: how many words a key of lines of ``least`` to ``below - 1`` words has.

    Longer runs are rarer, but too few survive the edits in short lines or in
    lines less alike.  The bands overlap so far that two similar lines always
    have one in common.
    """
    if share < 0.8:
        return [(1, 0, np.inf)]
    return [(2, 0, LONG_LINE / share), (3, LONG_LINE, np.inf)]


def common_runs(docs: DataFrame, widths: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the commonest word runs in a sample of documents, and a level from 1 to 255 for each.

    They only order the keys: what the sample misses costs time, not results.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0), lower=True):
                codes = part.codes()
                found, times = np.unique(np.concatenate([runs(codes, w) for w in widths]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["run", "times"])

    every = max(1, docs.count() // SAMPLE)
    counts = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).select("text").mapInArrow(run, "run long, times long")
    rows = counts.groupBy("run").agg(F.sum("times").alias("times")).where("times > 1").orderBy(F.desc("times"), "run").limit(COMMON).collect()
    found = np.array([r.run for r in rows], np.int64).view(np.uint64)
    level = np.minimum(8 * np.log2([r.times for r in rows]), 255).astype(np.uint64)
    order = np.argsort(found)
    return found[order], level[order]


def line_keys(codes: np.ndarray, begin: np.ndarray, share: float, common: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``line, key`` for the rarest word runs of each line, ordered by line."""
    size = np.diff(begin)
    found = [band_keys(codes, begin, share, common, width, (size >= least) & (size < below)) for width, least, below in run_bands(share)]
    line, key = map(np.concatenate, zip(*found))
    order = np.argsort(line, kind="stable")
    return line[order], key[order]


def band_keys(codes: np.ndarray, begin: np.ndarray, share: float, common: tuple[np.ndarray, np.ndarray], width: int, chosen_lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``line, key`` for the rarest runs of ``width`` words of the chosen lines, ordered by line.

    An edit breaks at most the runs over one word.  A line gets its runs from
    the rarest on until more edits are needed to break them all than lie
    between similar lines.  Of two similar lines, the one whose runs end
    earlier in the common order thus has a run that the other has too.
    """
    size = np.diff(begin)
    most = ((1 - share) * np.floor(size / share + 1e-9) + 1e-9).astype(np.int64)
    line, key = np.repeat(np.arange(len(size)), size), runs(codes, width)
    at = np.flatnonzero((line[: len(key)] == line[width - 1 :][: len(key)]) & (most[line[: len(key)]] > 0) & chosen_lines[line[: len(key)]])
    line, key = line[at], key[at]
    # The level comes first, so a key's number is also its place in the order.
    level = np.zeros(len(key), np.uint64)
    if len(common[0]):
        place = np.minimum(np.searchsorted(common[0], key), len(common[0]) - 1)
        level = np.where(common[0][place] == key, common[1][place], level)
    key = level << np.uint64(56) | key >> np.uint64(8)
    order = np.lexsort((key, line))
    count = np.bincount(line, minlength=len(size))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order)) - np.repeat(np.cumsum(count) - count, count)
    take = np.minimum(most + 1, count)
    rows = np.arange(len(line))
    while len(rows):
        chosen = rows[rank[rows] < take[line[rows]]]
        first = np.flatnonzero(np.append(True, (np.diff(at[chosen]) != 1) | (np.diff(line[chosen]) != 0)))
        length = np.diff(np.append(first, len(chosen)))
        edits = np.bincount(line[chosen[first]], -(-length // width), len(size)).astype(np.int64)
        # One more run needs one more edit at most.
        lack = np.where(take < count, most + 1 - edits, 0)
        rows = rows[lack[line[rows]] > 0]
        open_ = np.unique(line[rows])
        take[open_] = np.minimum(take[open_] + lack[open_], count[open_])
    order = order[rank[order] < take[line[order]]]
    line, key = line[order], key[order]
    fresh = np.append(True, (np.diff(line) != 0) | (key[1:] != key[:-1]))[: len(line)]
    return line[fresh], key[fresh]


def parity(codes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """192 bits per line, as three numbers; each word in only one of two lines changes one bit at most."""
    code = mix(codes ^ np.uint64(0x5BD1E995))
    bit, place = np.uint64(1) << (code & np.uint64(63)), (code >> np.uint64(6)) % np.uint64(len(SKETCH))
    out = np.zeros((len(begin) - 1, len(SKETCH)), np.uint64)
    full = np.flatnonzero(np.diff(begin))
    if len(full):
        for k in range(len(SKETCH)):
            out[full, k] = np.bitwise_xor.reduceat(np.where(place == k, bit, np.uint64(0)), begin[full])
    return out.view(np.int64)


def line_table(docs: DataFrame, share: float) -> DataFrame:
    """``doc_id, line, code, n_words, s0, s1, s2, keys``: one row per line with a word.

    ``code`` is equal for equal normalised lines; ``s0`` and so on hold the
    parity of the line's words, ``keys`` its rarest word runs.
    """
    names = ["doc_id", "line", "code", "n_words", *SKETCH]
    common = common_runs(docs, [width for width, _, _ in run_bands(share)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = pc.split_pattern(batch.column(1).fill_null(""), "\n")
            lines, text = split.flatten(), pc.list_parent_indices(split).to_numpy()
            count = np.bincount(text, minlength=len(batch))
            number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for part in slices(lines, lower=True):
                codes, size = part.codes(), np.diff(part.begin)
                place = np.arange(len(codes)) - part.begin[part.owner()]
                total = np.concatenate([[np.uint64(0)], np.cumsum(combine(codes, place.astype(np.uint64)), dtype=np.uint64)])
                code = mix(total[part.begin[1:]] - total[part.begin[:-1]]).view(np.int64)
                full = size > 0
                where = np.arange(part.first, part.last)[full]
                bits = parity(codes, part.begin)[full]
                owner, key = line_keys(codes, part.begin, share, common)
                ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(size))[full])])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[text[where]]),
                        pa.array(number[where]),
                        pa.array(code[full]),
                        pa.array(size[full]),
                        *[pa.array(np.ascontiguousarray(bits[:, k])) for k in range(len(SKETCH))],
                        pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(key.view(np.int64))),
                    ],
                    [*names, "keys"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, ", ".join(f"{n} long" for n in names) + ", keys array<long>")


def edit_distance(x: Sequence[int], y: Sequence[int]) -> int:
    """How many words must be added, removed or replaced to turn ``x`` into ``y``.

    The bits of two numbers say where the distance grows or shrinks down a
    column of the usual table (Myers, "A fast bit-vector algorithm for
    approximate string matching based on dynamic programming", 1999).  Rows
    come in blocks, so the memory for very long lines stays bounded.
    """
    # The change of the distance from each column to the next, along the row above the block.
    across = [1] * len(y)
    for at in range(0, len(x), ROWS):
        rows = x[at : at + ROWS]
        every, last = (1 << len(rows)) - 1, len(rows) - 1
        places: dict[int, int] = {}
        for i, word in enumerate(rows):
            places[word] = places.get(word, 0) | 1 << i
        grows, shrinks = every, 0
        for j, word in enumerate(y):
            same, above = places.get(word, 0), across[j]
            held = same | shrinks
            same |= above < 0
            level = ((same & grows) + grows ^ grows | same) & every
            more, less = shrinks | every & ~(level | grows), grows & level
            across[j] = (more >> last) - (less >> last)
            more, less = (more << 1 | (above > 0)) & every, (less << 1 | (above < 0)) & every
            grows, shrinks = less | every & ~(held | more), more & held
    return len(x) + sum(across)


def edit_similar(x: Sequence[int], y: Sequence[int], share: float) -> bool:
    """Whether the word edit distance is at most ``1 - share`` of the longer line."""
    most = int((1 - share) * max(len(x), len(y)) + 1e-9)
    return abs(len(x) - len(y)) <= most and edit_distance(x, y) <= most


def _verified(pairs: DataFrame, lines: DataFrame, share: float) -> DataFrame:
    """Pairs of line codes whose lines are similar by their words; ``lines`` is ``code, body``."""
    both = pairs.join(lines.select(F.col("code").alias("a"), F.col("body").alias("x")), "a").join(
        lines.select(F.col("code").alias("b"), F.col("body").alias("y")), "b"
    )

    def words(column: pa.Array) -> Iterator[list[int]]:
        for part in slices(column, lower=True):
            codes = part.codes()
            yield from (codes[a:b].tolist() for a, b in zip(part.begin[:-1], part.begin[1:]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = [edit_similar(x, y, share) for x, y in zip(words(batch.column(2)), words(batch.column(3)))]
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return both.select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def repeated_lines(docs: DataFrame, share: float = 0.8) -> DataFrame:
    """``doc_id, lines``: the numbers (from 0) of the lines to drop from each document.

    Of similar lines the one in the document with the least id stays, and
    there the first.  Lines without a word are never dropped.  Two lines are
    similar when they are equal after normalisation, or when their word edit
    similarity is at least ``share``; all such pairs are found.
    """
    with short_lived(docs.sparkSession) as held:
        return _repeated_lines(docs, share, held)


def _repeated_lines(docs: DataFrame, share: float, held: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    facts = ["n_words", *SKETCH]
    table = held(line_table(docs, share), "lines")
    classes = held(
        table.groupBy("code").agg(
            F.min(F.struct("doc_id", "line")).alias("first"), F.count(F.lit(1)).alias("times"), *[F.first(c).alias(c) for c in facts]
        ),
        "line-classes",
    )

    def near(a: str, b: str) -> Column:
        n, m = F.col(f"{a}.n_words"), F.col(f"{b}.n_words")
        flipped = sum((F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in SKETCH), F.lit(0))
        # An edit changes two words at most, one if it changes the length.
        edits, apart = F.floor((1 - share) * F.greatest(n, m) + 1e-9), F.abs(n - m)
        return (apart <= edits) & (flipped <= 2 * edits - apart)

    def verify(pairs: DataFrame) -> DataFrame:
        # Only documents with the first occurrence of a candidate are split again.
        pairs = held(pairs, "line-pairs")
        wanted = pairs.select(F.col("a").alias("code")).union(pairs.select("b")).distinct()
        places = classes.join(wanted, "code").select("code", "first.doc_id", "first.line")
        bodies = docs.select("doc_id", "text").join(small(held(places, "line-places")), "doc_id").select(
            "code", F.get(F.split("text", "\n"), F.col("line").cast("int")).alias("body")
        )
        return _verified(pairs, bodies.dropDuplicates(["code"]), share)

    items = classes.withColumnRenamed("code", "id")
    # Equal lines have equal keys, of which the first occurrence's are enough.
    again = classes.where("times > 1").select("code", "first")
    once = table.select("doc_id", "line", "code", "keys").where("size(keys) > 0").join(small(again), "code", "left")
    keys = once.where(F.col("first").isNull() | (F.struct("doc_id", "line") == F.col("first"))).select(F.col("code").alias("id"), "keys")
    groups = linked_groups(items.select("id", *facts), keys, near, verify)
    # Lines that occur once and resemble no other stay, and need no look at their group.
    labelled = classes.join(groups.withColumnRenamed("id", "code"), "code", "left").where("times > 1 OR component IS NOT NULL").select(
        "code", "first", F.coalesce("component", "code").alias("label")
    )
    keepers = labelled.groupBy("label").agg(F.min("first").alias("keeper"))
    kept = held(labelled.join(keepers, "label").select("code", "keeper"), "kept-lines")
    dropped = table.select("doc_id", "line", "code").join(small(kept), "code").where(F.struct("doc_id", "line") != F.col("keeper"))
    return stored(dropped.groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("lines")), "repeated-lines")


@F.pandas_udf(StringType())
def _without(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    def one(text, numbers):
        if text is None or numbers is None:
            return text
        gone = set(numbers.tolist())
        return "\n".join([line for i, line in enumerate(text.split("\n")) if i not in gone])

    return pd.Series([one(t, n) for t, n in zip(texts, dropped)], dtype=object)


def without_repeated_lines(docs: DataFrame, share: float = 0.8) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``n_lines_removed`` added.

    All rows and columns stay; a null text stays null.  Rows that share an id
    are treated as one document.
    """
    key, numbers = unused_name(docs, "id_of_lines"), unused_name(docs, "dropped_lines")
    gone = repeated_lines(docs, share).select(F.col("doc_id").alias(key), F.col("lines").alias(numbers))
    joined = docs.join(gone, F.col("doc_id") == F.col(key), "left")
    # Spark would repeat a deterministic function for a filter on the texts that are left.
    return joined.withColumn("text", _without.asNondeterministic()("text", numbers)).withColumn(
        "n_lines_removed", F.coalesce(F.array_size(numbers), F.lit(0)).cast("long")
    ).drop(key, numbers)


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its remaining text and the number of lines taken out."""
    return without_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet")).select("doc_id", "n_lines_removed", "text")
