"""Remove long passages that occur earlier in the corpus.

A suffix is the text from some word on; only its first ``length`` words
matter here.  They become two hashes, one of each half.  Suffixes are cut into
groups by ranges of these hashes, with bounds drawn from the data, so that
every group fits a task.  Sorting a group makes equal suffixes neighbours, and
the first of them is the earliest occurrence.

Most suffixes are unique, and sending them all would cost several times the
corpus.  A first pass therefore compares sampled word groups (anchors),
chosen so that equal passages choose equal anchors; only suffixes whose
anchor occurs again are sent.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.words import Words, distinct, runs, slices

ANCHOR = 6


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` of each ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = best(values[: max(len(values) - step, 0)], values[step:])
        done += step
    return values


def _windows(part: Words, length: int) -> np.ndarray:
    """True where ``length`` words of one text start."""
    open_ = np.zeros(len(part.start), bool)
    room = np.repeat(part.begin[1:], np.diff(part.begin)) - np.arange(len(part.start))
    open_[:] = room >= length
    return open_


def _anchors(codes: np.ndarray, opens: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of each window, and where the anchors are."""
    grams = runs(codes, ANCHOR)
    width = length - ANCHOR + 1
    least = np.zeros(len(codes), np.uint64)
    found = _sliding(grams, width, np.minimum)
    least[: len(found)] = found
    least[~opens] = 0
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least])
    most = _sliding(padded, width, np.maximum)[: len(grams)]
    return least, np.flatnonzero((most == grams) & (most > 0))


def _batch(names: list[str], *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def _long(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values).view(np.int64)


def repeated_anchors(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id, anchors``: the anchors of each document that occur more than once."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for part in slices(batch.column(1)):
                codes, opens = part.codes(), _windows(part, length)
                at = _anchors(codes, opens, length)[1]
                anchor, doc = runs(codes, ANCHOR)[at], part.owner()[at]
                order = np.lexsort((anchor, doc))
                anchor, doc = anchor[order], doc[order]
                first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1]))[: len(anchor)])
                times = np.diff(np.append(first, len(anchor)))
                yield _batch(["anchor", "doc_id", "n"], _long(anchor[first]), ids[part.first + doc[first]].astype(np.int64), times.astype(np.int32))

    found = docs.mapInArrow(run, "anchor long, doc_id long, n int")
    again = found.groupBy("anchor").agg(F.sum("n").alias("times")).where("times > 1")
    # A changed key makes Spark shuffle the counted side anew, which lets it split a very common anchor.
    return (
        found.select("doc_id", F.bitwise_not("anchor").alias("flipped"))
        .join(again.select(F.bitwise_not("anchor").alias("flipped")), "flipped")
        .groupBy("doc_id")
        .agg(F.collect_set(F.bitwise_not("flipped")).alias("anchors"))
    )


def _suffixes(length: int):
    """Suffixes whose anchor repeats; those repeated within a slice are settled there."""
    half = length // 2

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            lists = batch.column(2)
            for part in slices(batch.column(1)):
                own = lists.slice(part.first, part.last - part.first)
                sizes = np.array([len(x) if x.is_valid else 0 for x in own], np.int64)
                if not sizes.sum():
                    continue
                codes, owner = part.codes(), part.owner()
                least = _anchors(codes, _windows(part, length), length)[0]
                # Anchors of all texts of the slice together; a few more suffixes pass than need to.
                wanted = distinct(own.flatten().to_numpy().view(np.uint64))
                place = np.minimum(np.searchsorted(wanted, least), len(wanted) - 1)
                at = np.flatnonzero((wanted[place] == least) & (least > 0) & (sizes[owner] > 0))
                lead, rest = runs(codes, half), runs(codes, length - half)
                lead, rest, doc = lead[at], rest[at + half], ids[part.first + owner[at]]
                at = at - part.begin[owner[at]]
                order = np.lexsort((at, doc, rest, lead))
                lead, rest, doc, at = lead[order], rest[order], doc[order], at[order]
                # Rows repeated under one id give the same suffix twice; one is enough.
                once = np.append(True, (doc[1:] != doc[:-1]) | (at[1:] != at[:-1]) | (rest[1:] != rest[:-1]))[: len(at)]
                lead, rest, doc, at = lead[once], rest[once], doc[once], at[once]
                known = np.append(False, (lead[1:] == lead[:-1]) & (rest[1:] == rest[:-1]))[: len(at)]
                # Settled suffixes travel as spans, under keys that spread them evenly.
                seen = np.lexsort((at[known], doc[known]))
                d, a = doc[known][seen], at[known][seen]
                opens = np.flatnonzero(np.append(True, (d[1:] != d[:-1]) | (a[1:] != a[:-1] + 1))[: len(a)])
                span = np.diff(np.append(opens, len(a)))
                yield _batch(
                    ["lead", "rest", "doc_id", "at", "span"],
                    np.concatenate([_long(lead[~known]), _long(lead[known][seen][opens])]),
                    np.concatenate([_long(rest[~known]), a[opens]]),
                    np.concatenate([doc[~known], d[opens]]),
                    np.concatenate([at[~known], a[opens]]).astype(np.int64),
                    np.concatenate([np.zeros((~known).sum(), np.int64), span]),
                )

    return run


def _later_leaves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All but the first suffix below each node, and the spans settled before."""
    last = None
    for batch in batches:
        lead, rest, doc, at, span = (c.to_numpy() for c in batch.columns)
        if not len(lead):
            continue
        tree = np.flatnonzero(span == 0)
        leaves = np.stack([lead[tree], rest[tree], doc[tree], at[tree]], 1)
        above = np.concatenate([leaves[:1] if last is None else last, leaves[:-1]]) if len(tree) else leaves
        # A row repeated under one id is the same leaf, not a later one.
        same = (leaves[:, :2] == above[:, :2]).all(1) & (leaves[:, 2:] != above[:, 2:]).any(1)
        last = leaves[-1:] if len(tree) else last
        keep = np.concatenate([tree[same], np.flatnonzero(span > 0)])
        yield _batch(["doc_id", "at", "span"], doc[keep], at[keep], np.maximum(span[keep], 1))


def _kept(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column(2)
            for part in slices(batch.column(1)):
                change = np.zeros(len(part.start) + 1, np.int64)
                own = spans.slice(part.first, part.last - part.first)
                sizes = np.array([len(x) if x.is_valid else 0 for x in own], np.int64)
                if sizes.sum():
                    flat = own.flatten()
                    text = np.repeat(np.arange(len(own)), sizes)
                    first = part.begin[text] + flat.field(0).to_numpy()
                    end = np.minimum(first + flat.field(1).to_numpy() + length - 1, part.begin[text + 1])
                    np.add.at(change, np.minimum(first, end), 1)
                    np.add.at(change, end, -1)
                keep = np.cumsum(change)[:-1] == 0
                owner = part.owner()
                count = np.bincount(owner[keep], minlength=len(own))
                size = (part.stop - part.start + 1)[keep]
                ends = np.cumsum(size)
                place = np.repeat(part.start[keep] - (ends - size), size) + np.arange(size.sum())
                data = np.append(part.data, np.uint8(32))[place]
                data[ends - 1] = 32
                stop = np.append(0, ends)[np.append(0, np.cumsum(count))]
                body = data.tobytes()
                texts = [body[a : max(b - 1, a)].decode("utf-8", "replace") for a, b in zip(stop[:-1], stop[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(part.first, len(own)),
                        pa.array(np.diff(part.begin)),
                        pa.array(np.diff(part.begin) - count),
                        pa.array(texts, pa.string()),
                    ],
                    ["doc_id", "n_words", "n_removed", "kept"],
                )

    return run


def without_repeats(docs: DataFrame, length: int = 20) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``docs``.

    A word is removed when it lies in ``length`` consecutive words that also
    start earlier: in a document with a smaller id, or further up in the same
    one.  ``kept`` joins the other words by one space; it is empty for null,
    empty and fully repeated texts.  Passages are judged on the input, not on
    what is left of it.  Rows that repeat an id and its text are one document
    to this rule, so they don't remove each other's words.
    """
    texts = docs.select("doc_id", "text")
    marked = texts.join(repeated_anchors(texts, length), "doc_id", "left")
    suffixes = marked.mapInArrow(_suffixes(length), "lead long, rest long, doc_id long, at long, span long")
    leaves = suffixes.repartitionByRange("lead", "rest").sortWithinPartitions("lead", "rest", "doc_id", "at")
    later = leaves.mapInArrow(_later_leaves, "doc_id long, at long, span long")
    spans = later.groupBy("doc_id").agg(F.collect_list(F.struct("at", "span")).alias("spans"))
    return texts.join(spans, "doc_id", "left").mapInArrow(_kept(length), "doc_id long, n_words long, n_removed long, kept string")


def kept_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages of 20 words that occur earlier."""
    left = without_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
