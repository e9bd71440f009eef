"""Store the token ids of documents as grammars, and read any part of them back.

Ids that often follow each other are replaced by a new symbol, symbols too,
until few pairs are left that repeat (Re-Pair: Larsson and Moffat, "Offline
dictionary-based compression", 1999).  The rules of these symbols and the
number of ids that each stands for are stored beside the remaining symbols.
A reader thus finds the ids at any position without expanding what lies
before it.

The ids of all documents form one sequence in the order of their ids, cut
into blocks of whole documents: one row of a Parquet table each.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkrank.session import scratch_path

# Ids of a block, unless a single document has more, and ids that share their rules.
BLOCK = 1 << 20
# A symbol must replace this many pairs to be worth its rule.
LEAST = 4
# Rounds end when they shorten a block by less than this share.
WORTHWHILE = 0.08
# Symbols from here on stand for pairs; lower ones are token ids.
FIRST_RULE = 1 << 24
BUCKETS = 21

BATCH_CHARS = 4 << 20
KNOWN_PIECES = 1_500_000
# White space in which the tokenizer's cuts depend on what follows.
LONG_SPACE = re.compile(r"\s{3}|\s\s\Z|\x00")

BLOCK_SCHEMA = (
    "part int, block int, start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "rules binary, spans binary, symbols binary"
)


class _Numbers(dict):
    """Numbers pieces in the order in which they are first looked up."""

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number


class PieceEncoder:
    """Encodes texts with the tokenizers library, each distinct piece of text once.

    Texts are cut before single spaces and around line ends, where the
    byte-level split pattern always cuts too.  Texts with longer white space
    or special tokens go to the library as a whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.number = _Numbers()
        self.flat, self.size = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def pieces(self, text: str) -> list[str] | None:
        """The pieces of ``text``; none if it must be encoded as a whole."""
        spaced = text.replace("\n", " ")
        if ("  " in spaced or not spaced.isprintable()) and LONG_SPACE.search(text) or any(s in text for s in self.special):
            return None
        return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        split = [self.pieces(t) for t in texts]
        if len(self.number) > KNOWN_PIECES:
            self.forget()
        known, count = len(self.number), [len(p or ()) for p in split]
        which = np.fromiter(map(self.number.__getitem__, chain.from_iterable(filter(None, split))), np.int64, sum(count))
        if len(self.number) > known:
            new = list(islice(self.number, known, None))
            found = self.tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
            owner = np.array(found.word_ids, np.float64).astype(np.int64)
            self.flat = np.concatenate([self.flat, np.array(found.ids, np.uint32)])
            self.size = np.concatenate([self.size, np.bincount(owner, minlength=len(new))])
        size = self.size[which]
        end = np.cumsum(size)
        shift = (np.cumsum(self.size) - self.size)[which] - end + size
        ids = self.flat[np.repeat(shift, size) + np.arange(len(shift) and end[-1])]
        cut = np.append(0, end)[np.cumsum([0, *count])]
        whole = lambda text: np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return [whole(t) if p is None else ids[a:b] for t, p, a, b in zip(texts, split, cut, cut[1:])]


@lru_cache(maxsize=2)
def load(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def _frequent_pairs(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(places, pairs)`` of pairs to replace: frequent ones that don't overlap.

    Where pairs overlap, the more frequent one wins.  Counts from a table of
    buckets decide that; the chosen pairs are then counted exactly.
    """
    pair = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
    bucket = (pair * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BUCKETS)).astype(np.int64)
    times = np.bincount(bucket, minlength=1 << BUCKETS)[bucket]
    score = np.where(times >= LEAST, times << BUCKETS | bucket, 0)
    best = score > 0
    best[1:] &= score[1:] >= score[:-1]
    best[:-1] &= score[:-1] >= score[1:]
    at = np.flatnonzero(best)
    # Equal neighbours, as in a run of one symbol: every second one is taken.
    order = np.arange(len(at))
    step = order - np.maximum.accumulate(np.where(np.append(True, np.diff(at) != 1)[: len(at)], order, 0))
    at = at[step % 2 == 0]
    found, count = np.unique(pair[at], return_counts=True)
    found = found[count >= LEAST]
    if not len(found):
        return at[:0], found
    place = np.minimum(np.searchsorted(found, pair[at]), len(found) - 1)
    return at[found[place] == pair[at]], found


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(symbols, rules, spans)`` of token ids below ``FIRST_RULE``.

    Symbol ``FIRST_RULE + i`` stands for the pair ``rules[i]`` and for
    ``spans[i]`` ids.  Very long inputs are worked on in sections.
    """
    done, rules, spans = [np.zeros(0, np.uint32)], [np.zeros((0, 2), np.uint32)], [np.zeros(0, np.uint32)]
    known = 0
    for begin in range(0, len(ids), BLOCK):
        symbols = ids[begin : begin + BLOCK].astype(np.uint32)
        width, first = np.ones(len(symbols), np.uint32), known
        while len(symbols) > 1:
            at, found = _frequent_pairs(symbols)
            if len(at) < max(WORTHWHILE * len(symbols), LEAST):
                break
            pair = symbols[at].astype(np.uint64) << np.uint64(32) | symbols[at + 1]
            which = np.searchsorted(found, pair)
            both = width[at] + width[at + 1]
            span = np.zeros(len(found), np.uint32)
            span[which] = both
            rules.append(np.stack([found >> np.uint64(32), found & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32))
            spans.append(span)
            symbols[at], width[at] = FIRST_RULE + known + which, both
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            symbols, width = symbols[stay], width[stay]
            known += len(found)
        done.append(symbols)
    return np.concatenate(done), np.concatenate(rules), np.concatenate(spans)


def expand(symbols: np.ndarray, rules: np.ndarray) -> np.ndarray:
    """The token ids that ``symbols`` stand for."""
    while True:
        joined = symbols >= FIRST_RULE
        if not joined.any():
            return symbols
        place = np.arange(len(symbols)) + np.cumsum(joined) - joined
        out = np.empty(len(symbols) + int(joined.sum()), np.uint32)
        out[place[~joined]] = symbols[~joined]
        pairs = rules[symbols[joined] - FIRST_RULE]
        out[place[joined]], out[place[joined] + 1] = pairs[:, 0], pairs[:, 1]
        symbols = out


def ids_between(symbols: np.ndarray, rules: np.ndarray, spans: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Token ids ``start`` to ``stop - 1``, expanding only the symbols that cover them."""
    joined = symbols >= FIRST_RULE
    width = np.ones(len(symbols), np.int64)
    width[joined] = spans[symbols[joined] - FIRST_RULE]
    end = np.cumsum(width)
    first, last = np.searchsorted(end, start, "right"), np.searchsorted(end, stop, "left") + 1
    before = int(end[first - 1]) if first else 0
    return expand(symbols[first:last], rules)[start - before : max(stop, start) - before]


def _blocks(batches: Iterable[pa.RecordBatch], encoder: PieceEncoder, end_id: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Document ids and their token ids, in groups of about ``BLOCK`` tokens."""
    names, found, size = [], [], 0
    for batch in batches:
        ids, texts, chars, first = batch.column(0).to_pylist(), [], 0, 0
        for at, text in enumerate(batch.column(1)):
            texts.append(text.as_py() or "")
            chars += len(texts[-1])
            if chars < BATCH_CHARS and at + 1 < len(ids):
                continue
            for name, tokens in zip(ids[first : at + 1], encoder.encode(texts)):
                if found and size + len(tokens) >= BLOCK:
                    yield names, found
                    names, found, size = [], [], 0
                names.append(name)
                found.append(np.append(tokens, np.uint32(end_id)))
                size += len(found[-1])
            texts, chars, first = [], 0, at + 1
    if found:
        yield names, found


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Write the token ids of every document, each followed by ``end_id``, to a new folder ``path``.

    Documents are stored in ascending order of ``doc_id``, a null one first;
    a null text counts as empty.  ``vocabulary`` is a byte-level tokenizer
    file that every executor can open.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for block, (names, found) in enumerate(_blocks(batches, load(vocabulary), end_id)):
            ids = np.concatenate(found)
            symbols, rules, spans = compress(ids)
            row = {
                "part": part, "block": block, "start": start, "n_tokens": len(ids), "doc_ids": names, "doc_tokens": [len(f) for f in found],
                "rules": rules.astype("<u4").tobytes(), "spans": spans.astype("<u4").tobytes(), "symbols": symbols.astype("<u4").tobytes(),
            }
            start += len(ids)
            yield pa.RecordBatch.from_pylist([row], BLOCK_TYPES)

    # The texts are dealt out before they are encoded: finding the ranges then reads no text.
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


BLOCK_TYPES = pa.schema(
    [("part", pa.int32()), ("block", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64())]
    + [(name, pa.list_(pa.int64())) for name in ("doc_ids", "doc_tokens")]
    + [(name, pa.binary()) for name in ("rules", "spans", "symbols")]
)


def _placed(blocks: DataFrame) -> DataFrame:
    """``blocks`` with ``start`` counted from the first document of all."""
    # One row for each partition that wrote the files: few enough to be sent to every task.
    ends = blocks.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    return blocks.join(F.broadcast(ends.select("part", before.alias("before"))), "part").withColumn("start", F.col("start") + F.col("before")).drop("before")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` for every document in ``path``.

    ``start`` is how many ids the documents before it have; ``ids`` are
    little-endian unsigned 32-bit numbers.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                read = lambda name: np.frombuffer(row[name], "<u4")
                ids = expand(read("symbols"), read("rules").reshape(-1, 2)).astype("<u4")
                size = np.array(row["doc_tokens"], np.int64)
                end = np.cumsum(size)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["start"] + end - size),
                        pa.array(size),
                        pa.array([ids[a:b].tobytes() for a, b in zip(end - size, end)], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    blocks = _placed(spark.read.parquet(path)).select("start", "doc_ids", "doc_tokens", "rules", "symbols")
    return blocks.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def tokens_between(spark: SparkSession, path: str, start: int, stop: int) -> list[int]:
    """Ids ``start`` to ``stop - 1`` of the whole sequence, from the blocks that hold them."""
    placed = _placed(spark.read.parquet(path)).where((F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start))
    out: list[int] = []
    for row in placed.orderBy("start").toLocalIterator():
        read = lambda name: np.frombuffer(row[name], "<u4")
        a, b = max(start - row["start"], 0), min(stop - row["start"], row["n_tokens"])
        out += ids_between(read("symbols"), read("rules").reshape(-1, 2), read("spans"), a, b).tolist()
    return out


def default_vocabulary() -> str:
    """``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's ids stand in the written files, how many there are, and their checksum."""
    path = scratch_path(spark, "tokens")
    write_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, default_vocabulary(), end_id=2)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
