"""Byte-pair encoding of whole texts in batched numpy merge rounds.

The distinct words of a batch lie one after another in one flat array of
symbols.  Every round looks up all neighbouring pairs at once by binary
search in the sorted pair keys, merges each word's lowest-ranked pair, and
drops the words that have none left.  A word's ids are then copied wherever
the word occurs.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Letters, single digits and runs of other marks; white space separates and is dropped.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|\n|[^\p{White_Space}\p{L}\p{N}]+")
SPACES = regex.compile(r"\p{White_Space}+")
# str.split() takes these for white space; the vocabulary doesn't.
ODD_SPACE = regex.compile("[\x1c-\x1f]")
KNOWN_WORDS = 200_000
BATCH_CHARS = 1_000_000
NEVER = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class WordBpe:
    """A vocabulary file with word-end symbols, lower-cased text and no decoder.

    The file is the JSON form that public tokenizer libraries write.  Ids and
    decoded texts equal theirs, special tokens written in a text included.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        if len(vocab) >= 1 << 20:
            raise ValueError("vocabularies of 2**20 entries or more don't fit the pair keys")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = np.empty(max((vocab | self.special).values()) + 1, object)
        for token, i in (vocab | self.special).items():
            self.tokens[i] = token
        marks = byte_symbols()
        self.inner = np.array([vocab[m] for m in marks], np.int64)
        self.final = np.array([vocab[m + end] for m in marks], np.int64)
        pairs = [p if isinstance(p, list) else p.split(" ") for p in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 20 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.rank = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.forget()

    def forget(self) -> None:
        """Drop the words encoded so far."""
        self.number = {}
        self.flat, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, words: Sequence[str]) -> None:
        """Encode new words (runs without white space) and keep their ids."""
        plain = [w for w in words if self.at_special is None or not self.at_special.search(w)]
        marked = [w for w in words if self.at_special is not None and self.at_special.search(w)]
        parts = [self.at_special.split(w) for w in marked]
        # Every second part is a special token; the others are encoded as words are.
        lines = plain + [part for split in parts for part in split[::2]]
        # Capital sigma becomes the same letter everywhere, at word ends too.
        pieces = PIECES.findall(unicodedata.normalize("NFC", "\n".join(lines)).replace("Σ", "σ").lower())
        line = np.cumsum(np.fromiter((p == "\n" for p in pieces), bool, len(pieces)))
        keep = [i for i, p in enumerate(pieces) if p != "\n"]
        ids, piece = self.merge([pieces[i] for i in keep])
        size = np.bincount(line[keep][piece], minlength=len(lines)) if keep else np.zeros(len(lines), np.int64)
        ends = np.cumsum(size)
        new, sizes = [ids[: ends[len(plain) - 1] if plain else 0]], [size[: len(plain)]]
        at = len(plain)
        for split in parts:
            own = [
                np.array([self.special[part]]) if i % 2 else ids[ends[at + i // 2] - size[at + i // 2] : ends[at + i // 2]]
                for i, part in enumerate(split)
            ]
            at += (len(split) + 1) // 2
            new += own
            sizes.append([sum(map(len, own))])
        sizes, new = np.concatenate(sizes).astype(np.int64), np.concatenate(new).astype(np.int64)
        self.number |= zip(plain + marked, range(len(self.number), len(self.number) + len(words)))
        self.flat, self.size = np.concatenate([self.flat, new]), np.concatenate([self.size, sizes])

    def merge(self, pieces: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces in order, and the piece each id belongs to."""
        raw = [p.encode("utf-8", "surrogatepass") for p in pieces]
        size = np.array([len(r) for r in raw], np.int64)
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbols, word = self.inner[data], np.repeat(np.arange(len(raw)), size)
        last = np.cumsum(size) - 1
        symbols[last] = self.final[data[last]]
        done = [(word[:0], symbols[:0])]
        rank = self._ranks(symbols, word, np.arange(len(symbols)))
        while len(symbols):
            start = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            least = np.repeat(np.minimum.reduceat(rank, start), np.diff(np.append(start, len(word))))
            stay = least != NEVER
            done.append((word[~stay], symbols[~stay]))
            at = np.flatnonzero((rank == least) & stay)
            # In a run like "aaa" a pair overlaps the next one; every second is merged.
            if len(at) > 1:
                order = np.arange(len(at))
                step = order - np.maximum.accumulate(np.where(np.append(True, np.diff(at) != 1), order, 0))
                at = at[step % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            stay[at + 1] = False
            # Only pairs beside a merge have a new rank.
            fresh = np.zeros(len(symbols), bool)
            fresh[at], fresh[np.maximum(at - 1, 0)] = True, True
            symbols, word, rank, fresh = symbols[stay], word[stay], rank[stay], np.flatnonzero(fresh[stay])
            rank[fresh] = self._ranks(symbols, word, fresh)
        word, symbols = map(np.concatenate, zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _ranks(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Merge rank of each symbol at ``at`` with the next one of its word."""
        after = np.minimum(at + 1, max(len(symbols) - 1, 0))
        pair = symbols[at] << 20 | symbols[after]
        place = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        return np.where((self.keys[place] == pair) & (after > at) & (word[after] == word[at]), self.rank[place], NEVER)

    def encode(self, texts: Sequence[str]) -> Iterator[tuple[np.ndarray, str]]:
        """``(ids, decoded text)`` of each text."""
        split = [SPACES.split(t) if ODD_SPACE.search(t) else t.split() for t in texts]
        if len(self.number) > KNOWN_WORDS:
            self.forget()
        new = list(set().union(*split) - self.number.keys())
        if new:
            self._learn(new)
        first = np.cumsum(self.size) - self.size
        for words in split:
            which = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
            n = self.size[which]
            begin = np.cumsum(n) - n
            ids = self.flat[np.repeat(first[which] - begin, n) + np.arange(n.sum())]
            yield ids, " ".join(self.tokens[ids].tolist())


@lru_cache(maxsize=2)
def load(path: str) -> WordBpe:
    return WordBpe(path)


def _groups(texts: pa.Array) -> Iterator[list[str]]:
    group, size = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size >= BATCH_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded`` for every row of ``docs``.

    ``ids`` are little-endian unsigned 32-bit numbers in one binary value and
    ``decoded`` is what decoding them gives.  A null text is encoded as an
    empty one: no ids, empty text.  ``vocabulary`` is a path that every
    executor can open.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(vocabulary)
        for batch in batches:
            at = 0
            for group in _groups(batch.column(1)):
                ids, decoded = zip(*bpe.encode(group))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(group)),
                        pa.array([len(i) for i in ids], pa.int64()),
                        pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
                        pa.array(decoded, pa.string()),
                    ],
                    ["doc_id", "n_tokens", "ids", "decoded"],
                )
                at += len(group)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded string")


def default_vocabulary() -> str:
    """``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    encoded = encode(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_vocabulary())
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )
