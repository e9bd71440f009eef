"""Language identification with bit-sliced Bloom filters of letter n-grams.

Each slot of the filter holds one bit per language, so a single lookup tells
every language that knows an n-gram.  A text's hits are counted per language
and corrected for the share of slots that are set by chance; the language
with the largest corrected share wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.samples import bounded_sample, document_counts, held_out
from linkrank.llm.words import mix

LETTERS = re.compile(r"[^\W\d_]+")
GRAM = 4
SLOTS = 1 << 16
UNKNOWN = "und"
# Bytes of texts looked up at a time.
PART = 1 << 20

_BLANK = np.arange(256, dtype=np.uint8)
_BLANK[[b for b in range(128) if not chr(b).isalpha()]] = 32


def text_grams(text: str) -> set[bytes]:
    """The distinct n-grams (as UTF-8 bytes) of the lower-cased letters of a text."""
    return {g.tobytes() for g in _grams(text.lower().encode("utf-8", "replace")).view("V4")}


def _grams(data: bytes) -> np.ndarray:
    """Every four bytes as one number, with blanks for what is no letter; pure blanks left out."""
    codes = _BLANK[np.frombuffer(b" " + data + b" ", np.uint8)].astype(np.uint32)
    if len(codes) < GRAM:
        return np.zeros(0, np.uint32)
    grams = codes[:-3] | codes[1:-2] << 8 | codes[2:-1] << 16 | codes[3:] << 24
    # A blank in the second or third place joins two words and tells little.
    return grams[(codes[1:-2] != 32) & (codes[2:-1] != 32)]


class LanguageFilter:
    """One bit per language in each slot, in planes of 64 languages; an n-gram sets two slots."""

    def __init__(self, known: dict[str, Iterable[int]]):
        self.names = sorted(known)
        self.slots = np.zeros((-(-len(self.names) // 64), SLOTS), np.uint64)
        for n, name in enumerate(self.names):
            for place in self._places(np.array(list(known[name]), np.uint32)):
                self.slots[n // 64, place] |= np.uint64(1 << n % 64)
        self.chance = self._per_language(self.slots) ** 2 / SLOTS**2

    def _per_language(self, masks: np.ndarray) -> np.ndarray:
        """How many of the slots in ``masks`` hold each language's bit."""
        return np.array([np.count_nonzero(masks[n // 64] & np.uint64(1 << n % 64)) for n in range(len(self.names))], float)

    @staticmethod
    def _places(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        code = mix(grams.astype(np.uint64))
        return (code & np.uint64(SLOTS - 1)).astype(np.int64), (code >> np.uint64(40)).astype(np.int64) & (SLOTS - 1)

    def shares(self, text: str) -> np.ndarray:
        """The corrected share of the text's n-grams that each language knows."""
        data, hits, total = text.lower().encode("utf-8", "replace"), np.zeros(len(self.names)), 0
        for at in range(0, len(data), PART):
            grams = _grams(data[at : at + PART])
            first, second = self._places(grams)
            hits += self._per_language(self.slots[:, first] & self.slots[:, second])
            total += len(grams)
        return np.clip((hits / max(total, 1) - self.chance) / np.maximum(1 - self.chance, 1e-9), 0, 1)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a score from 0 to 1; ``und`` for null and for texts without a letter."""
        if not self.names or not text or not LETTERS.search(text):
            return UNKNOWN, 0.0
        shares = self.shares(text)
        best = int(np.argmax(shares))
        return self.names[best], float(shares[best] / shares.sum()) if shares[best] else 0.0


def fit(labelled: DataFrame, docs_per_fit: int = 4000, grams_per_language: int = 4000) -> LanguageFilter:
    """Learn from ``text`` and ``lang`` of about ``docs_per_fit`` rows.

    A language knows the n-grams that are in more than 1% of its texts and
    at least four times as common there as in the other languages together,
    the most common ones first; the bound keeps the filter sparse.
    """
    rows = bounded_sample(labelled.where("text IS NOT NULL AND lang IS NOT NULL"), docs_per_fit)
    rows = rows.select("text", F.col("lang").alias("label"))
    counts = document_counts(rows, lambda text: [str(int.from_bytes(g, "little")) for g in text_grams(text)])
    sizes = {r.label: r.n for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    # The sample bounds the number of distinct n-grams, and rare ones stay behind.
    common: dict[str, dict[str, float]] = {}
    for row in counts.where(F.col("docs") >= max(2, min(sizes.values(), default=0) // 100)).toLocalIterator():
        common.setdefault(row.feature, {})[row.label] = row.docs / sizes[row.label]
    known = {}
    for name in sizes:
        own = [
            (share[name], gram)
            for gram, share in common.items()
            if share.get(name, 0) > 0.01 and share[name] >= 4 * max([s for n, s in share.items() if n != name], default=0)
        ]
        known[name] = [int(gram) for _, gram in sorted(own, reverse=True)[:grams_per_language]]
    return LanguageFilter(known)


def identify(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``; whole texts are read."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def with_language(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``docs`` with the language of each row's whole text in ``lang``; only texts are sent to Python."""

    @F.arrow_udf("string")
    def predicted(texts: pa.Array) -> pa.Array:
        return pa.array([model.predict(t.as_py())[0] for t in texts], pa.string())

    # Spark would repeat a deterministic function for a filter on its result.
    return docs.withColumn("lang", predicted.asNondeterministic()("text"))


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit(docs.where(~held_out(4, 2)))
    return identify(docs, model).select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")
