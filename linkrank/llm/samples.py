"""Bounded training samples and feature counts for the classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(folds: int, fold: int) -> Column:
    """True for documents whose id falls in the fold that no model may learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def bounded_sample(rows: DataFrame, most: int, key: str = "doc_id") -> DataFrame:
    """About ``most`` rows at most, chosen by a hash of ``key``; all rows if there are fewer.

    Only the count needs a first pass, and it reads no text.
    """
    total = rows.count()
    if total <= most:
        return rows
    scale = 1 << 30
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(scale)) < int(scale * most / total))


def document_counts(rows: DataFrame, features: Callable[[str], Iterable[str]]) -> DataFrame:
    """``feature, label, docs``: how many texts of each label have each feature.

    ``rows`` has the columns ``text`` and ``label``.  Counts are added up in
    each task before they are shuffled.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found.update((f, label) for f in set(features(text or "")))
            if found:
                names, labels = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.string()), pa.array(labels, pa.string()), pa.array(found.values(), pa.int64())],
                    ["feature", "label", "docs"],
                )

    counted = rows.select("text", F.col("label").cast("string")).mapInArrow(run, "feature string, label string, docs long")
    return counted.groupBy("feature", "label").agg(F.sum("docs").alias("docs"))
