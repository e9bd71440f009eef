"""Find licence notices in texts by diagonal voting.

Every pair of neighbouring words is joined with the places of the same pair
in the licence templates.  A hit at word *i* of a text and word *j* of a
template votes for the diagonal *i - j*: where a template starts in the
text.  All pairs of a template on one diagonal are a verbatim notice; votes
on neighbouring diagonals together are a notice with words added, left out or
changed.  Such a notice counts by its matching words, and only with the words
that tell its licence from others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.session import stored

# Phrases that name a licence, with the label each one stands for.
PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)

# Longer notices, found also when a few of their words differ: text, label, and
# the part that must be there unchanged.
NOTICES = (
    ("this work is licensed under the gnu general public license version 3", "gpl", "gnu general"),
    ("gnu lesser general public license", "lgpl", "gnu lesser"),
    ("gnu affero general public license", "agpl", "gnu affero"),
    ("licensed under the apache license version 2 0", "apache", "apache license"),
    ("licensed under cc by nc 4 0", "cc-by-nc", "cc by nc"),
    ("released under the mit license", "mit", "mit license"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit", "free of charge"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd", "source and binary forms"),
    ("mozilla public license version 2 0", "mpl", "mozilla public"),
)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, NO_WORD), "")


def _support() -> Column:
    """The share of a template's word pairs that were found."""
    return F.bit_count("votes") / (F.col("length") - 1)


def _matching_words() -> Column:
    """The share of a template's words in a pair that was found; 0 if a pair that must be there is missing."""
    words = F.bit_count(F.col("votes").bitwiseOR(F.shiftleft("votes", 1))) / F.col("length")
    return F.when(F.col("votes").bitwiseAND(F.col("needed")) == F.col("needed"), words).otherwise(0.0)


def _needed_pairs(parts: list[str], needed: list[str]) -> int:
    """A bit for each word pair of ``needed`` at its place in ``parts``."""
    for at in range(len(parts) - len(needed) + 1):
        if parts[at : at + len(needed)] == needed:
            return sum(1 << k for k in range(at, at + len(needed) - 1))
    raise ValueError(f"{' '.join(needed)!r} is no part of {' '.join(parts)!r}")


def template_pairs(spark: SparkSession, templates: Sequence[tuple[str, ...]], first: int = 0) -> DataFrame:
    """``template, label, length, needed, at, left, right, pair``: one row per word pair of each template.

    A template is its text, its label and, if it has one, the part that must be there unchanged.
    """
    rows = []
    for number, (phrase, label, *part) in enumerate(templates, first):
        parts = phrase.split()
        if not 2 <= len(parts) <= 64:
            raise ValueError(f"a template needs 2 to 64 words: {phrase!r}")
        needed = _needed_pairs(parts, part[0].split()) if part else 0
        rows += [(number, label, len(parts), needed, at, *pair) for at, pair in enumerate(zip(parts, parts[1:]))]
    frame = spark.createDataFrame(rows, "template int, label string, length int, needed long, at int, left string, right string")
    return frame.withColumn("pair", F.xxhash64("left", "right"))


def diagonal_votes(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """``doc_id, n_words, template, label, length, needed, diagonal, votes``.

    One row per document, template and diagonal with a common word pair, and
    one row without a template for a document that has none.  ``votes`` has a
    bit for each pair of the template found on the diagonal, so rows repeated
    under one id count once.

    The templates are a parameter of a few dozen words, so their hashes go
    into the plan and the join sends them to all tasks.  Pairs are matched
    where the texts are read, and only hits are shuffled.
    """
    hashes = ", ".join(f"{r.pair}L" for r in templates.select("pair").distinct().collect())
    known = f"filter(sequence(0, size(w) - 2), i -> xxhash64(get(w, i), get(w, i + 1)) IN ({hashes}))"
    hits = (
        docs.select("doc_id", _words(F.col("text")).alias("w"))
        .select("doc_id", "w", F.expr(f"CASE WHEN size(w) > 1 THEN {known} END").alias("places"))
        .select("doc_id", F.size("w").cast("long").alias("n_words"), F.expr("transform(places, i -> struct(i AS pos, get(w, i) AS a, get(w, i + 1) AS b))").alias("hits"))
        .select("doc_id", "n_words", F.expr("inline_outer(hits)"))
        .join(F.broadcast(templates), F.expr("xxhash64(a, b) = pair AND a = left AND b = right"), "left")
    )
    return hits.groupBy("doc_id", "template", "label", "length", "needed", (F.col("pos") - F.col("at")).cast("long").alias("diagonal")).agg(
        F.max("n_words").alias("n_words"), F.expr("bit_or(shiftleft(1L, at))").alias("votes")
    )


def merge_diagonals(votes: DataFrame, slack: int = 2) -> DataFrame:
    """Add up diagonals of one template that lie within ``slack`` words of the next.

    ``doc_id, template, label, length, needed, diagonal, votes, support``;
    ``support`` is the share of the template's words found, 0 without the
    part that must be there.
    """
    within = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    fresh = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(within) > slack, F.lit(True)).cast("int")
    return (
        votes.withColumn("fresh", fresh)
        .withColumn("run", F.sum("fresh").over(within))
        .groupBy("doc_id", "template", "label", "length", "needed", "run")
        .agg(F.max("n_words").alias("n_words"), F.min("diagonal").alias("diagonal"), F.bit_or("votes").alias("votes"))
        .withColumn("support", _matching_words())
        .drop("run")
    )


def scan(docs: DataFrame, phrases=PHRASES, notices=NOTICES, least: float = 0.8) -> DataFrame:
    """Licence findings for every document; rows that share an id are one document.

    ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels,
    score``: how many places hold a phrase verbatim, the first and last of
    them (words counted from 0), the labels of those phrases, these together
    with the labels of notices of which at least ``least`` of the words were
    found, and the best share of any template.  A word counts if one of its
    neighbours is right too.  Labels are sorted and comma-joined.  A null
    or empty text has no words, no places, empty labels and score 0.
    """
    spark = docs.sparkSession
    exact, loose = len(phrases), template_pairs(spark, notices, len(phrases))
    # Stored, so that the texts are split once for both uses.
    votes = stored(diagonal_votes(docs, template_pairs(spark, phrases).unionByName(loose)), "licence-votes")
    verbatim = votes.where(F.coalesce("template", F.lit(0)) < exact).withColumn("support", _support())
    near = merge_diagonals(votes.where(F.col("template") >= exact))
    found = verbatim.withColumn("base", F.col("support") == 1).unionByName(near.withColumn("base", F.lit(False)))
    place = F.when(F.col("base"), F.col("diagonal"))
    joined = lambda condition: F.array_join(F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ",")
    return found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.count(place).alias("n_base"),
        F.min(place).alias("first_word"),
        F.max(place).alias("last_word"),
        joined(F.col("base")).alias("base_labels"),
        joined(F.col("base") | ((F.col("template") >= exact) & (F.col("support") >= least))).alias("labels"),
        F.coalesce(F.max("support"), F.lit(0.0)).alias("score"),
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan(spark.read.parquet(f"{sf_dir}/documents.parquet"))
