"""Group the spelling variants of words.

Two words are near if one inserted, deleted or replaced letter tells them
apart.  Then both are a common beginning and a common end around that letter.
The beginnings are the nodes of a trie and the ends those of a trie of the
reversed words; with the nodes numbered, a word is a pair (beginning, end) at
each of its positions, and another pair where it skips the letter there:

- two words that skip a letter and meet in a pair differ by a replacement;
- one that skips a letter and meets a whole word has one letter more.

A pair fixes all letters but one, so the size of the alphabet bounds how many
words can meet in it, however many words there are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.session import stored

# Runs of A-Z, a-z and U+00C0 to U+00FF in UTF-8.
LETTERS = re.compile(rb"(?:[A-Za-z]+|\xc3[\x80-\xbf])+")
# Distinct words that a task adds up before it hands them on.
HELD_WORDS = 500_000
# Nodes up to this depth are numbered by their letters: no lookup, so the many words below them don't meet.
NEAR_ROOT = 3


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each word occurs in ``text``, with A-Z lower-cased.  Null texts have no words."""

    def emit(found: Counter) -> pa.RecordBatch:
        words = pa.array(list(found), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(list(found.values()), pa.int64())], ["word", "n"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                # Lower-casing bytes changes A-Z only.
                found.update(LETTERS.findall((text.as_py() or b"").lower()))
                if len(found) > HELD_WORDS:
                    yield emit(found)
                    found = Counter()
        if found:
            yield emit(found)

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def shuffled(rows: DataFrame) -> DataFrame:
    """``rows`` marked to join by a shuffle.

    The tables here grow with the vocabulary.  Spark judges them by their
    compressed files, which are small, and misses that rows multiply later;
    it would gather millions of them on the driver to send them to every task.
    """
    return rows.hint("merge")


def _letters_as_number(letters: Column) -> Column:
    """At most ``NEAR_ROOT`` letters as one negative number, 21 bits each; 0 for none."""
    codes = F.transform(F.split(letters, ""), lambda c: F.ascii(c).cast("long"))
    return -F.aggregate(codes, F.lit(0).cast("long"), lambda total, code: total * (1 << 21) + code)


def trie_pairs(words: DataFrame) -> DataFrame:
    """``id, before, after, whole, skips``: the pairs of nodes of each word.

    ``whole`` marks pairs that cover the word and others skip a letter;
    ``skips`` marks the latter where no equal letter comes right before, as
    leaving out either of two equal letters gives the same word.
    """
    length = F.length("word")
    deep = words.select("id", "word", F.explode(F.when(length > NEAR_ROOT, F.sequence(F.lit(NEAR_ROOT + 1), length))).alias("depth"))
    ends = deep.select("id", "depth", F.explode(F.array(F.lit(False), F.lit(True))).alias("back"), "word").select(
        "id", "depth", "back", F.when(F.col("back"), F.expr("right(word, depth)")).otherwise(F.expr("left(word, depth)")).alias("letters")
    )
    nodes = stored(ends.select("back", "letters").distinct().withColumn("node", F.monotonically_increasing_id() + 1), "trie-nodes")
    numbered = ends.join(shuffled(nodes), ["back", "letters"]).groupBy("id").agg(
        F.sort_array(F.collect_list(F.when(~F.col("back"), F.struct("depth", "node")))).alias("fore"),
        F.sort_array(F.collect_list(F.when(F.col("back"), F.struct("depth", "node")))).alias("aft"),
    )
    near_root = lambda side: F.transform(
        F.sequence(F.lit(0), F.least(length, F.lit(NEAR_ROOT))), lambda d: _letters_as_number(F.call_function(side, F.col("word"), d))
    )
    all_nodes = lambda side, deep: F.concat(near_root(side), F.coalesce(F.col(f"{deep}.node"), F.array().cast("array<long>")))
    tries = words.join(shuffled(numbered), "id", "left").select("id", "word", length.alias("length"), all_nodes("left", "fore").alias("fore"), all_nodes("right", "aft").alias("aft"))
    letter = lambda i: F.substring(F.col("word"), i, F.lit(1))
    pair = lambda i, end, whole, skips: F.struct(
        F.get("fore", i).alias("before"), F.get("aft", end).alias("after"), F.lit(whole).alias("whole"), skips.alias("skips")
    )
    whole = F.transform(F.sequence(F.lit(0), "length"), lambda i: pair(i, F.col("length") - i, True, F.lit(False)))
    skipped = F.transform(
        F.sequence(F.lit(0), F.col("length") - 1),
        lambda i: pair(i, F.col("length") - i - 1, False, (i == 0) | (letter(i) != letter(i + 1))),
    )
    return tries.where("length > 0").select("id", F.explode(F.concat(whole, skipped)).alias("pair")).select("id", "pair.*")


def near_words(words: DataFrame) -> DataFrame:
    """``id, n_near, best`` for the words with a near one: how many, and the least of their ids.

    ``words`` has ``id`` (long, unique) and ``word`` (distinct).  Each near
    pair meets in exactly one pair of nodes, so the counts just add up.
    """
    # At most one whole word and one word for each letter of the alphabet share a window.
    meet = Window.partitionBy("before", "after")
    skipping, dropping = ~F.col("whole"), F.col("skips")
    one = lambda condition: F.when(condition, F.col("id"))
    met = trie_pairs(words).select(
        "*",
        F.count(F.lit(1)).over(meet).alias("all"),
        F.count(one(skipping)).over(meet).alias("replaced"),
        F.min(one(skipping)).over(meet).alias("least_replaced"),
        F.count(one(dropping)).over(meet).alias("longer"),
        F.min(one(dropping)).over(meet).alias("least_longer"),
        F.min(one(F.col("whole"))).over(meet).alias("shorter"),
    ).where(F.col("all") > 1)
    # A word may itself be the least: the others are then no better than it.
    shorter = F.when(dropping, F.col("shorter"))
    found = met.select(
        "id",
        F.when(F.col("whole"), F.col("longer")).otherwise(F.col("replaced") - 1 + shorter.isNotNull().cast("long")).alias("n_near"),
        F.when(F.col("whole"), F.col("least_longer")).otherwise(F.least("least_replaced", shorter)).alias("best"),
    )
    return found.where("n_near > 0").groupBy("id").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``id, root`` from ``id, form``: where following the forms ends.  Each step leads to a lesser id.

    Every round doubles how far a word has looked ahead.
    """
    ahead = stored(forms.select("id", F.col("form").alias("root")), "word-roots")
    while True:
        further = ahead.alias("a").join(shuffled(ahead.alias("b")), F.col("a.root") == F.col("b.id"), "left")
        ahead = stored(further.select("a.id", F.coalesce("b.root", "a.root").alias("root"), F.col("b.root").isNotNull().alias("moved")), "word-roots")
        if ahead.where("moved").isEmpty():
            return ahead.select("id", "root")


def spelling_variants(counts: DataFrame, least_letters: int = 5, least_times: int = 3, ratio: float = 2.0) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for the frequent words of ``word, n``.

    ``form`` is the near word that occurs most (of equals, the first by code
    point) if it does so at least ``ratio`` times as often, else null;
    ``root`` is where following the forms ends, the word itself without one.
    Words need ``least_letters`` letters and ``least_times`` occurrences;
    null words and those without letters are left out.  An empty table gives
    an empty result.
    """
    if ratio <= 1:
        raise ValueError("forms must occur more often than their variants")
    frequent = counts.where((F.length("word") >= max(least_letters, 1)) & (F.col("n") >= least_times)).select("word", "n")
    # The more frequent word has the lesser id.
    words = stored(frequent.orderBy(F.desc("n"), "word").withColumn("id", F.monotonically_increasing_id()), "words")
    near = stored(near_words(words), "near-words")
    best = words.select(F.col("id").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    judged = words.join(shuffled(near), "id", "left").join(shuffled(best), "best", "left")
    fits = F.col("form_n") >= F.col("n") * F.lit(ratio)
    judged = stored(
        judged.select(
            "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), *[F.when(fits, F.col(c)).alias(c) for c in ("form", "form_n", "best")]
        ),
        "word-forms",
    )
    roots = last_forms(judged.where("best IS NOT NULL").select("id", F.col("best").alias("form")))
    named = roots.join(shuffled(words.select(F.col("id").alias("root"), F.col("word").alias("root_word"))), "root").select("id", "root_word")
    return judged.join(shuffled(named), "id", "left").select("word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
