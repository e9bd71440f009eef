"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores the
measurements and one bit per failed rule; a policy is a set of rules, so
applying another policy version, or asking what a policy would keep without
one of its rules, needs only bitwise operations on the stored ledger and
never the texts again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.columns import words


@dataclass(frozen=True)
class Rule:
    """A named test; ``fails`` is an SQL condition over the measurements."""

    name: str
    fails: str


# The position of a rule is its bit, so new rules are only ever appended.
RULES = (
    Rule("too_few_words", "n_words < 50"),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("shouting", "10 * n_shouts > 3 * n_words"),
    Rule("very_long_words", "word_chars > 40 * n_words"),
)

POLICIES: Mapping[str, Sequence[str]] = {
    "base": ("too_few_words", "repeated_words"),
    "v1": ("too_few_words", "repeated_words", "symbols", "repeated_lines"),
    "v2": tuple(r.name for r in RULES),
}


def _windows_of_three(found: Column) -> Column:
    last = F.size(found) - 3
    return F.when(
        last >= 1,
        F.transform(
            F.sequence(F.lit(0), last),
            lambda i: F.struct(
                F.xxhash64(F.get(found, i), F.get(found, i + 1), F.get(found, i + 2)).alias("h"), i.alias("at")
            ),
        ),
    )


def _repeated_starts(windows: Column) -> Column:
    """Starts, ascending, of the windows whose words occur at least twice.

    ``windows`` is sorted by hash, so equal windows are neighbours.
    """
    same = lambda x, i: (F.get(windows, i)["h"] == x["h"]).eqNullSafe(F.lit(True))
    again = F.filter(windows, lambda x, i: same(x, i - 1) | same(x, i + 1))
    return F.sort_array(F.transform(again, lambda x: x["at"]))


def _covered_words(starts: Column) -> Column:
    """Number of words in the three-word windows at ``starts``, each word once."""
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda seen, at: F.struct((seen["n"] + F.least(F.lit(3), at - seen["last"])).alias("n"), at.alias("last")),
        lambda seen: seen["n"],
    )


def measure(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``keep`` columns and the measurements of each document.

    A null or empty text has zero everywhere.  Lines without a word are not
    counted as lines.  Words, windows and repeats are columns of successive
    selections, so each is computed once and sorted by compiled code.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    long = lambda value, name: F.coalesce(value, F.lit(0)).cast("long").alias(name)
    counted = docs.select(
        *keep,
        words(body).alias("_words"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
        long(F.regexp_count(body, F.lit(r"[#*$%&|<>]")), "n_symbols"),
        long((F.length(body) - F.length(F.replace(body, F.lit("!!"), F.lit("")))) / 2, "n_shouts"),
    ).select(
        *keep,
        long(F.size("_words"), "n_words"),
        long(F.length(F.array_join("_words", "")), "word_chars"),
        "n_symbols",
        "n_shouts",
        long(F.size("_lines"), "n_lines"),
        long(F.size("_lines") - F.size(F.array_distinct("_lines")), "n_dup_lines"),
        F.sort_array(_windows_of_three(F.col("_words"))).alias("_windows"),
    )
    return counted.withColumn(
        "n_repeat_words", long(_covered_words(_repeated_starts(F.col("_windows"))), "n")
    ).drop("_windows")


def ledger(measured: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``failed``: a long whose bit *i* is set when rule *i* fails."""
    bits = [F.when(F.expr(r.fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, r in enumerate(rules)]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measured.withColumn("failed", total)


def policy_mask(names: Sequence[str], rules: Sequence[Rule] = RULES) -> int:
    """The bits of the named rules; an unknown name raises ``KeyError``."""
    bit = {r.name: 1 << i for i, r in enumerate(rules)}
    return sum(bit[n] for n in set(names))


def passes(names: Sequence[str], rules: Sequence[Rule] = RULES) -> Column:
    """True where no rule of the policy failed."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(names, rules)).cast("long")) == 0


def ablations(book: DataFrame, names: Sequence[str], rules: Sequence[Rule] = RULES) -> DataFrame:
    """``rule, kept, kept_without, only_this``: what a policy keeps, what it
    would keep without each of its rules, and how many documents that rule
    alone rejects.

    Documents are first counted per combination of failure bits, so what
    follows has at most one row per combination.
    """
    mask = policy_mask(names, rules)
    combos = book.groupBy("failed").agg(F.count(F.lit(1)).alias("n"))
    each = F.explode(
        F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(mask & ~policy_mask([n], rules)).cast("long").alias("rest")) for n in names])
    ).alias("r")
    whole = F.col("failed").bitwiseAND(F.lit(mask).cast("long")) == 0
    rest = F.col("failed").bitwiseAND(F.col("r.rest")) == 0
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")
    return combos.select("failed", "n", each).groupBy(F.col("r.rule").alias("rule")).agg(
        total(whole).alias("kept"), total(rest).alias("kept_without"), total(rest & ~whole).alias("only_this")
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements, failure bits and the verdict of the latest policy for every document."""
    book = ledger(measure(spark.read.parquet(f"{sf_dir}/documents.parquet")))
    return book.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~passes(POLICIES["base"])).alias("base_failed"),
        passes(POLICIES["v2"]).alias("kept"),
        "failed",
    )
