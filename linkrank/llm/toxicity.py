"""Toxicity by a weighted grammar over the clauses of a text.

Every word becomes one symbol: insult, threat, person, negation, reported
speech, plain, or the end of a clause.  Small patterns over these symbols,
the transducers, recognise an insult that is negated, a threat against a
person, and so on, and their composition scores each clause.  Single words
score only as parts of a matched clause.  Which words insult is learned;
the grammar is fixed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.samples import bounded_sample, document_counts, held_out

TOKENS = re.compile(r"[^\W\d_]+|[.!?;:]")
KNOWN_WORDS = 500_000

INSULT, THREAT, PERSON, NOT, SAID, PLAIN, END = "ITPNS.|"
# Function words of each class, in the languages of the corpus.
SYMBOLS = {
    THREAT: "kill hurt destroy burn shoot stab töten verletzen tuer frapper matar herir",
    PERSON: "you your he she they them du dich ihr sie tu vous il elle ils tú usted ustedes él ella",
    NOT: "not never no nicht kein keine nie ne pas jamais nunca",
    SAID: "said says wrote called claims sagte schrieb nannte dit écrit dijo escribió llamó",
}
SYMBOLS = {symbol: frozenset(listed.split()) for symbol, listed in SYMBOLS.items()}

# (name, pattern over the symbols of one clause, factor for its words)
TRANSDUCERS = tuple(
    (name, re.compile(pattern), factor)
    for name, pattern, factor in (
        ("reported", r"S.{0,6}[IT]", 0.5),
        ("negated", r"N.?[IT]", 0.6),
        ("threat", r"T.{0,3}P|P.{0,3}T", 1.0),
        ("directed", r"P.{0,5}I|I.{0,5}P", 1.25),
        ("insult", r"I", 1.0),
    )
)
THREAT_WEIGHT = 2.5
# Evidence at which a text is as likely toxic as not.
EVEN = 1.5


class Grammar(dict):
    """Symbols by word, looked up once per distinct word.

    ``insults`` holds the learned weights by word or, with a final ``*``, by
    word stem.  Words are runs without white space, so one word may give
    several symbols, such as an insult and the end of its clause.
    """

    def __init__(self, insults: Mapping[str, float]):
        super().__init__()
        self.insults = insults

    def __reduce__(self):
        return Grammar, (self.insults,)

    def _entry(self, word: str) -> str | None:
        return next((e for e in (word, *(word[:n] + "*" for n in STEMS if len(word) > n)) if e in self.insults), None)

    def _symbol(self, word: str) -> str:
        if not word[0].isalpha():
            return END
        return INSULT if self._entry(word) else next((s for s, listed in SYMBOLS.items() if word in listed), PLAIN)

    def __missing__(self, word: str) -> str:
        if len(self) > KNOWN_WORDS:
            self.clear()
        found = self[word] = "".join(map(self._symbol, TOKENS.findall(word)))
        return found

    def clauses(self, text: str) -> Iterator[tuple[str, float]]:
        """``(transducer, score)`` of each clause that matches one."""
        words = text.lower().replace("\n", " ; ").split()
        line = "".join(map(self.__getitem__, words))
        if INSULT not in line and THREAT not in line:
            return
        tokens, at = TOKENS.findall(" ".join(words)), 0
        for clause in line.split(END):
            if INSULT in clause or THREAT in clause:
                for name, pattern, factor in TRANSDUCERS:
                    if pattern.search(clause):
                        yield name, factor * sum(map(self._weight, clause, tokens[at : at + len(clause)]))
                        break
            at += len(clause) + 1

    def _weight(self, symbol: str, word: str) -> float:
        return self.insults[self._entry(word)] if symbol == INSULT else THREAT_WEIGHT * (symbol == THREAT)

    def score(self, text: str | None) -> float:
        """0 to 1; a text without a matched clause, empty or null gets the lowest score."""
        evidence = sum(score for _, score in self.clauses(text or ""))
        return 1 / (1 + math.exp(min(2 * (EVEN - evidence), 50)))


STEMS = (4, 5, 6)


def entries(text: str) -> Iterator[str]:
    """``entry context`` for every word of a text and its stems; the context is the word before."""
    before = ""
    for word in TOKENS.findall(text.lower()):
        if word[0].isalpha():
            for entry in (word, *(word[:n] + "*" for n in STEMS if len(word) > n)):
                yield f"{entry} {before}"
        before = word


def fit(labelled: DataFrame, docs_per_fit: int = 4000, least_share: float = 0.015, least_weight: float = 3.0) -> Grammar:
    """Learn insults from ``text`` and ``toxic`` of about ``docs_per_fit`` rows.

    An entry counts once per distinct word before it, so that copies of one
    text don't make its rare words look typical.  It needs as many contexts
    in toxic texts as ``least_share`` of their number, and log odds of
    ``least_weight``; entries with few contexts weigh less.
    """
    rows = bounded_sample(labelled.where("text IS NOT NULL AND toxic IS NOT NULL"), docs_per_fit)
    rows = rows.select("text", F.col("toxic").alias("label"))
    sizes = {r.label: r.n for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    contexts = document_counts(rows, entries).select(F.substring_index("feature", " ", 1).alias("entry"), "label")
    seen = lambda label: F.count(F.when(F.col("label") == label, 1))
    counts = contexts.groupBy("entry").agg(seen("1").alias("toxic"), seen("0").alias("clean"))
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    found = counts.where(F.col("toxic") >= max(3, least_share * toxic)).select("entry", "toxic", odds.alias("weight"))
    # The threshold on contexts bounds the number of rows by the size of the sample.
    return Grammar({r.entry: min(r.weight, 6.0) / 2 * r.toxic / (r.toxic + 4) for r in found.where(F.col("weight") >= least_weight).collect()})


def score(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``; whole texts are read."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [grammar.score(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A score for every document, learned from four of five folds of the labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(5, 0) & F.col("toxic").isNotNull())
    chosen = bounded_sample(labels.select("doc_id", "toxic"), 4000)
    grammar = fit(docs.join(chosen, "doc_id"))
    return score(docs, grammar).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
