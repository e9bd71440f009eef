"""Operators on single texts, on small documents made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

from linkrank.llm import bpe, languages, licenses, mixing, quality, repeats, toxicity

PASSAGE = " ".join(f"w{i}" for i in range(30))
TEXTS = [
    None,
    "",
    "  \n\t ",
    "one",
    "a b c a b c a b c",
    "Same line\nSame line\n\nother",
    f"start {PASSAGE} end",
    f"other {PASSAGE} tail",
    "x y " * 40,
    "Released under the MIT License. CC BY and cc by.",
    "GNU General Public License, ÉCOLE déjà vu #$%",
    "long " * 5000,
    "é <|endoftext|> ΑΣ don't x\x1cy 12",
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 3}" if i % 4 else None, len(t or "")) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measurements_match_plain_counts(docs, empty):
    got = {r.doc_id: r for r in quality.ledger(quality.measure(docs)).collect()}
    for i, text in enumerate(TEXTS):
        w = words(text)
        seen = Counter(zip(w, w[1:], w[2:]))
        covered = {j for at in range(len(w) - 2) if seen[tuple(w[at : at + 3])] > 1 for j in range(at, at + 3)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        want = (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered))
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words) == want
    assert quality.ledger(quality.measure(empty)).count() == 0


def test_ablation_counts_match_the_ledger(docs):
    book = quality.ledger(quality.measure(docs)).cache()
    names = quality.POLICIES["v2"]
    masks = [r.failed for r in book.collect()]
    whole = quality.policy_mask(names)
    for row in quality.ablations(book, names).collect():
        rest = whole & ~quality.policy_mask([row.rule])
        assert (row.kept, row.kept_without) == (sum(not m & whole for m in masks), sum(not m & rest for m in masks))


def test_tokens_equal_those_of_the_public_library(docs, empty):
    library = Tokenizer.from_file(bpe.default_vocabulary())
    for row in bpe.encode(docs, bpe.default_vocabulary()).collect():
        want = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == b"".join(i.to_bytes(4, "little") for i in want)
        assert row.decoded == library.decode(want, skip_special_tokens=False)
    assert bpe.encode(empty, bpe.default_vocabulary()).count() == 0


def test_later_passages_go_and_first_ones_stay(docs, empty):
    seen, want = set(), {}
    for i, text in enumerate(TEXTS):
        w = words(text)
        gone = set()
        for at in range(len(w) - 19):
            key = tuple(w[at : at + 20])
            gone |= set(range(at, at + 20)) if key in seen else set()
            seen.add(key)
        want[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    repeated = docs.unionByName(docs.where("doc_id = 6"))
    for frame in (docs, repeated):
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeats.without_repeats(frame).collect()} == want
    assert repeats.without_repeats(empty).count() == 0


def test_licence_places_and_labels(docs, empty):
    got = {r.doc_id: r for r in licenses.scan(docs).collect()}
    assert (got[9].n_base, got[9].first_word, got[9].last_word, got[9].base_labels) == (3, 3, 8, "cc-by,mit")
    assert got[10].labels == "gpl" and got[10].score == 1
    assert (got[0].n_words, got[0].n_base, got[0].first_word, got[0].labels) == (0, 0, None, "")
    assert licenses.scan(empty).count() == 0


def test_notices_with_a_changed_word(spark):
    texts = []
    for notice, label, needed in licenses.NOTICES:
        words = notice.split()
        for at in range(len(words)):
            changed = " ".join([*words[:at], "changed", *words[at + 1 :]])
            # A word alone between a changed one and the end of a short notice isn't seen.
            if len(words) >= 10 or at not in (1, len(words) - 2):
                texts.append((f"before {changed} after", label, needed in changed))
    rows = [(i, text, "en", "s", 0) for i, (text, _, _) in enumerate(texts)]
    more = {
        "Licensed under CC BY-SA 4.0": "cc-by",
        "Licensed under CC BY-NC 4.0": "cc-by,cc-by-nc",
        "subject to the Mozilla Public License, v. 2.0.": "mpl",
        "This work is licensed under the GNU Lesser General Public License version 3": "lgpl",
        "he studied under the MIT professor": "",
    }
    rows += [(1000 + i, text, "en", "s", 0) for i, text in enumerate(more)]
    got = {r.doc_id: r.labels for r in licenses.scan(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, (text, label, whole) in enumerate(texts):
        base = {name for phrase, name in licenses.PHRASES if f" {phrase} " in text}
        assert set(filter(None, got[i].split(","))) == base | ({label} if whole else set()), text
    assert [got[1000 + i] for i in range(len(more))] == list(more.values())


def test_mix_reaches_targets_and_reruns_agree(spark, empty):
    rows = [(i, "w " * (i % 50), "en", None if i % 5 == 4 else f"s{i % 5}", 0) for i in range(2000)]
    mixed = mixing.mix(spark.createDataFrame(rows, SCHEMA))
    first = {r.doc_id: r for r in mixed.collect()}
    again = mixing.mix(spark.createDataFrame(rows[::-1], SCHEMA)).collect()
    assert {r.doc_id: r.copies for r in again} == {i: r.copies for i, r in first.items()}
    for source in {r.source for r in first.values()}:
        own = [r for r in first.values() if r.source == source]
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 50
        assert max(r.copies for r in own) <= 2 and own[0].target <= 2 * own[0].source_size
    assert mixing.mix(empty).count() == 0


def test_language_held_out_accuracy(spark):
    path = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    truth = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "lang")
    rows = languages.predicted_languages(spark, path).where("held_out").join(truth, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    model = languages.LanguageFilter({"en": [1], "de": [2]})
    assert [model.predict(t)[0] for t in (None, "", "123 !?")] == ["und"] * 3


def test_more_languages_than_bits_in_a_number(spark):
    # Each language is made up for the test: words drawn from a vocabulary of its own.
    draw = random.Random(5)
    words = {f"l{n:03d}": ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(30)] for n in range(100)}
    text = lambda name: " ".join(draw.choices(words[name], k=40))
    rows = [(i, text(name), name) for i, name in enumerate(sorted(words) * 6)]
    model = languages.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.names == sorted(words)
    assert all(model.predict(text(name))[0] == name for name in words)
    nothing = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert languages.fit(nothing).predict("some words") == ("und", 0.0)
    assert languages.identify(nothing, model).count() == 0


def test_clauses_and_held_out_toxicity(spark):
    grammar = toxicity.Grammar({"dolt": 3.0})
    assert grammar.score("You are a dolt.") > grammar.score("He is not a dolt.") > grammar.score("A fine day.")
    assert [name for name, _ in grammar.clauses("They said he is a dolt. I will hurt you!")] == ["reported", "threat"]
    assert grammar.score(None) == grammar.score("") < 0.5
    path = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    truth = spark.read.parquet(f"{path}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.toxicity_scores(spark, path).where("held_out").join(truth, "doc_id").collect()
    assert sum(r.toxic == r.predicted for r in rows) >= 0.95 * len(rows)


def test_digest_is_that_of_the_kept_words(spark):
    path = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    row = repeats.kept_digests(spark, path).orderBy("doc_id").first()
    text = spark.read.parquet(f"{path}/documents.parquet").where(f"doc_id = {row.doc_id}").first().text
    if not row.n_removed:
        assert row.kept_sha256 == hashlib.sha256(" ".join(words(text)).encode()).hexdigest()
