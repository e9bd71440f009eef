"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from linkrank.llm import spelling
from linkrank.session import stored


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain(counts, letters, times, ratio=2):
    words = {w: n for w, n in counts.items() if w and len(w) >= letters and n >= times}
    out = {}
    for w, n in words.items():
        others = [v for v in words if near(v, w)]
        best = min(others, key=lambda v: (-words[v], v), default=None)
        out[w] = (best if best and words[best] >= ratio * n else None, n, len(others))
    return out


def check(got, want):
    def root(w):
        return root(want[w][0]) if want[w][0] else w

    assert len(got) == len(want)
    for r in got:
        form, n, n_near = want[r.word]
        assert (r.form, r.n, r.n_near, r.root, r.form_n) == (form, n, n_near, root(r.word), want[form][1] if form else None), r


def test_variants_match_all_pairs(spark):
    draw = random.Random(8)
    words = Counter()
    for size in (1, 2, 3, 4, 5, 6, 9):
        for _ in range(60):
            words["".join(draw.choice("aabé") for _ in range(size))] = draw.choice((1, 2, 3, 3, 6, 12, 24, 50))
    words["long" * 30], words["long" * 30 + "g"] = 9, 3
    frame = spark.createDataFrame([*words.items(), (None, 5), ("", 7)], "word string, n long")
    check(spelling.spelling_variants(frame, 1, 1).collect(), plain(words, 1, 1))
    check(spelling.spelling_variants(frame).collect(), plain(words, 5, 3))
    assert spelling.spelling_variants(frame.limit(0)).count() == 0


def test_words_of_documents(spark):
    texts = ["Color colour COLOUR", "straße, École élan × ÷ don't", None, "", "x" * 5000 + " ĀB \n tab\tEND", "Color colour COLOUR"]
    want = Counter()
    for text in texts:
        want.update(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    assert {r.word: r.n for r in spelling.word_counts(docs).collect()} == want


def test_vocabulary_is_not_sent_to_every_task(spark, capsys):
    # Small files, which Spark would otherwise send whole.
    counts = stored(spark.createDataFrame([("colour", 9), ("color", 3), ("colours", 4)], "word string, n long"), "counts")
    words = stored(spark.createDataFrame([(0, "colour"), (1, "color")], "id long, word string"), "words")
    for result in (spelling.trie_pairs(words), spelling.near_words(words), spelling.spelling_variants(counts)):
        capsys.readouterr()
        result.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
