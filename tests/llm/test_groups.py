"""Operators that compare documents, lines or vectors, against brute force."""

import random

import numpy as np

from linkrank.llm import lines, linking, similar, vectors

SCHEMA = "doc_id long, text string, id string, keys string"


def components(ids, linked):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def grams(text, width=5):
    w = (text or "").lower().split()
    return {tuple(w[i : i + width]) for i in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} if w else set()


def test_similar_documents_match_brute_force(spark):
    pick = random.Random(5)
    texts = [None, "", " ", "one two", "One two"]
    for _ in range(12):
        base = [f"w{pick.randrange(900)}" for _ in range(pick.choice((8, 40, 200, 700)))]
        for edits in (0, 0, 1, 2, 5, 12):
            copy = list(base)
            for _ in range(edits):
                copy[pick.randrange(len(copy))] = f"new{pick.randrange(9999)}"
            texts.append(" ".join(copy))
    sets = [grams(t) for t in texts]
    linked = [
        (i, j) for j in range(len(sets)) for i in range(j)
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])
    ]
    # The extra columns have names that the operator uses itself.
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_documents(docs).collect()}
    root = components(range(len(texts)), linked)
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert similar.similar_documents(docs.limit(0)).count() == 0


def test_one_of_similar_lines_stays(spark):
    pick = random.Random(3)
    long = [f"w{pick.randrange(500)}" for _ in range(60)]
    edited = long[:30] + ["changed"] + long[31:]
    texts = [" ".join(long) + "\nown line", "new\n\n" + " ".join(long).upper().replace("W", "w"), " ".join(edited), None, ""]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in lines.without_repeated_lines(docs).collect()}
    assert [got[i].text for i in (0, 1, 3, 4)] == [texts[0], "new\n", None, ""]
    assert got[2].text in ("", texts[2]) and got[0].n_lines_removed == 0 and got[1].id == "x"
    assert lines.without_repeated_lines(docs.limit(0)).count() == 0


def test_edited_lines_match_brute_force(spark):
    pick = random.Random(11)
    texts = []
    for size in (5, 8, 12, 21, 40, 61) * 6:
        base = [f"w{pick.randrange(3000)}" if pick.random() < 0.7 else f"c{pick.randrange(5)}" for _ in range(size)]
        texts.append(base)
        for part in (0.05, 0.1, 0.15, 0.2):
            copy = list(base)
            for at in pick.sample(range(size), int(part * size + 1e-9)):
                copy[at] = pick.choice([f"n{pick.randrange(9000)}", f"{copy[at]} n{pick.randrange(9000)}", ""])
            texts.append(" ".join(copy).split())
    pick.shuffle(texts)
    alike = [(i, j) for i, x in enumerate(texts) for j, y in enumerate(texts[:i]) if lines.edit_similar(x, y, 0.8)]
    root = components(range(len(texts)), alike)
    docs = spark.createDataFrame([(i, " ".join(t), "x", "y") for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id for r in lines.repeated_lines(docs).collect()} == {i for i in root if root[i] != i}


def test_word_edit_similarity():
    x = np.arange(20)
    assert lines.edit_similar(x, np.delete(x, [3, 9]), 0.8) and not lines.edit_similar(x, x[::-1], 0.8)
    assert lines.edit_similar(x, x, 0.8) and not lines.edit_similar(x, x[:10], 0.8)


def test_word_edit_distance_matches_the_plain_table(monkeypatch):
    def plain(x, y):
        row = list(range(len(y) + 1))
        for i, a in enumerate(x, 1):
            left = [i]
            for j, b in enumerate(y, 1):
                left.append(min(row[j] + 1, left[-1] + 1, row[j - 1] + (a != b)))
            row = left
        return row[-1]

    draw = random.Random(3)
    for rows in (3, 8, 4096):
        monkeypatch.setattr(lines, "ROWS", rows)
        for _ in range(400):
            x, y = ([draw.randrange(6) for _ in range(draw.randrange(14))] for _ in "xy")
            assert lines.edit_distance(x, y) == plain(x, y)


def test_common_phrases_bring_no_large_texts_together():
    draw = np.random.default_rng(7)
    fresh = lambda n: draw.integers(0, 2**63, n).astype(np.uint64)
    phrases = fresh(60)
    for size in (400, 900, 2000, 4000):
        texts = [similar.segment_keys(similar.distinct(np.append(phrases, fresh(size))), 80) for _ in range(60)]
        met = sum(bool(len(np.intersect1d(x, y))) for i, x in enumerate(texts) for y in texts[:i])
        assert met < 177, (size, met)  # a tenth of all pairs


def test_sets_at_the_limit_share_a_key():
    draw = np.random.default_rng(8)
    for share in (80, 90):
        for size in [*range(1, 80), 120, 200, 330, 500, 900, 2500]:
            grams = draw.integers(0, 2**63, size).astype(np.uint64)
            fewer = grams[size - -(-size * share // 100) :]
            assert len(np.intersect1d(similar.segment_keys(grams, share), similar.segment_keys(fewer, share))), (share, size)


def test_vector_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD", 150)
    make = np.random.default_rng(1)
    base = make.normal(size=(60, 16))
    data = np.concatenate([base, base[:40] + make.normal(size=(40, 16)) * 0.05, np.repeat(base[:1], 30, 0), make.normal(size=(200, 16))])
    rows = [(i, [float(v) for v in x], i % 2) for i, x in enumerate(data.astype(np.float32))]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 1), (903, rows[0][1], None), (904, [], 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    unit = vectors.unit(np.array([r[1] for r in rows]))
    close = (unit @ unit.T >= 0.98) & (np.arange(len(rows))[:, None] % 2 == np.arange(len(rows)) % 2)
    np.fill_diagonal(close, False)
    root = components(range(len(rows)), [(int(a), int(b)) for a, b in zip(*np.nonzero(close))])
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_duplicates(frame).collect()}
    want = {i: (int(close[i].sum()), root[i], root[i] == i) for i in root} | {i: (0, i, True) for i, _, _ in odd}
    assert got == want
    assert vectors.near_duplicates(frame.limit(0)).count() == 0


def test_rare_vector_links_are_all_found(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD", 2000)
    make = np.random.default_rng(4)
    data = make.normal(size=(6000, 128))
    data[3000:3300] = data[:300] + make.normal(size=(300, 128)) * 0.02
    frame = spark.createDataFrame([(i, x.tolist(), 0) for i, x in enumerate(data)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.component_id for r in vectors.near_duplicates(frame).where("n_links > 0").collect()}
    assert got == {i + far: i for i in range(300) for far in (0, 3000)}


def test_short_lines_meet_longer_ones(spark):
    docs = spark.createDataFrame([(0, "one two three four", "x", "y"), (1, "one two three four five", "x", "y")], SCHEMA)
    assert [(r.doc_id, r.lines) for r in lines.repeated_lines(docs).collect()] == [(1, [0])]


def test_shared_keys_are_found_across_partitions(spark):
    draw = random.Random(2)
    # Key 5 is in a third of all items.
    items = [(i, [draw.randrange(400) for _ in range(3)] + [5] * (i % 3 == 0) + [1000 + i]) for i in range(900)]
    frame = spark.createDataFrame([(i, sorted(set(k))) for i, k in items], "id long, keys array<long>")
    members = {}
    for i, keys in items:
        for k in set(keys):
            members.setdefault(k, set()).add(i)
    want = sorted((k, i, min(m)) for k, m in members.items() if len(m) > 1 for i in m)
    before = {n: spark.conf.get(n) for n in ("spark.sql.shuffle.partitions", "spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        for partitions, rows in ((40, 7), (3, 1), (1, 10000), (200, 50)):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
            assert sorted(tuple(r) for r in linking.shared_keys(frame).collect()) == want
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert linking.shared_keys(frame.limit(0)).count() == 0
