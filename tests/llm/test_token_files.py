"""Stored token ids against the tokenizers library, and exact round trips of the grammars."""

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from linkrank.llm import token_files


def test_grammars_expand_to_what_was_stored(monkeypatch):
    make = np.random.default_rng(3)
    phrase = make.integers(0, 50_000, 90)
    inputs = [[], [5], [7] * 1000, [1, 2] * 500, make.integers(0, 9, 5000), make.integers(0, 50_000, 500), np.tile(phrase, 40)]
    for size in (1 << 20, 700):
        monkeypatch.setattr(token_files, "BLOCK", size)
        for ids in inputs:
            ids = np.array(ids, np.uint32)
            symbols, rules, spans = token_files.compress(ids)
            assert (token_files.expand(symbols, rules) == ids).all() and len(symbols) <= len(ids)
            for _ in range(20):
                a, b = sorted(make.integers(0, len(ids) + 1, 2).tolist())
                assert token_files.ids_between(symbols, rules, spans, a, b).tolist() == ids[a:b].tolist()
    assert len(symbols) < 300


def test_pieces_encode_like_whole_texts():
    path = token_files.default_vocabulary()
    plain, draw = Tokenizer.from_file(path), random.Random(6)
    parts = [" ", "  ", "\n", "\t", "\r", "a", "Don't", "we'll", "12", "…", "é", "日本", " ", "\x1c", "\x00", " ", "<|endoftext|>", "<|", "😀", "'s", "."]
    texts = ["".join(draw.choice(parts[: draw.choice((2, 10, 21))] + ["word", " "] * 4) for _ in range(draw.randrange(12))) for _ in range(6000)]
    found = token_files.PieceEncoder(path).encode(texts)
    for text, ids in zip(texts, found):
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_documents_read_back_in_order(spark, tmp_out, monkeypatch):
    plain = Tokenizer.from_file(token_files.default_vocabulary())
    texts = [None, "", "one two three", "one two three", "many words " * 4000, "<|endoftext|> x"] + [f"text {i} " * i for i in range(60)]
    rows = [(97 * i % 1009, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    token_files.write_tokens(docs, tmp_out, token_files.default_vocabulary(), 2)
    got = {r.doc_id: r for r in token_files.read_tokens(spark, tmp_out).collect()}
    every = []
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        row = got[doc_id]
        assert (row.start, row.n_tokens, zlib.crc32(row.ids)) == (len(every), len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        every += ids
    assert len(got) == len(rows)
    for start, stop in ((0, 1), (3, 9000), (len(every) - 5, len(every)), (7, 7)):
        assert token_files.tokens_between(spark, tmp_out, start, stop) == every[start:stop]


def test_empty_tables_and_repeated_rows(spark, tmp_path):
    docs = spark.createDataFrame([(5, "a b"), (5, "a b"), (None, "c")], "doc_id long, text string")
    for name, rows in (("none", docs.limit(0)), ("all", docs)):
        path = str(tmp_path / name)
        token_files.write_tokens(rows, path, token_files.default_vocabulary(), 2)
        assert sorted(r.start for r in token_files.read_tokens(spark, path).collect()) == ([] if name == "none" else [0, 2, 5])
