"""Packed sequences and token files give back exactly the tokenizer's ids."""

from __future__ import annotations

import os
import random
from functools import lru_cache

import numpy as np
import pytest
from corpus import SCHEMA, frame, with_repeats

from qa_analytics.llm import packing, token_files, tokens
from qa_analytics.llm.tokens import END_ID, PieceEncoder, piece_encoder, tokenizer_path

ODD = {900: None, 901: "", 902: " ", 903: "  a  b \n\n c ", 904: "tab\tand\r\nbreak .", 905: "Ünï 中文 <|endoftext|> a,b. c,",
       906: "it's, .. , x,\ny.\nz ", 907: "9.5, 1,000.00", 908: "a b   c", 909: "\n", 910: "end \n", 911: "</w> x</w>"}


@lru_cache
def plain_tokenizer(name: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def plain_ids(name: str, text: str | None) -> list[int]:
    return plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_pieces_equal_whole_texts(name):
    rng = random.Random(1)
    marks = ["a", "Bc", "dé", "9", ",", ".", " ", "  ", "\n", "'s", "中", "-", "\t", "!", " ", "#"]
    texts = [*ODD.values(), *("".join(rng.choices(marks, k=rng.randrange(30))) for _ in range(3000))]
    coder = PieceEncoder(tokenizer_path(name), most_cached=500)
    got = [np.frombuffer(x, "<u4").tolist() for i in range(0, len(texts), 100) for x in coder.encode(texts[i:i + 100])]
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    assert got == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_common_words_go_straight_to_the_model(name, monkeypatch):
    """The ids are the tokenizer's own for every letter, ending and line end that may take the short way."""
    rng = random.Random(5)
    letters = [chr(c) for c in range(0x21, 0x460) if chr(c).isalpha() and tokens.COMMON.fullmatch(chr(c))]
    assert len(letters) > 300
    marks = ["'s", "'T", "'re", "'LL", "'", "\n", "\n\n", "7", "42", ".", ",", "?!", "_", "-", *letters[:52]]
    texts = [" ".join(f"a{x}b {x}" for x in letters)]
    texts += ["x " + " ".join("w" + "".join(rng.choices(marks, k=rng.randrange(9))) + "." for _ in range(50)) for _ in range(200)]
    coder, others = PieceEncoder(tokenizer_path(name)), []
    monkeypatch.setattr(coder, "_learn_others", others.extend)
    assert [np.frombuffer(x, "<u4").tolist() for x in coder.encode(texts)] == [plain_ids(name, t) for t in texts]
    assert not others


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_known_words_are_not_encoded_again(name, monkeypatch):
    """Words that occur beside other signs than before take their known ids."""
    coder = PieceEncoder(tokenizer_path(name))
    coder.encode(["one two three,\nfour's 中"])
    monkeypatch.setattr(coder, "_learn", lambda words: pytest.fail(f"encoded again: {words}"))
    text = "one three, two,\nfour three's two 中"
    assert np.frombuffer(coder.encode([text])[0], "<u4").tolist() == plain_ids(name, text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_blanks_and_rare_characters_between_common_words(name):
    """The texts are made up: they mix everything at which the split into words may go wrong."""
    rng = random.Random(7)
    marks = ["a", "Bc", "12", ",", " ", " ", "  ", "\n", " \n", "\n ", "'s", "'RE", "'", "\t", "\u3000", "\xa0", "^", "<|endoftext|>",
             "\0", "e\u0301", "İ", "Σ", "😀", "ж", "×", "文"]
    texts = ["".join(rng.choices(marks, k=rng.randrange(25))) for _ in range(3000)]
    got = PieceEncoder(tokenizer_path(name)).encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in got] == [plain_ids(name, t) for t in texts]


def test_a_worker_keeps_its_encoder():
    path = tokenizer_path("byte_bpe_50k.json")
    assert piece_encoder(path) is piece_encoder(path)


@pytest.mark.parametrize("capacity", [16, 2048])
def test_packing_is_a_partition_of_all_ids(spark, capacity):
    texts = {**with_repeats(1), **ODD}
    rows = packing.packed_sequences(frame(spark, texts), tokenizer_path("byte_bpe_50k.json"), capacity, 500).collect()
    pieces, sequences = {}, {}
    for r in rows:
        assert r.length == len(r.ids) // 4 > 0
        pieces.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in texts.items():
        ids = [*plain_ids("byte_bpe_50k.json", text), END_ID]
        assert sum((part for _, part, _ in sorted(pieces[i])), []) == ids
        assert {n for *_, n in pieces[i]} == {len(ids)}
    for own in sequences.values():
        own.sort()
        assert [at for at, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1].tolist()]
        assert sum(n for _, n in own) <= capacity


def test_best_fit_takes_the_tightest_sequence():
    rng = np.random.default_rng(2)
    lengths = rng.integers(1, 33, 500)
    sequence, offset, used = packing.best_fit_decreasing(lengths, 32)
    room: list[int] = []
    for i in np.argsort(-lengths, kind="stable"):
        open_rooms = [r for r in room if r >= lengths[i]]
        if open_rooms:
            assert 32 - offset[i] == min(open_rooms) == room[sequence[i]]
        else:
            assert offset[i] == 0 and sequence[i] == len(room)
            room.append(32)
        room[sequence[i]] -= lengths[i]
    assert used == len(room)


def test_token_files_round_trip(spark, tmp_path):
    texts = {**with_repeats(3), **ODD}
    token_files.write_token_files(frame(spark, texts), str(tmp_path / "t"), tokenizer_path("word_bpe_49k.json"), 700)
    assert spark.read.parquet(str(tmp_path / "t")).agg({"n_tokens": "sum"}).first()[0] > 700
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "t")).collect())
    assert [r.doc_id for r in rows] == sorted(texts)
    at = 0
    for r in rows:
        assert r.start == at
        assert np.frombuffer(r.ids, "<u4").tolist() == [*plain_ids("word_bpe_49k.json", texts[r.doc_id]), END_ID]
        at += len(r.ids) // 4


def test_blocks_are_compressed_and_open_to_random_access():
    rng = np.random.default_rng(4)
    phrases = [rng.integers(0, 1000, rng.integers(2, 12)) for _ in range(40)]
    ids = np.concatenate([phrases[i] for i in rng.integers(0, 40, 3000)] + [np.full(500, 7)]).astype(np.uint32)
    rules, symbols = token_files.compress(ids, 1000)
    assert len(symbols) + 2 * len(rules) < len(ids) / 2
    lengths = token_files.expansion_lengths(rules, 1000)
    block = {"rules": rules.tobytes(), "symbols": symbols.tobytes(), "expansion": lengths.tobytes(), "vocabulary": 1000}
    assert (token_files.expand(symbols, rules, 1000) == ids).all()
    for start, length in [(0, 1), (0, len(ids)), (len(ids) - 1, 1), (1234, 777), (5, 0)]:
        assert token_files.decode_range(block, start, length).tolist() == ids[start:start + length].tolist()


def test_odd_rows(spark, tmp_path):
    docs = frame(spark, [(None, "x y"), (3, "same"), (3, "same")]).selectExpr("*", "1 as start", "2 as ids", "3 as place")
    assert packing.packed_sequences(docs, tokenizer_path("byte_bpe_50k.json")).count() == 3
    token_files.write_token_files(docs, str(tmp_path / "a"), tokenizer_path("word_bpe_49k.json"))
    assert [r.doc_id for r in token_files.read_token_files(spark, str(tmp_path / "a")).orderBy("start").collect()] == [None, 3, 3]
    none = spark.createDataFrame([], SCHEMA)
    assert packing.packed_sequences(none, tokenizer_path("byte_bpe_50k.json")).count() == 0
    token_files.write_token_files(none, str(tmp_path / "b"), tokenizer_path("word_bpe_49k.json"))
    assert token_files.read_token_files(spark, str(tmp_path / "b")).count() == 0
