"""Token files: exact round trips, the code itself, and word-wise encoding against whole texts. All texts are made up."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gigtable.llm import token_files
from gigtable.llm.token_files import LANE, Code, WordIds, code_lengths, encode_words


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


@pytest.fixture(scope="module")
def tokenizer(tokenizer_json):
    return Tokenizer.from_str(tokenizer_json)


def test_words_give_the_ids_of_the_whole_text(tokenizer):
    words = WordIds(tokenizer)

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from(" \t\n\x0b\x0c\r\x1c\x85\xa0 ̈'sΣσéE<|endoftext|>")), max_size=40))
    def check(text):
        for t in (text, text.replace("x", "<|endoftext|>"), f"ΑΣ {text}'S Σ", f"It's a{text}, (Well-known) 1st <|endoftext|>and b.c"):
            assert encode_words(words, t) == words.pack(tokenizer.encode(t, add_special_tokens=False).ids)

    check()


def test_latin_words_go_straight_to_the_model(tokenizer, monkeypatch):
    # The lower case of "İ" is two characters, so words with it need the whole tokenizer; so does punctuation.
    words, latin, other = WordIds(tokenizer), "Élan, ÇA où straße Œuvre ŁÓDŹ ſo! Ŋŉ", "İİ aİb , !"
    want = [tokenizer.encode(t, add_special_tokens=False).ids for t in (latin, other)]
    assert encode_words(words, other) == words.pack(want[1])
    monkeypatch.setattr(words, "normalize", None)
    assert encode_words(words, latin) == words.pack(want[0])


@pytest.mark.parametrize("n, limit", [(1, 16), (2, 16), (5, 3), (300, 9), (5000, 16)])
def test_code_is_complete_limited_and_read_back(n, limit):
    rng = np.random.default_rng(n)
    counts = (1e9 / np.arange(1, n + 1) ** 3).astype(np.int64) + 1
    lengths = code_lengths(counts, limit)
    assert lengths.max() <= limit and (n == 1 or np.sum(0.5 ** lengths) == 1)
    assert (np.diff(lengths) >= 0).all()
    used = rng.choice(10 * n, n, replace=False)
    code = Code(used, lengths)
    for size in (1, LANE - 1, LANE, 10_001):
        ids = rng.choice(used, size)
        assert (code.read(size, *code.write(ids)) == ids).all()


def test_unlimited_code_is_a_shortest_one():
    # The textbook example: lengths 1, 3, 3, 3, 4, 4 cost 224 bits.
    counts = np.array([45, 13, 12, 16, 9, 5])
    assert (code_lengths(counts, 16) * counts).sum() == 224


def test_documents_are_read_back_in_order(spark, tmp_path, tokenizer, tokenizer_json, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 500)
    texts = ["the cat", None, "", "same row", "same row", "long " * 5000, "ÄÖ 123 '' <|endoftext|>"] * 30
    rows = [(None if i == 3 else (i * 7919) % 1000 - 500, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)
    token_files.write_token_files(docs, str(tmp_path / "files"), tokenizer_json)
    got = sorted(token_files.read_token_files(spark, str(tmp_path / "files")).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == sorted((r[0] for r in rows), key=lambda d: (d is not None, d))
    by_id, at = {r[0]: r[1] for r in rows}, 0
    for r in got:
        ids = np.frombuffer(r["ids"], dtype="<u4").tolist()
        assert r["start"] == at and ids == tokenizer.encode(by_id[r["doc_id"]] or "", add_special_tokens=False).ids + [1]
        at += len(ids)


def test_empty_table(spark, tmp_path, tokenizer_json):
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"), tokenizer_json)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).collect() == []
