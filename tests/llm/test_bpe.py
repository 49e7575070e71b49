"""Token ids equal those of the tokenizer library, and decoding gives its text."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from wreckon.llm.bpe import PairEncoder, decode_documents, encode_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Made up for the test: endings, control tokens, rare white space, numbers, marks and scripts.
ODD_TEXTS = [
    "", " \n\t", "don't I'LL we've 's 'sfoo ''s .'s 5's o'clock", "<|endoftext|>a<|startoftext|><|endoftext|>",
    "A<|EndOfText|>'s's're''s", "café café İstanbul Σσς", " a　b ", "x\u0000y\u001cz é\u0000",
    "It's 5. x)). é., 3,4 c. ½. I'll, ΑΣ. İ. '", "a.b.,c!! (x)*** don't!", "<|endoftext|>. A\x1cb",
    "12½²٣ a1b2", "漢字カガ \U0001f600\U0001f600", "a" * 5000, "ab" * 3000,
]


def library_rows(texts: list[str]) -> list[tuple[list[int], str]]:
    library = Tokenizer.from_file(TOKENIZER)
    found = [library.encode(t, add_special_tokens=False).ids for t in texts]
    return [(ids, library.decode(ids, skip_special_tokens=False)) for ids in found]


def test_odd_and_random_texts_match_the_library():
    rng = random.Random(5)
    letters = "aaabbsstrevml'.,!<>|d  　\u0000\u001céȨ́́İßΣ漢゙½٣\U0001f600_-19 \n\t"
    texts = ODD_TEXTS + ["".join(rng.choices(letters, k=rng.randint(0, 80))) for _ in range(3000)]
    codec = PairEncoder(TOKENIZER)
    ids = codec.encode([t.encode() for t in texts])
    for text, got, (want, decoded) in zip(texts, ids, library_rows(texts)):
        assert np.frombuffer(got, "<u4").tolist() == want, text[:100]
        assert codec.decode(got).decode() == decoded, text[:100]


def test_forgetting_words_changes_nothing(monkeypatch):
    from wreckon.llm import bpe

    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 500)
    codec, texts = PairEncoder(TOKENIZER), [f"word{i} common again{i % 3}" for i in range(200)]
    got = [np.frombuffer(codec.encode([t.encode()])[0], "<u4").tolist() for t in texts]
    assert got == [ids for ids, _ in library_rows(texts)]
    assert len(codec.known) < 50


def test_documents(spark):
    texts = [None, *ODD_TEXTS, "same", "same"]
    rows = [(i if i else None, t, "x", b"y") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, `text.b` string, ids binary")
    encoded = encode_documents(docs, TOKENIZER)
    got = {r.doc_id: r for r in decode_documents(encoded, TOKENIZER).collect()}
    for i, (ids, text) in enumerate(library_rows([t or "" for t in texts])):
        row = got[i or None]
        assert (np.frombuffer(row.ids, "<u4").tolist(), row.text) == (ids, text)
    assert decode_documents(encode_documents(docs.limit(0), TOKENIZER), TOKENIZER).count() == 0


def test_other_kinds_of_vocabularies_are_refused():
    with pytest.raises(ValueError):
        PairEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
