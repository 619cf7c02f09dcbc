"""SentencePiece encoding against the sentencepiece library, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest

from eddyflow.llm import piece_encoding


@pytest.fixture(scope="module")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return piece_encoding.default_model()


@pytest.fixture(scope="module")
def library(model):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=model)


@pytest.fixture(scope="module")
def coder(model):
    with open(model, "rb") as f:
        return piece_encoding.PieceCoder(f.read())


@pytest.mark.parametrize("letters", ["ab the ing on\n\t  =-_éü日本👩1234ABCth", "the an in o r e s", "thanigores", "ab ", " ▁x"])
def test_ids_equal_those_of_the_library(coder, library, letters):
    rng = random.Random(letters)
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 300))) for _ in range(500)]
    for text, ids in zip(texts, coder.encode(texts)):
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True)
        assert coder.decode(ids) == library.decode(ids.tolist())


def test_long_runs_and_words(coder, library):
    rng = random.Random(2)
    texts = [" " * n + "x" for n in (14, 15, 16, 17, 31, 32, 33, 1000)] + ["=" * 777, "aaaa" * 5000, "漢字" * 3000]
    texts.append("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=50_000)))
    for text, ids in zip(texts, coder.encode(texts)):
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True)
    assert len(coder.encode([" " * 2_000_000])[0]) == 2 + 2_000_000 // 16 + 1


def test_decoding_odd_ids(coder, library):
    rng = random.Random(3)
    for _ in range(300):
        ids = [rng.randrange(300) if rng.random() < 0.7 else rng.randrange(32000) for _ in range(rng.randint(0, 12))]
        assert coder.decode(np.array(ids, np.int32)) == library.decode(ids)


def test_tables(spark, model, library):
    rows = [(1, "one two", 5), (1, "one two", 5), (2, None, 5), (3, "", None), (None, "é <s> \U0001f469", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids int")
    encoded = piece_encoding.encode_texts(docs, model)
    expected = sorted((str(i), library.encode(t or "", add_bos=True, add_eos=True)) for i, t, _ in rows)
    assert sorted((str(r.doc_id), r.ids) for r in encoded.collect()) == expected
    assert sorted(r.text for r in piece_encoding.decode_ids(encoded, model).collect()) == sorted(t or "" for _, t, _ in rows)
    one = piece_encoding.encoding_digests(encoded.where("doc_id = 3"), model).first()
    assert one.n_tokens == 2 and one.decoded_sha256 == hashlib.sha256(b"").hexdigest()
    assert one.ids_sha256 == hashlib.sha256(bytes([1, 0, 0, 0, 2, 0, 0, 0])).hexdigest()
    assert piece_encoding.decode_ids(encoded.limit(0), model).count() == 0
    assert piece_encoding.encode_texts(docs.limit(0), model).count() == 0
