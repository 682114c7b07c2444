"""Encoding in chunks against the library's encoding of whole texts, and the way back."""

import random

import numpy as np
import pytest
import sentencepiece

from invoicelens.llm.piece_encoding import Pieces, best_states, decode_tokens, encode_texts, read_model


@pytest.fixture(scope="module")
def model():
    return read_model()


def made_up_texts():
    rng = random.Random(9)
    syllables = ["th", "ing", "an", "er", "é", "ü", "st", "aa", "a", "b", "日本", "!!", "0", "12", "\n", "\t", "  ", " ", " ", " "]
    texts = ["".join(rng.choice(syllables) for _ in range(rng.randint(30, 400))) for _ in range(60)]
    texts += ["".join(rng.choice(syllables[:14]) for _ in range(500)) for _ in range(12)]  # no white space
    return texts + ["a" * 300, "ab" * 200, " " * 200, "the" * 90, "\x00\n" * 70, "==" * 150, "1234567890" * 30]


def test_chunks_give_the_whole_encoding(model):
    pieces, library = Pieces(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in made_up_texts():
        own = "▁" + text.replace(" ", "▁")
        for size in (7, 40, 101):
            cuts = [*range(0, len(own), size), len(own)]
            states = best_states([pieces.transfer(own, a, b) for a, b in zip(cuts, cuts[1:])])
            tokens = [t for a, b, i, o in zip(cuts, cuts[1:], states, states[1:]) for t in pieces.trace(own, a, b, i, o)]
            assert tokens == library.encode(text), (text, size)


def test_table(spark, model):
    texts = made_up_texts() + [None, "", " "]
    docs = spark.createDataFrame([(i % 70, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, tokens string")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = decode_tokens(encode_texts(docs, model, giant_bytes=300, chunk=64), model).collect()
    expected = [(i % 70, library.encode(t or ""), t or "") for i, t in enumerate(texts)]
    assert sorted(map(tuple, got)) == sorted(expected)
    assert encode_texts(docs.limit(0), model).count() == 0


def test_best_states_equal_one_long_walk():
    rng = np.random.default_rng(2)
    sizes = [1, 3, 2, 4, 3, 2, 5]
    matrices = [rng.standard_normal((a, b)) for a, b in zip(sizes, sizes[1:])]
    states = best_states(matrices)
    value = matrices[0]
    for m in matrices[1:]:
        value = (value[:, :, None] + m[None]).max(axis=1)
    assert abs(sum(m[i, o] for m, i, o in zip(matrices, states, states[1:])) - value.max()) < 1e-9
