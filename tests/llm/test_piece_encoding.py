"""Piece encoding against the library whose models it reads."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from linkcomp.llm.piece_encoding import PieceEncoder, encoded_texts, load_codec
from tests.llm.conftest import table


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_random_texts_are_encoded_as_by_the_library(path):
    encode, decode = load_codec(path)
    whole = SentencePieceProcessor(model_file=path)
    draw = random.Random(1)
    marks = " \n\tabcdethinoé ▁ß中国日本語ñ1234=-.,!()\U0001f600\x00́한국aaaa  "
    texts = ["".join(draw.choices(marks, k=draw.randrange(40))) for _ in range(3000)]
    texts += ["", " ", "<s> </s> <0x0A>", "a" * 30_000, "ab" * 20_000, "中" * 10_000, " " * 5000, "=" * 999]
    for text in texts:
        want = whole.encode(text, add_eos=True)
        ids = encode(text)
        assert ids.tolist() == want
        assert decode(ids) == whole.decode(want)


def test_backtracking_finds_what_merging_gives():
    """Small vocabularies, with pieces that merging can't reach and equal scores."""
    draw = random.Random(7)
    for _ in range(300):
        pieces = {"".join(draw.choices("abc", k=draw.randrange(1, 6))) for _ in range(draw.randrange(12))}
        encoder = PieceEncoder({p: float(draw.randrange(6)) for p in sorted(pieces)})
        for _ in range(20):
            text = "".join(draw.choices("abcd", k=draw.randrange(16)))
            assert encoder.encode(text) == encoder.merged(text)


def test_every_row_is_encoded(odd_docs, odd_texts, no_docs, path):
    whole = SentencePieceProcessor(model_file=path)
    got = encoded_texts(odd_docs, path).collect()
    want = [(i, whole.encode(t or "", add_eos=True)) for i, t in odd_texts]
    assert sorted(((r.doc_id, r.ids, r.decoded) for r in got), key=repr) == sorted(((i, x, whole.decode(x)) for i, x in want), key=repr)
    assert encoded_texts(no_docs, path, decoded=False).columns == ["doc_id", "ids"]
    assert encoded_texts(no_docs, path).count() == 0
