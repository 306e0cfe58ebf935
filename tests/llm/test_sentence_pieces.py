"""SentencePiece ids, word by word, against the library's own."""

from __future__ import annotations

import os
import random

import pytest

from staylens.llm import sentence_pieces

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="no model file")


def test_texts_encode_and_decode_as_by_the_library(spark):
    rng, characters = random.Random(4), "ab e\n\t ▁  é日\x00<s>0x'12._🙂⁇�"
    texts = ["".join(rng.choices(characters, k=rng.randrange(14))) for _ in range(3000)]
    texts += [None, "", " ", "a ", "the river " * 60_000, "x" * 100_000, " " * 5000]
    frame = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = sentence_pieces.encode_texts(frame, MODEL, ["doc_id"])
    model = sentence_pieces.load_model(MODEL)
    rows = sentence_pieces.decode_ids(encoded, MODEL).collect()
    assert len(rows) == len(texts)
    for row in rows:
        wanted = model.encode(texts[row.doc_id] or "")
        assert row.ids == wanted and row.decoded == model.decode(wanted)
    assert sentence_pieces.encode_texts(frame.limit(0), MODEL, ["text"]).count() == 0


def test_a_full_word_table_starts_again(monkeypatch):
    monkeypatch.setattr(sentence_pieces, "KNOWN", 3)
    model = sentence_pieces.load_model(MODEL)
    table = sentence_pieces.WordTable(model)
    for word in ["river", "mill", "bridge", "stone", "river", "summer"]:
        assert table.ids_of([" " + word] * 2)[0].tolist() == model.encode(word) * 2
    assert len(table.places) < 5
