"""Ids and texts of the sentencepiece library, on odd rows."""

import os
import random

import pytest
import sentencepiece

from lawtrail.llm.sentence_pieces import MergeVocabulary, encode_and_decode


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_every_row_has_the_librarys_ids(odd_documents, model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    found = encode_and_decode(odd_documents, model_path).collect()
    texts = sorted(((r.doc_id, r.text or "") for r in odd_documents.collect()), key=str)
    expected = [(i, library.encode(t) + [library.eos_id()]) for i, t in texts]
    assert sorted(((r.doc_id, r.ids) for r in found), key=str) == sorted(expected, key=str)
    assert sorted(r.decoded for r in found) == sorted(t for _, t in texts)


def test_any_characters_in_any_order(model_path):
    model, chance = MergeVocabulary(model_path), random.Random(2)
    letters = "aaaeenst  \n\t\r▁.<>0xé́ü中😀\0" + " 　﻿"
    texts = ["".join(chance.choice(letters) for _ in range(chance.randrange(60))) for _ in range(2000)]
    texts += ["", " ", "</s>", "<0x0A>", "a" * 20_000, " " * 999 + "\n" + " " * 17]
    ids, decoded = model.encode_and_decode(texts)
    assert ids == model.library.encode(texts)
    assert decoded == [t.replace("▁", " ") for t in texts]


def test_an_empty_table(spark, model_path):
    assert encode_and_decode(spark.createDataFrame([], "doc_id long, text string"), model_path).count() == 0


def test_a_wrong_merge_is_noticed(model_path):
    model = MergeVocabulary(model_path)
    del model.costs["▁the"]
    with pytest.raises(ValueError, match="differ"):
        model.encode_and_decode(["the other path"])
