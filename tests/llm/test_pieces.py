"""Subword pieces compared with the sentencepiece library."""

import random

import sentencepiece

from tessera.llm.pieces import PieceIds, decode_pieces, encode_pieces
from tessera.llm.queries import tokenizer_file

MODEL = "piece_bpe_32k.model"


def test_random_texts_encode_as_in_the_library():
    words, library = PieceIds(tokenizer_file(MODEL)), sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(MODEL))
    choose = random.Random(3)
    pieces = [p.replace("▁", " ") for p in words.ids]
    signs = " \n\t▁  aAbéßñ.,!?019²½_-<>/\x00​﻿́漢字العप्र😀👩‍💻"
    texts = ["".join(choose.choice(choose.choice((signs, pieces))) for _ in range(choose.randrange(25))) for _ in range(6000)]
    for begin in range(0, len(texts), 500):
        for text, ids in zip(texts[begin:], words.encode(texts[begin : begin + 500])):
            assert memoryview(ids).cast("i").tolist() == library.encode(text), text
    assert all(words.merge(word) == ids for word, ids in words.items())


def test_whole_texts_odd_rows_and_round_trip(spark, docs_of, odd_docs):
    rows = [(1, None), (2, ""), (3, " "), (4, "Two  words\n\n again"), (4, "Two  words\n\n again"), (None, "no id"), (5, "x" * 5000 + " " * 3000 + "ab " * 50_000)]
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(MODEL))
    for docs in (docs_of(rows), docs_of([]), odd_docs):
        found = decode_pieces(encode_pieces(docs, tokenizer_file(MODEL)), tokenizer_file(MODEL)).collect()
        expected = [(r.doc_id, library.encode(r.text or "", add_eos=True)) for r in docs.collect()]
        assert sorted(((r.doc_id, r.ids) for r in found), key=str) == sorted(expected, key=str)
        assert all(r.text == library.decode(r.ids) for r in found)
        assert sorted(map(str, found)) == sorted(map(str, encode_pieces(docs, tokenizer_file(MODEL), with_text=True).select("text", "doc_id", "ids").collect()))


def test_decoding_keeps_other_columns_and_null_ids(spark):
    encoded = spark.createDataFrame([(7, None, "old"), (8, [2], "old")], "`a.b` long, ids array<int>, text string")
    assert sorted(map(tuple, decode_pieces(encoded, tokenizer_file(MODEL)).select("`a.b`", "text").collect())) == [(7, None), (8, "")]
