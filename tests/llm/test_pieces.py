import os

import pytest
import sentencepiece

from ledgerlens.llm.pieces import SPACE, Pieces, digest, encode_documents

ODD = [None, "", " ", "  a  b ", SPACE, f"{SPACE * 3}x {SPACE}y", "a\0b\n\n\tc", "日本語 テキスト", "🙂🙂 x" * 50, "x" * 3000, "aaaa" * 900, " " * 500, "É é́ ﻿", "<s> </s> <unk> <0x41>"]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_same_ids_and_text_as_the_library(spark, data_root, model_file):
    docs = spark.createDataFrame([(-i, t) for i, t in enumerate(ODD, 1)], "doc_id long, text string").unionByName(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text"))
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = encode_documents(docs, model_file).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = model.encode(texts[r.doc_id])
        assert (r.ids, r.n_tokens, r.ids_sha256) == (ids, len(ids), digest(",".join(map(str, ids))))
        assert r.decoded_sha256 == digest(model.decode(ids))


def test_long_and_short_words_take_the_same_merges(model_file):
    pieces = Pieces(model_file)
    for word in ("▁the", "▁internationalization", "▁▁▁▁▁indent", "aaaaaaa"):
        assert pieces.encode_short([word]) == [pieces.encode(word)]
