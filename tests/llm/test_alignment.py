import hashlib
import os
from collections import Counter
from functools import cache

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerlens.llm import alignment, tables

TEXTS = [
    "The cat sat on the mat.", "The cat sat on the mat.", "", None, " ", "  two  spaces ", "x▁y", "a\0b\n\n\tc", "日本語 テキスト", "🙂🙂 x" * 9,
    "aaaa" * 300, "<|endoftext|> <s> </s> <0x41>", "don't 12345 we'll É é́ ﻿", "\r\n", "many words " * 200 + "日本語テキスト" * 40 + " to the end",
]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@cache
def byte_of(char: str) -> int:
    """The byte that a character of a byte-level vocabulary stands for."""
    shown = [b for b in range(256) if chr(b).isprintable() and b not in (32, 160)]
    return ord(char) if ord(char) in shown else [b for b in range(256) if b not in shown][ord(char) - 256]


def plain_groups(text, a_model, b_model):
    """Groups of (A ids, B ids), byte for byte."""
    if not text:
        return []
    want = (" " + text).encode()
    a = a_model.encode(" " + text, add_special_tokens=False)
    written = [[i, bytes(byte_of(c) for c in t)] for i, t in zip(a.ids, a.tokens)]
    other = [
        [i, bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode()]
        for i in b_model.encode(text)
    ]
    if b"".join(t for _, t in written) != want or b"".join(t for _, t in other) != want:
        return []
    groups, at_a, at_b, left, right = [], 0, 0, [], []
    while written or other or left:
        if at_a <= at_b and written:
            i, t = written.pop(0)
            at_a += len(t)
            left.append(i)
        else:
            i, t = other.pop(0)
            at_b += len(t)
            right.append(i)
        if at_a == at_b:
            groups.append((left, right))
            left, right = [], []
    return groups


def expected(docs, files):
    a_model, b_model = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a_model.encode_special_tokens = True
    found = [(i, plain_groups(t, a_model, b_model)) for i, t in docs]
    links = [Counter((a, b) for left, right in groups for a in left for b in right) for _, groups in found]
    counts = Counter(pair for some in links for pair in some)
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(most.get(a, 0), n)
    out = []
    for (i, groups), some in zip(found, links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        out.append((
            i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), some.total(),
            sum(n for p, n in some.items() if counts[p] == most[p[0]]), sum(n * counts[p] for p, n in some.items()),
            hashlib.sha256(text.encode()).hexdigest() if text else "",
        ))
    return sorted(out, key=str)


@pytest.mark.parametrize("range_bytes", [1 << 16, 40, 300])
def test_equals_plain_alignment(spark, files, range_bytes):
    docs = list(enumerate(TEXTS)) + [(None, "a cat"), (None, "a cat")]
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, groups string, row int")
    assert sorted(map(tuple, alignment.link_counts(frame, *files, range_bytes).collect()), key=str) == expected(docs, files)


def test_shuffled_counts_and_real_texts(spark, data_root, files, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(alignment, "small_or_shuffled", lambda counts: counts)
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    found = sorted(map(tuple, alignment.link_counts(docs, *files).collect()), key=str)
    assert found == expected([(r.doc_id, r.text) for r in docs.collect()], files)


def test_no_rows(spark, files):
    assert alignment.link_counts(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0


def test_ranges_of_a_text_over_a_mebibyte(spark, files):
    text = "It's a long, long text; é 日本 1234. " * 40_000
    docs = spark.createDataFrame([(1, text), (2, text[:-1])], "doc_id long, text string")
    whole, parts = (sorted(map(tuple, alignment.link_counts(docs, *files, n).collect())) for n in (1 << 24, 1 << 16))
    assert whole == parts and whole[0][1] > 400_000
