import os
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.token_trees import Counter, TokenTree, count_tokens, personal_data


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_edited_trees_count_like_new_texts(rank_file):
    tokens, rng = Counter(rank_file), random.Random(2)
    bits = ["the", " ", "  ", "\n", "'s", "é", "12", "!!", "word", "x" * 70, "\t", "don't", " a", "日本"]
    for _ in range(150):
        text = "".join(rng.choices(bits, k=rng.randrange(2500)))
        tree = TokenTree.of(text, tokens)
        for _ in range(4):
            assert tree.total == len(tokens.encoding.encode_ordinary(text))
            cuts = sorted(rng.sample(range(len(text) + 1), min(len(text) + 1, 2 * rng.randrange(6)) // 2 * 2))
            edits = [(a, b, "".join(rng.choices(bits, k=rng.randrange(300 if rng.random() < 0.1 else 3)))) for a, b in zip(cuts[::2], [c if rng.random() < 0.2 else min(c, a + 3) for a, c in zip(cuts[::2], cuts[1::2], strict=True)], strict=True)]
            text, _ = tree.edit(text, edits, tokens)


def test_only_the_surroundings_are_encoded_again(rank_file):
    tokens = Counter(rank_file)
    text = "some words here. " * 5000
    tree = TokenTree.of(text, tokens)
    _, again = tree.edit(text, [(40_000, 40_004, "new")], tokens)
    assert again < 4000


def test_documents(spark, data_root, rank_file):
    """The address in these rows is made up for the test."""
    docs = spark.createDataFrame([(-1, None), (-2, ""), (-3, "write to a.b@c.example now"), (None, "x"), (None, "x")], "doc_id long, text string").unionByName(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text"))
    tokens, rows = Counter(rank_file), count_tokens(docs, rank_file)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    found = rows.collect()
    assert len(found) == len(texts) + 1
    for r in found:
        text = texts[r.doc_id]
        assert r.n_tokens == len(tokens.encoding.encode_ordinary(text))
        for a, b, new in reversed(personal_data(text)):
            text = text[:a] + new + text[b:]
        assert r.n_tokens_after == len(tokens.encoding.encode_ordinary(text))
    saved = docs.where("doc_id >= 0").join(count_tokens(docs, rank_file, lambda _: []).select("doc_id", "tree"), "doc_id")
    again = count_tokens(saved, rank_file)
    assert again.exceptAll(rows.where("doc_id >= 0")).count() == 0
    assert count_tokens(docs.where(F.lit(False)), rank_file).collect() == []
