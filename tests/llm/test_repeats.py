import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import repeats
from ledgerlens.llm.repeats import without_repeats


def brute(texts, length):
    """Every string of ``length`` bytes in a dictionary."""
    bodies = [(t or "").encode() for t in texts]
    seen = {}
    for b in bodies:
        for i in range(len(b) - length + 1):
            seen[b[i : i + length]] = seen.get(b[i : i + length], 0) + 1
    out = []
    for b in bodies:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(c for c, g in zip(b, gone, strict=True) if not g)
        out.append((len(b), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), hashlib.sha256(kept).hexdigest()))
    return out


def invented(rng, n):
    return " ".join("".join(rng.choices("abcdeé", k=rng.randrange(1, 9))) for _ in range(n))


@pytest.mark.parametrize(("hot", "crowd"), [(20_000, 64), (3, 64), (20_000, 2), (3, 5)])
def test_same_bytes_as_all_strings(spark, monkeypatch, hot, crowd):
    monkeypatch.setattr(repeats, "HOT", hot)
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rng = random.Random(4)
    shared = [invented(rng, n) for n in (20, 34, 40, 45, 60, 300)]
    texts = [None, "", "x" * 199, "x" * 200, "x" * 201, "ab" * 300, "And " * 80 + "is " * 90]
    for _ in range(60):
        text = invented(rng, rng.randrange(5, 200))
        for _ in range(rng.randrange(3)):
            cut = rng.randrange(len(text))
            part = rng.choice(shared)
            text = text[:cut] + part[rng.randrange(30) : len(part) - rng.randrange(30)] + text[cut:]
        texts.append(text)
    for text in texts[20:40]:
        at = rng.randrange(len(text))
        texts += [text[:at] + "!" + text[at:]] * rng.randrange(1, 3)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("spans", F.lit(1)).repartition(4)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in without_repeats(docs).collect()}
    assert found == dict(enumerate(brute(texts, 200)))


def test_no_rows_and_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "y" * 150 + "z" * 100), (None, "y" * 150 + "z" * 100), (1, "short")], "doc_id long, text string")
    assert sorted((r.n_bytes, r.n_removed, r.n_spans, r.kept) for r in without_repeats(docs).collect()) == [(5, 0, 0, "short"), (250, 250, 1, ""), (250, 250, 1, "")]
    assert without_repeats(docs.limit(0)).collect() == []


def test_a_passage_of_very_many_texts_is_not_gathered(spark, monkeypatch):
    compare = repeats.maximal_repeats

    def bounded(left, right, length):
        assert len(right) <= 50, len(right)
        return compare(left, right, length)

    monkeypatch.setattr(repeats, "HOT", 50)
    monkeypatch.setattr(repeats, "maximal_repeats", bounded)
    monkeypatch.setattr(repeats, "small_or_shuffled", lambda table: table)  # as if too large for a broadcast
    rng = random.Random(5)
    passage = invented(rng, 60)
    texts = [invented(rng, 40) + passage + invented(rng, 40) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in without_repeats(docs).collect()}
    assert found == dict(enumerate(brute(texts, 200)))


def test_tasks_pass_on_little_of_a_common_passage():
    """Half of all texts have the same passage; its anchors make up a small part of what is left open."""
    rng = random.Random(6)
    passage = invented(rng, 200)
    texts = [invented(rng, 60) + passage * (i % 2) + invented(rng, 60) for i in range(1000)]
    found = []
    for key, text in enumerate(texts):
        data = np.frombuffer(text.encode(), np.uint8)
        hashes, whole, first, last, anchor = repeats.contexts(data, np.array([0, len(data)]), 200)
        place = (first << 21 | (last - first) << 11 | (anchor - first) << 1).astype(np.uint64)
        found.append(np.stack([hashes, whole, np.full(len(hashes), key, np.uint64), place], axis=1))
    records = np.concatenate(found)
    before = np.unique(records[:, 0], return_counts=True)[1]
    after = repeats.settled(records, 64)
    state = after[:, 3] >> repeats.STATE
    sent = np.unique(after[(state == repeats.OPEN) | (state == repeats.CROWDED), 0], return_counts=True)[1]
    assert before.max() >= 500 and sent.max() <= 64
    assert len(after) - (state == repeats.CROWDED).sum() == len(records)
    assert all(len(part) == 0 for part in repeats.grouped(records[:0]))


def test_passages_of_a_text_over_16_mebibytes(spark):
    rng = random.Random(9)
    passage = invented(rng, 80)
    letters = bytes(rng.randbytes(17 << 20)).translate(bytes(97 + b % 26 for b in range(256))).decode()
    docs = spark.createDataFrame([(1, letters + passage), (2, "short " + passage)], "doc_id long, text string")
    found = {r.doc_id: r.n_removed for r in without_repeats(docs, with_text=False).collect()}
    assert found == dict.fromkeys((1, 2), len(passage.encode()))
