import random
import re

import numpy as np
import pytest

from ledgerlens.llm import jaccard_join
from ledgerlens.llm import textblocks as tb
from ledgerlens.llm.jaccard_join import near_duplicates

SCHEMA = "doc_id long, text string, n_shingles string, set_key string"


def brute(rows, words, percent):
    """Sets, all-pairs links and their groups in plain Python."""
    sets = {}
    for doc_id, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    root = {d: d for d in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                lo, hi = sorted((find(a), find(b)))
                root[hi] = lo
    return {d: (len(s), find(d)) for d, s in sets.items()}


def edited(rng, words, n):
    out = list(words)
    for _ in range(n):
        at = rng.randrange(max(1, len(out)))
        out[at : at + rng.choice((0, 1))] = rng.choice(([], [f"new{rng.randrange(999)}"]))
    return out


@pytest.mark.parametrize(("words", "percent", "crowd"), [(4, 85, 32), (5, 80, 32), (1, 60, 32), (4, 85, 1), (1, 60, 2)])
def test_same_groups_as_all_pairs(spark, monkeypatch, words, percent, crowd):
    monkeypatch.setattr(jaccard_join, "CROWD", crowd)
    rng = random.Random(percent)
    rows, n = [], 0
    for size in (1, 2, 3, 5, 7, 9, 12, 15, 20, 30, 45, 80, 200, 700):
        for _ in range(4):
            base = [f"w{rng.randrange(300)}" for _ in range(size)]
            for _ in range(7):
                rows.append((n, " ".join(edited(rng, base, rng.randrange(1 + size // 12 + 2)) or base)))
                n += 1
    rng.shuffle(rows)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), words, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute(rows, words, percent)


def test_odd_rows(spark):
    rows = [(1, None, "x", "y"), (2, "", None, None), (3, " \t\n", None, None), (4, "One two", None, None), (5, "one\vTWO ", None, None),
            (5, "one\vTWO ", None, None), (6, "É two", None, None), (7, "é two", None, None), (None, "one two", None, None)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), 4, 85).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in found) == [
        (0, 1, None), (1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 1, 4), (5, 1, 4), (6, 1, 6), (7, 1, 7)]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_large_families_are_dealt_out_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("ledgerlens.llm.jaccard_join.FAMILY_SHINGLES", 900)
    rng = random.Random(3)
    base = [f"w{i}" for i in range(60)]
    rows = [(n, " ".join(edited(rng, base, rng.randrange(8)))) for n in range(80)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute(rows, 4, 85)


def test_work_grows_with_the_near_copies(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "FAMILY_SHINGLES", 4000)
    links, sent = jaccard_join.set_links, []

    def counted(texts, cells, *more):
        sent[-1] += cells.count()
        return links(texts, cells, *more)

    monkeypatch.setattr(jaccard_join, "set_links", counted)
    rng = random.Random(5)
    base = [f"w{i}" for i in range(100)]
    for copies in (150, 600):
        sent.append(0)
        rows = [(n, " ".join(edited(rng, base, rng.randrange(1, 4)))) for n in range(copies)]
        found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85)
        assert {r.doc_id: r.component_id for r in found.collect()} == {i: root for i, (_, root) in brute(rows, 4, 85).items()}
    assert sent[1] < 1.5 * 4 * sent[0], sent


def test_long_words_that_mirror_each_other_differ():
    word = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    data = np.frombuffer((word + " " + word.translate(str.maketrans("ab", "ba"))).encode(), np.uint8)
    assert len(set(tb.word_hashes(data, *tb.word_bounds(data, np.array([0, len(data)]))[:2]).tolist())) == 2
