import random

import pytest

from ledgerlens.llm.mixing import mix_report, mixed_documents


def filled(sizes, weights, epochs):
    """Water-filling round by round."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    open_, left, out = set(names), float(sum(sizes.values())), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > epochs * sizes[s]}
        if not over:
            return out | {s: level * weight[s] for s in open_}
        out |= {s: float(epochs * sizes[s]) for s in over}
        left -= sum(out[s] for s in over)
        open_ -= over
    return out


def test_targets_and_taken_words(spark):
    rng = random.Random(1)
    rows = [(i, rng.choices([None, "", "b", "B", "é", "hot"], [1, 3, 1, 4, 9, 90])[0], " w" * rng.choice((1, 5, 40, 300))) for i in range(4000)]
    sizes = {}
    for _, s, t in rows:
        sizes[s] = sizes.get(s, 0) + t.count("w")
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    want, source = filled(sizes, (5, 2, 1), 3), {i: s for i, s, _ in rows}
    found = mix_report(docs).collect()
    taken = dict.fromkeys(sizes, 0)
    for r in found:
        assert r.source_size == sizes[source[r.doc_id]] and r.target == pytest.approx(want[source[r.doc_id]])
        assert r.taken % r.size == 0 and r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
    for s, n in taken.items():
        assert abs(n - want[s]) <= 300, s
    again = mix_report(docs.repartition(7)).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, again))
    assert mixed_documents(docs).count() == sum(r.taken // r.size for r in found)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, None, 1), (1, None, "", 1), (2, "a", "x y", 1), (2, "a", "x y", 1)], "doc_id long, source string, text string, size int")
    assert sorted((r.doc_id or 0, r.size, r.target) for r in mix_report(docs).collect()) == [(0, 0, 0.0), (1, 0, 0.0), (2, 2, 4.0), (2, 2, 4.0)]
    assert mixed_documents(docs).columns == docs.columns and mixed_documents(docs).count() == 2
    assert mix_report(docs.limit(0)).collect() == []


def test_a_long_document_leaves_no_gap(spark):
    rng = random.Random(2)
    rows = [(i, "ab"[i % 2], " w" * rng.randrange(20, 60)) for i in range(6000)]
    rows += [(6000 + i, "ab"[i % 2], " w" * 30_000) for i in range(4)]
    found = mix_report(spark.createDataFrame(rows, "doc_id long, source string, text string"), weights=(3, 1)).collect()
    for source in (0, 1):
        mine = [r for r in found if r.doc_id % 2 == source]
        gap = mine[0].target - sum(r.taken for r in mine)
        assert -1 < gap < 20, (source, gap)


def test_a_target_just_below_the_whole_source(spark):
    docs = spark.createDataFrame([(1, "a", "w w w w"), (2, "a", "w w w"), (3, "b", "w w"), (4, "b", "w")], "doc_id long, source string, text string")
    assert sorted((r.doc_id, r.taken) for r in mix_report(docs).collect()) == [(1, 4), (2, 3), (3, 2), (4, 1)]
