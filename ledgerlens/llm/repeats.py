"""Remove passages that repeat anywhere in a corpus, found with a sparse enhanced suffix array.

A byte goes if a string of ``length`` bytes that covers it also starts elsewhere. Sorting every suffix of a
corpus is not needed for that: each window of ``length`` bytes has an anchor, the start of the
least-hashed ``ANCHOR`` bytes in it, so equal windows have equal anchors at the same place. Windows that
share an anchor form a context. Contexts met twice repeat whole. For the rest, the suffixes that start at
equal anchors are sorted; a stack scan of their common prefixes walks the interval tree, and each interval
whose members extend differently to the left gives the maximal repeats through that anchor, with all
their occurrences. An anchor met in very many contexts is not sorted by one task: there each window is
counted by itself, and counts add up before they are brought together.

A passage that half of all texts share has its anchors in half of all texts. So each task first settles what its own
texts tell: of contexts that it meets again and again it passes on one, and an anchor crowded with different contexts
is only announced.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import textblocks as tb
from ledgerlens.llm.tables import join_hot, small_or_shuffled
from ledgerlens.session import work_table

ANCHOR = 48
FLUSH = 1 << 19
HOT = 20_000
# Different contexts of an anchor among ``FLUSH`` records from which on its windows are counted. Counting takes a digest
# for each of some 80 windows of a context, so it is left to anchors with more than 0.4% of all records.
CROWD = 2048
WINDOW_ROWS = 1 << 16
_LOW = np.uint64(0xFFFFFF)
STATE = np.uint64(60)  # a record's place has its state in these bits and those above:
OPEN, REPEATS, COUNTED, COUNTED_REPEAT, CROWDED = (np.uint64(i) for i in range(5))
LONGEST = 1 << 24  # bytes whose anchors are looked for together; their places fit in the bits of ``_LOW``


def contexts(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The contexts of a block: hash of the anchor, hash of the context, first and last window, anchor."""
    if len(data) > LONGEST:  # one very long text: parts that share no window; contexts cut in two are compared like any others
        step = LONGEST - length + 1
        parts = []
        for begin in range(0, len(data) - length + 1, step):
            part = data[begin : begin + LONGEST]
            hashes, whole, *places = contexts(part, np.array([0, len(part)]), length)
            parts.append((hashes, whole, *(p + begin for p in places)))
        return tuple(np.concatenate(c) for c in zip(*parts, strict=True))
    span = length - ANCHOR + 1
    n = len(data) - length + 1
    if n <= 0:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    up, down = tb.powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(tb._BYTE[data] * up[: len(data)], out=sums[1:])
    starts = len(data) - ANCHOR + 1
    hashes = tb.mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * down[:starts])
    ranked = np.concatenate([(hashes & ~_LOW) | np.arange(starts, dtype=np.uint64), np.full(-starts % span, 2**64 - 1, np.uint64)]).reshape(-1, span)
    ahead = np.minimum.accumulate(ranked, axis=1).ravel()
    behind = np.minimum.accumulate(ranked[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:n], ahead[span - 1 : span - 1 + n])
    row = np.cumsum(np.bincount(at[1:-1], minlength=len(data) + 1)[: len(data)])
    window = np.flatnonzero(row[:n] == row[length - 1 :])
    if not len(window):
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    least = least[window]
    new = np.append(True, (least[1:] != least[:-1]) | (window[1:] != window[:-1] + 1))
    first = window[new]
    last = window[np.append(np.flatnonzero(new)[1:] - 1, len(window) - 1)]
    anchor = (least[new] & _LOW).astype(np.int64)
    end = last + length
    shape = ((end - first) * 1024 + anchor - first).astype(np.uint64)
    return hashes[anchor], tb.mixed((sums[end] - sums[first]) * down[first] + shape * np.uint64(0x9E3779B97F4A7C15)), first, last, anchor


def grouped(records: np.ndarray) -> tuple[np.ndarray, ...]:
    """Records sorted by anchor and context, and of each: whether it is the first of its context, whether its
    context came again, how many contexts its anchor has, and whether it is the first of its anchor."""
    records = records[np.lexsort((records[:, 1], records[:, 0]))]
    new_anchor = np.append(True, records[1:, 0] != records[:-1, 0])[: len(records)]
    new = new_anchor | np.append(True, records[1:, 1] != records[:-1, 1])[: len(records)]
    context, anchor = np.cumsum(new) - 1, np.cumsum(new_anchor) - 1
    again = np.bincount(context, 1 + (records[:, 3] & np.uint64(1)).astype(np.float64))[context] > 1
    return records, new, again, np.bincount(anchor, new)[anchor], new_anchor


def settled(records: np.ndarray, crowd: int) -> np.ndarray:
    """Records with the state that they alone can tell.

    Of a context that comes again one record stays open, marked as copied. No record of an anchor with more than
    ``crowd`` contexts does; another record announces the anchor, so that its windows are counted everywhere.
    """
    records, new, again, kinds, new_anchor = grouped(records)
    crowded = kinds > crowd
    state = np.where(again & ~new, REPEATS, np.where(crowded, np.where(again, COUNTED_REPEAT, COUNTED), OPEN))
    announced = records[new_anchor & crowded]
    announced[:, 1:] = 0
    announced[:, 3] = CROWDED << STATE
    records[:, 3] |= state << STATE | (again & new).astype(np.uint64)
    return np.concatenate([records, announced])


def _anchored(length: int, buckets: int, crowd: int):
    """Rows of (bucket, packed records): anchor hash, context hash, text key, place; copies come once.

    Open records have their anchor's bucket, settled ones that of their text.
    """

    def packed(parts: list[np.ndarray]) -> pa.RecordBatch:
        records = np.concatenate(parts)
        records = records[np.lexsort((records[:, 3], records[:, 2]))]
        same = (records[1:, 2:] == records[:-1, 2:]).all(axis=1)
        new = np.append(True, ~same)
        copied = np.append(same, False)[new]
        records = records[new]
        records[copied, 3] |= np.uint64(1)  # the text came again, so all of it repeats
        records = settled(records, crowd)
        state = records[:, 3] >> STATE
        dealt_by = np.where((state == OPEN) | (state == CROWDED), records[:, 0], records[:, 2])
        bucket = ((dealt_by >> np.uint64(33)) % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        records, bucket = records[order], bucket[order]
        edges = np.flatnonzero(np.diff(bucket, prepend=-1))
        ends = np.append(edges[1:], len(bucket))
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket[edges]), pa.array([records[a:b].tobytes() for a, b in zip(edges, ends, strict=True)], pa.binary())], ["bucket", "records"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            keys = batch["text_key"].to_numpy().view(np.uint64)
            for begin, _, data, at in tb.blocks(batch["text"]):
                hashes, whole, first, last, anchor = contexts(data, at, length)
                row = np.searchsorted(at, first, side="right") - 1
                place = ((first - at[row]) << 21 | (last - first) << 11 | (anchor - first) << 1).astype(np.uint64)
                held.append(np.stack([hashes, whole, keys[begin:][row], place], axis=1))
                n += len(hashes)
                if n >= FLUSH:
                    yield packed(held)
                    held, n = [], 0
        if n:
            yield packed(held)

    return run


def _sorted_out(hot: int):
    """Contexts whose anchor is met twice: ``ask`` is 0 if the context repeats whole, else 1, or 2 for an
    anchor with more than ``hot`` contexts; ``also`` marks one of each repeated context that others must be
    compared with."""

    def met(parts: list[bytes]) -> pa.RecordBatch:
        records = np.frombuffer(b"".join(parts), np.uint64).reshape(-1, 4)
        state = records[:, 3] >> STATE
        done, crowds = records[(state != OPEN) & (state != CROWDED)], records[state == CROWDED, 0]
        known = done[:, 3] >> STATE
        records, new, again, kinds, _ = grouped(records[state == OPEN])
        crowded = np.isin(records[:, 0], crowds)
        others = (kinds > 1) | crowded
        count = (kinds > hot) | crowded
        ask = np.where(again & ~(new & others), 0, np.where(count, 2, 1))
        keep = again | others
        records = np.concatenate([records[keep], done])
        ask = np.concatenate([ask[keep], np.where(known == REPEATS, 0, 2)])
        whole = np.concatenate([again[keep], known != COUNTED])
        place = records[:, 3] & ((np.uint64(1) << STATE) - np.uint64(2))
        return pa.RecordBatch.from_arrays(
            [pa.array(records[:, 2].view(np.int64)), pa.array(place.view(np.int64)), pa.array(records[:, 0].view(np.int64)), pa.array(ask.astype(np.int32)), pa.array(whole)],
            ["text_key", "place", "anchor", "ask", "whole"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held = None, []
        for batch in batches:
            for b, records in zip(batch["bucket"].to_pylist(), batch["records"], strict=True):
                if b != bucket and held:
                    yield met(held)
                    held = []
                bucket = b
                held.append(records.as_py())
        if held:
            yield met(held)

    return run


def merged(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Disjoint spans that cover what the given ones cover; spans that touch become one."""
    if not len(first):
        return first, end
    order = np.argsort(first, kind="stable")
    first, reach = first[order], np.maximum.accumulate(end[order])
    new = np.append(True, first[1:] > reach[:-1])
    return first[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(first) - 1)]


def _noted(length: int):
    """From rows sorted by text: per text, the spans that repeat whole, the contexts to compare (``asks``)
    and those whose windows are to be counted (``counts``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None

        def notes(rows: pa.Table) -> pa.RecordBatch:
            keys, place, anchor, ask, whole = (rows[c].to_numpy() for c in ("text_key", "place", "anchor", "ask", "whole"))
            edges = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            spans, asks, counts = [], [], []
            for a, b in zip(edges, np.append(edges[1:], len(keys)), strict=True):
                p = place[a:b]
                good = whole[a:b]
                first = p[good] >> 21
                spans.append(np.stack(merged(first, first + (p[good] >> 11 & 1023) + length), axis=1).astype(np.int64).tobytes())
                for kind, out in ((1, asks), (2, counts)):
                    open_ = ask[a:b] == kind
                    out.append(np.stack([p[open_], anchor[a:b][open_], good[open_]], axis=1).astype(np.int64).tobytes())
            return pa.RecordBatch.from_arrays([pa.array(keys[edges]), *[pa.array(c, pa.binary()) for c in (spans, asks, counts)]], ["text_key", "spans", "asks", "counts"])

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            if held is not None:
                rows = pa.concat_tables([held, rows])
            keys = rows["text_key"].to_numpy()
            cut = int(np.flatnonzero(keys == keys[-1])[0])
            if cut:
                yield notes(rows.slice(0, cut))
            held = rows.slice(cut)
        if held is not None:
            yield notes(held)

    return run


def _compared(length: int):
    """Cuts the contexts to compare out of their texts, keyed by their anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for key, text, asks in zip(batch["text_key"].to_pylist(), batch["text"], batch["asks"], strict=True):
                body = text.as_py().encode()
                for place, anchor, known in np.frombuffer(asks.as_py(), np.int64).reshape(-1, 3).tolist():
                    first, size, before = place >> 21, place >> 11 & 1023, place >> 1 & 1023
                    rows.append((anchor, key, first + before, before, body[first : first + size + length], bool(known)))
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["anchor", "text_key", "a", "before", "body", "known"])

    return run


def _windows(length: int):
    """A digest of each window of the contexts to count, and where it starts."""

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.binary(), pa.int64(), pa.int64(), pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["window", "text_key", "first", "known"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for key, text, counts in zip(batch["text_key"].to_pylist(), batch["text"], batch["counts"], strict=True):
                body = text.as_py().encode()
                for place, _, known in np.frombuffer(counts.as_py(), np.int64).reshape(-1, 3).tolist():
                    first, size = place >> 21, place >> 11 & 1023
                    rows += [(hashlib.blake2b(body[i : i + length], digest_size=16).digest(), key, i, bool(known)) for i in range(first, first + size + 1)]
                    if len(rows) >= WINDOW_ROWS:
                        yield packed(rows)
                        rows = []
        if rows:
            yield packed(rows)

    return run


def counted(windows: DataFrame, length: int) -> DataFrame:
    """The spans of windows that start at two places or more, but for those known to repeat."""
    twice = work_table(windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window"), "repeated-windows")
    small, open_ = small_or_shuffled(twice), windows.where("not known")
    found = open_.join(small, "window") if small is not twice else join_hot(open_, twice, "window", "text_key", "inner")
    return found.select("text_key", "first", (F.col("first") + length).alias("end"))


def common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    if a == b:
        return len(a)
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle] == b[:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def maximal_repeats(left: list[bytes], right: list[bytes], length: int) -> Iterator[tuple[int, int, int]]:
    """Repeats of at least ``length`` bytes through anchors that are equal, each with its occurrences.

    ``right`` are the suffixes that start at the anchors and ``left`` what precedes them, reversed. Yields
    the index of an occurrence, and how far the repeat reaches to the left and to the right.
    """
    order = sorted(range(len(right)), key=right.__getitem__)
    shared = [common(right[i], right[j]) for i, j in zip(order, order[1:], strict=False)]

    def interval(start: int, end: int, reach: int) -> Iterator[tuple[int, int, int]]:
        members = sorted(order[start:end], key=left.__getitem__)
        before = [common(left[i], left[j]) for i, j in zip(members, members[1:], strict=False)]
        for n, i in enumerate(members):  # where two members stop to agree on the left, a maximal repeat starts
            most = max(before[n - 1] if n else 0, before[n] if n < len(before) else 0)
            if most + reach >= length:
                yield i, most, reach

    stack: list[tuple[int, int]] = []
    for place, reach in enumerate([*shared, -1]):
        start = place
        while stack and stack[-1][1] > reach:
            start, top = stack.pop()
            yield from interval(start, place + 1, top)
        if not stack or stack[-1][1] < reach:
            stack.append((start, reach))


def _repeated(length: int):
    """From rows sorted by anchor: the spans that repeat in contexts that do not repeat whole."""

    def spans(rows: list[tuple]) -> list[tuple[int, int, int]]:
        if len(rows) < 2:
            return []
        left = [body[:before][::-1] for *_, before, body, _ in rows]
        right = [body[before:] for *_, before, body, _ in rows]
        found = []
        for i, back, ahead in maximal_repeats(left, right, length):
            _, key, a, *_, known = rows[i]
            if not known:
                found.append((key, a - back, a + ahead))
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            found = []
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and row[0] != held[-1][0]:
                    found += spans(held)
                    held = []
                if not held or row[:3] != held[-1][:3]:  # copies of a text bring the same context
                    held.append(row)
            yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in zip(*found, strict=True)] or [pa.array([], pa.int64())] * 3, ["text_key", "first", "end"])
        found = spans(held)
        yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in zip(*found, strict=True)] or [pa.array([], pa.int64())] * 3, ["text_key", "first", "end"])

    return run


def _removed(with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans, more in zip(batch["text"], batch["spans"], batch["more"], strict=True):
                body = text.as_py().encode()
                pairs = np.frombuffer(spans.as_py() or b"", np.int64).reshape(-1, 2)
                if more.as_py():
                    pairs = np.concatenate([pairs, np.array([(m["first"], m["end"]) for m in more.as_py()])])
                first, end = merged(pairs[:, 0], pairs[:, 1])
                kept = b"".join(body[a:b] for a, b in zip([0, *end.tolist()], [*first.tolist(), len(body)], strict=True))
                rows.append((len(body), int((end - first).sum()), len(first), hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore") if with_text else None))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return run


def without_repeats(docs: DataFrame, length: int = 200, with_text: bool = True) -> DataFrame:
    """What is left of each text when every string of ``length`` bytes that occurs twice is removed.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes`` (of the text in UTF-8), ``n_removed``,
    ``n_spans`` (removed runs), ``kept_sha256`` (of the bytes left) and, if asked for, the text left,
    without characters that were cut in two. Occurrences may overlap and may lie in the same text, but
    not across texts. A null text counts as empty; rows that repeat are copies like any other.
    """
    if not 2 * ANCHOR <= length < 1000:
        raise ValueError(f"length must be from {2 * ANCHOR} to 999")
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    long = texts.where(F.octet_length("text") >= length)
    buckets = min(1 << 16, max(64, docs.count() // 1000))
    met = (
        long.select("text_key", "text").mapInArrow(_anchored(length, buckets, CROWD), "bucket int, records binary")
        .repartition("bucket").sortWithinPartitions("bucket")
        .mapInArrow(_sorted_out(HOT), "text_key long, place long, anchor long, ask int, whole boolean")
    )
    notes = work_table(
        met.repartition("text_key").sortWithinPartitions("text_key", "place").mapInArrow(_noted(length), "text_key long, spans binary, asks binary, counts binary"), "repeats"
    )
    asked = small_or_shuffled(notes.where(F.octet_length("asks") > 0).select("text_key", "asks"))
    more = (
        long.join(asked, "text_key").select("text_key", "text", "asks")
        .mapInArrow(_compared(length), "anchor long, text_key long, a long, before int, body binary, known boolean")
        .repartition("anchor").sortWithinPartitions("anchor", "text_key", "a")
        .mapInArrow(_repeated(length), "text_key long, first long, end long")
    )
    common_anchors = notes.where(F.octet_length("counts") > 0).select("text_key", "counts")
    if not common_anchors.isEmpty():
        windows = long.join(small_or_shuffled(common_anchors), "text_key").select("text_key", "text", "counts")
        more = more.unionByName(counted(windows.mapInArrow(_windows(length), "window binary, text_key long, first long, known boolean"), length))
    more = more.groupBy("text_key").agg(F.collect_set(F.struct("first", "end")).alias("more"))
    spans = work_table(notes.select("text_key", "spans").join(more, "text_key", "left"), "repeat-spans")
    found = texts.join(small_or_shuffled(spans), "text_key", "left").select("doc_id", "text", "spans", "more")
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = found.mapInArrow(_removed(with_text), f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string")
    return found if with_text else found.drop("kept")
