"""Encode texts to the pieces of a merge-type SentencePiece vocabulary, and decode them again.

A text starts as single characters. An agenda keeps every adjacent pair that is a piece, best score
first and leftmost among equals; the best pair is merged and its new neighbours join the agenda until
none is left. Characters that are no piece become byte pieces.

Where no piece holds a space mark after another character, no merge crosses from one word to the
next, so the pieces of each distinct word are found once per task and then looked up. The new short
words of a batch take their merges together, one each at a time. Every word found is checked against
the sentencepiece library.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
KEPT_WORDS = 400_000
KEPT_LENGTH = 200
SHORT = 40
OTHER = 1 << 24
BATCH_CHARS = 500_000
NEVER = np.iinfo(np.int32).max


class Pieces(dict):
    """A vocabulary; as a dictionary, from words to their ids as text."""

    def __init__(self, model_file: str):
        self.library = model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        n = model.get_piece_size()
        names = model.id_to_piece(list(range(n)))
        self.bytes = {int(names[i][3:5], 16): i for i in range(n) if model.is_byte(i)}
        self.unknown = model.unk_id()
        plain = [i for i in range(n) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {names[i]: i for i in plain}
        self.scores = {names[i]: -s for i, s in zip(plain, model.get_score(plain), strict=True)}
        self.surface = {i: names[i].replace(SPACE, " ").encode() for i in plain} | {i: bytes([b]) for b, i in self.bytes.items()}
        self.splits = not any(SPACE in name.lstrip(SPACE) for name in self.ids)
        self.names = [str(i) for i in range(n)]
        self.singles = np.arange(OTHER, OTHER + 0x110000)
        for p, i in self.ids.items():
            if len(p) == 1:
                self.singles[ord(p)] = i
        self.changed: dict[str, str] = {}  # words that decode to another text
        self.texts = {i: names[i].replace(SPACE, " ") for i in plain}
        ranks = {s: r for r, s in enumerate(sorted(set(self.scores.values())))}
        pairs = sorted(
            (self.ids[p[:i]] << 32 | self.ids[p[i:]], ranks[s], self.ids[p])
            for p, s in self.scores.items() for i in range(1, len(p)) if p[:i] in self.ids and p[i:] in self.ids
        )
        self.pairs, self.ranks, self.merged = (np.array(c) for c in zip(*[*pairs, (2**62, NEVER, 0)], strict=True))

    def encode(self, word: str) -> list[int]:
        """Ids of a text whose spaces are written as space marks."""
        if word in self.ids and len(word) == 1:
            return [self.ids[word]]
        scores, parts = self.scores, list(word)
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(scores[p], i, len(p)) for i in range(n - 1) if (p := parts[i] + parts[i + 1]) in scores]
        heapify(agenda)
        while agenda:
            _, i, size = heappop(agenda)
            j = after[i]
            if not parts[i] or j >= n or len(parts[i]) + len(parts[j]) != size:
                continue  # one of the two has been merged since
            parts[i] += parts[j]
            parts[j] = ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (p := parts[i] + parts[k]) in scores:
                    heappush(agenda, (scores[p], i, len(p)))
            if (h := before[i]) >= 0 and (p := parts[h] + parts[i]) in scores:
                heappush(agenda, (scores[p], h, len(p)))
        out = []
        for p in parts:
            if p in self.ids:
                out.append(self.ids[p])
            elif p:
                out += self.in_bytes(p)
        return out

    def in_bytes(self, char: str) -> list[int]:
        """Ids of a character that is no piece."""
        return [self.bytes[b] for b in char.encode()] if self.bytes else [self.unknown]

    def decode(self, ids: list[int]) -> str:
        """The text of ids, each space mark as a space."""
        return b"".join(self.surface.get(i, b" \xe2\x81\x87 ") for i in ids).decode("utf-8", "replace")

    def _at(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair, lowest first, or ``NEVER`` if it is no piece; and the merged piece."""
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.ranks[at], NEVER), self.merged[at]

    def encode_short(self, words: list[str]) -> list[list[int]]:
        """Ids of words of one length; a character that is no piece has its code point and ``OTHER``."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
        ids = self.singles[points]
        rows, out = np.arange(len(words)), [[]] * len(words)
        ranks, merged = self._at(ids[:, :-1], ids[:, 1:])
        while len(rows):
            best = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), dtype=np.int64)
            more = ranks[np.arange(len(rows)), best] < NEVER if ranks.shape[1] else np.zeros(len(rows), dtype=bool)
            for row, found in zip(rows[~more].tolist(), ids[~more].tolist(), strict=True):
                out[row] = found
            rows, ids, ranks, merged, best = rows[more], ids[more], ranks[more], merged[more], best[more]
            if not len(rows):
                break
            here = np.arange(len(rows))
            ids[here, best + 1] = merged[here, best]
            n = ids.shape[1]
            ids = ids[np.arange(n) != best[:, None]].reshape(-1, n - 1)
            rest = np.arange(n - 1) != best[:, None]
            ranks, merged = ranks[rest].reshape(len(rows), -1) if n > 2 else ranks[:, :0], merged[rest].reshape(len(rows), -1) if n > 2 else merged[:, :0]
            for side in (-1, 0):
                at = np.flatnonzero((best + side >= 0) & (best + side < n - 2))
                place = best[at] + side
                ranks[at, place], merged[at, place] = self._at(ids[at, place], ids[at, place + 1])
        return out

    def learn(self, words: set[str]) -> None:
        """Adds words with their ids, checked by the library and by decoding them again."""
        by_length: dict[int, list[str]] = {}
        for w in words:
            by_length.setdefault(len(w) if len(w) <= SHORT else 0, []).append(w)
        texts, names = self.texts, self.names
        for size, some in by_length.items():
            found = self.encode_short(some) if size else [self.encode(w) for w in some]
            for i, (w, ids) in enumerate(zip(some, found, strict=True)):
                if not size or max(ids) >= OTHER:
                    found[i] = ids = [x for i in ids for x in (self.in_bytes(chr(i - OTHER)) if i >= OTHER else [i])]
                    text = self.decode(ids)
                else:
                    text = "".join([texts[i] for i in ids])
                if text != w.replace(SPACE, " "):
                    self.changed[w] = text
            self.update(zip(some, [",".join([names[i] for i in ids]) for ids in found], strict=True))
            usual = [(w[1:], ids) for w, ids in zip(some, found, strict=True) if w[0] == SPACE != w]
            if self.library.encode([w for w, _ in usual], num_threads=1) != [ids for _, ids in usual]:
                raise ValueError("the sentencepiece library encodes some of these words in another way")

    def encoded(self, texts: list[str]) -> Iterator[tuple[str, int, str]]:
        """Of each text: ids joined by commas, their number, and the text that they decode to."""
        marked = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
        split = [WORDS.findall(m) if self.splits else [m] * bool(m) for m in marked]
        if len(self) > KEPT_WORDS:
            self.clear()
            self.changed.clear()
        new = set().union(*split).difference(self)
        self.learn(new)
        for words, text in zip(split, marked, strict=True):
            ids = ",".join([self[w] for w in words])
            if self.changed:
                text = "".join([self.changed.get(w, w) for w in words])
            yield ids, ids.count(",") + bool(ids), text.replace(SPACE, " ")[1:]
        for w in new:
            if len(w) > KEPT_LENGTH:
                del self[w]


@lru_cache(maxsize=2)
def vocabulary(model_file: str) -> Pieces:
    """The vocabulary of a file, kept with its words for later batches and tasks of a worker."""
    return Pieces(model_file)


def digest(text: str) -> str:
    """SHA-256 of a text in UTF-8, in lower-case hex."""
    return hashlib.sha256(text.encode()).hexdigest()


def encode_documents(docs: DataFrame, model_file: str, with_ids: bool = True) -> DataFrame:
    """Piece ids of every text, and digests of them and of the text decoded from them.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas),
    ``decoded_sha256`` and, if asked for, the ``ids``. A null text counts as empty and has no ids. One
    row comes back for each row given; no column but ``doc_id`` and ``text`` is read. ``model_file``
    must be readable on every executor.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model_file)
        for batch in batches:
            chars = pc.cumulative_sum(pc.fill_null(pc.utf8_length(batch["text"]), 0).cast(pa.int64())).to_numpy()
            start = 0
            while start < batch.num_rows:
                most = (chars[start - 1] if start else 0) + BATCH_CHARS
                end = max(start + 1, int(np.searchsorted(chars, most, side="right")))
                texts = [t or "" for t in batch["text"][start:end].to_pylist()]
                ids, counts, decoded = zip(*pieces.encoded(texts), strict=True)
                columns = {
                    "doc_id": batch["doc_id"][start:end],
                    "n_tokens": pa.array(counts, pa.int64()),
                    "ids_sha256": pa.array([digest(x) for x in ids]),
                    "decoded_sha256": pa.array([digest(x) for x in decoded]),
                }
                if with_ids:
                    ends = np.cumsum([0, *counts], dtype=np.int32)
                    numbers = np.fromstring(",".join(filter(None, ids)), np.int32, sep=",")
                    columns["ids"] = pa.ListArray.from_arrays(ends, numbers)
                yield pa.RecordBatch.from_pydict(columns)
                start = end

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, schema)
