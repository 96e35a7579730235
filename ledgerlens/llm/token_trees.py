"""Count byte-pair tokens of texts, and count again after edits without encoding whole texts.

A text is cut into pre-tokens, which never share a token. A segment tree per document keeps the number of
tokens of every run of ``LEAF`` pre-tokens and the sums above them. An edit can only change pre-tokens that
it touches and their neighbours, so the runs around it are encoded again, until a pre-token starts where
one of the old runs did; then the sums on the way up are updated.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern that belongs to the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 128
KEPT = 1_000_000
TREE = "struct<starts:array<int>,sums:array<int>>"

#: Personal data that is replaced before training: e-mail addresses, network addresses, long card numbers.
PERSONAL = re.compile(r"(?P<email>[\w.+-]{1,64}@[\w-]+(?:\.[\w-]+)+)|(?P<address>\b(?:\d{1,3}\.){3}\d{1,3}\b)|(?P<card>\b\d{13,19}\b)")
PERSONAL_HINT = re.compile(r"@|\d\.\d|\d{13}")

Edit = tuple[int, int, str]


class Counter(dict):
    """Number of tokens of each pre-token, of a vocabulary given as a file of ranks."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(os.path.basename(rank_file), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.split = regex.compile(PATTERN)

    def __missing__(self, part: str) -> int:
        n = len(self.encoding.encode_ordinary(part))
        if len(part) < 64:
            if len(self) >= KEPT:
                self.clear()
            self[part] = n
        return n


@lru_cache(maxsize=2)
def counter(rank_file: str) -> Counter:
    """The vocabulary of a file, kept for later batches and tasks of a worker."""
    return Counter(rank_file)


class TokenTree:
    """Where each run of pre-tokens starts, and a heap of sums whose leaves are the runs' tokens."""

    def __init__(self, starts: list[int], sums: list[int]):
        self.starts, self.sums = starts, sums

    @classmethod
    def of(cls, text: str, tokens: Counter) -> TokenTree:
        parts = tokens.split.findall(text)
        counts = [tokens[p] for p in parts]
        ends = [0, *accumulate(map(len, parts))]
        leaves = [sum(counts[i : i + LEAF]) for i in range(0, len(parts), LEAF)]
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        sums = [0] * width + leaves + [0] * (width - len(leaves))
        for i in range(width - 1, 0, -1):
            sums[i] = sums[2 * i] + sums[2 * i + 1]
        return cls(ends[:-1:LEAF], sums)

    @property
    def total(self) -> int:
        return self.sums[1] if self.starts else 0

    def _set(self, leaf: int, count: int) -> None:
        at = leaf + len(self.sums) // 2
        change = count - self.sums[at]
        while change and at:
            self.sums[at] += change
            at //= 2

    def edit(self, text: str, edits: list[Edit], tokens: Counter) -> tuple[str, int]:
        """Apply edits (start, end, replacement), sorted and apart, to the text that the tree is of.

        Returns the new text and how many of its characters were encoded again.
        """
        if not edits:
            return text, 0
        kept = [text[a:b] for a, b in zip([0, *[e for _, e, _ in edits]], [*[s for s, *_ in edits], len(text)], strict=True)]
        new = "".join(x for pair in zip(kept, [*[r for *_, r in edits], ""], strict=True) for x in pair)
        if not self.starts:
            fresh = TokenTree.of(new, tokens)
            self.starts, self.sums = fresh.starts, fresh.sums
            return new, len(new)
        old, starts, shift, n, encoded = self.starts, list(self.starts), 0, 0, 0
        leaf = 0
        while n < len(edits):
            # A run of spaces can carry an edit's effect back, but not over a whole run of pre-tokens.
            first = last = max(bisect_right(old, edits[n][0]) - 2, 0)
            for i in range(leaf, first + 1):
                starts[i] = old[i] + shift
            begin = at = starts[first]
            reach, counts, ends = edits[n][0], [], []
            match = tokens.split.finditer(new, begin)
            while True:
                last = max(last, bisect_right(old, reach) - 1)
                while n < len(edits) and (last + 2 >= len(old) or edits[n][0] < old[last + 2]):
                    shift += len(edits[n][2]) - edits[n][1] + edits[n][0]
                    last = max(last, bisect_right(old, edits[n][1]) - 1)
                    n += 1
                goal = old[last + 1] + shift if last + 1 < len(old) else len(new)
                while at < goal and (part := next(match, None)):
                    counts.append(tokens[part[0]])
                    ends.append(at := part.end())
                if at == goal:
                    break
                reach = old[last + 1]  # no pre-token starts where the next run did, so that one changes too
            encoded += at - begin
            size = -(-len(counts) // (last - first + 1)) or 1
            for i in range(first, last + 1):
                k = (i - first) * size
                self._set(i, sum(counts[k : k + size]))
                starts[i] = begin if not k else ends[min(k, len(ends)) - 1] if ends else begin
            leaf = last + 1
        for i in range(leaf, len(old)):
            starts[i] = old[i] + shift
        self.starts = starts
        return new, encoded


def personal_data(text: str) -> list[Edit]:
    """Edits that put a placeholder for each piece of personal data."""
    if not PERSONAL_HINT.search(text):
        return []
    return [(m.start(), m.end(), f"<{m.lastgroup}>") for m in PERSONAL.finditer(text)]


def count_tokens(docs: DataFrame, rank_file: str, find_edits: Callable[[str], list[Edit]] = personal_data) -> DataFrame:
    """Tokens of every text before and after the edits that ``find_edits`` gives for it.

    Returns ``doc_id``, ``n_tokens``, ``n_edits``, ``n_tokens_after``, ``n_encoded_again`` (characters) and
    ``tree``, which is of the edited text. If ``docs`` has a ``tree`` column of that type, it is taken to be
    of the text as it is, which then is not encoded first. A null text counts as empty. One row comes back
    for each row given. ``rank_file`` must be readable on every executor.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    known = dict(docs.dtypes).get("tree") == TREE

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(rank_file)
        for batch in batches:
            rows = []
            for text, tree in zip(batch["text"], batch["tree"], strict=True):
                body, saved = text.as_py() or "", tree.as_py()
                tree = TokenTree(saved["starts"], saved["sums"]) if saved else TokenTree.of(body, tokens)
                before, edits = tree.total, find_edits(body)
                _, again = tree.edit(body, edits, tokens)
                rows.append((before, len(edits), tree.total, again, {"starts": tree.starts, "sums": tree.sums}))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            tree_type = pa.struct([("starts", pa.list_(pa.int32())), ("sums", pa.list_(pa.int32()))])
            kinds = [pa.int64()] * 4 + [tree_type]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]], ["doc_id", "n_tokens", "n_edits", "n_tokens_after", "n_encoded_again", "tree"])

    tree = F.col("tree") if known else F.lit(None).cast(TREE).alias("tree")
    return docs.select("doc_id", F.col("text").cast("string").alias("text"), tree).mapInArrow(
        run, f"doc_id {kind}, n_tokens long, n_edits long, n_tokens_after long, n_encoded_again long, tree {TREE}"
    )
