"""Find credentials in whole texts: a keyword automaton first, anchored patterns only at its hits.

Keywords are found in one pass of an Aho-Corasick automaton; a pattern is tried only where its keyword
ends a hit. Kinds of token that carry a checksum are reported only if it is right. Runs of hexadecimal
digits have no keyword; a table of byte classes finds them.
"""

from __future__ import annotations

import hashlib
import re
import string
import zlib
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.textblocks import blocks

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "checked", "key_block")
BASE_KINDS = KINDS[:3]
HEX_DIGITS, ACCESS_CHARS, VALUE_CHARS = 16, 18, 12

ASSIGN = re.compile(rb"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
#: Access tokens of code hosts and package registries: a prefix, 30 random characters and a checksum of 6.
CHECKED = re.compile(rb"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
KEY_BLOCK = re.compile(rb"-----BEGIN (?:[A-Z]+ ){0,3}PRIVATE KEY-----")
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
    "key_block": ("-----begin ",),
}
PATTERNS = {"assign": ASSIGN, "access": ACCESS, "checked": CHECKED, "key_block": KEY_BLOCK}
DIGITS = string.digits + string.ascii_uppercase + string.ascii_lowercase

_HEX = np.zeros(256, dtype=bool)
_HEX[list(b"0123456789abcdef")] = True


def checksum_holds(body: bytes, check: bytes) -> bool:
    """Whether six base-62 digits are the CRC-32 of the characters before them."""
    value = 0
    for c in check.decode():
        value = value * 62 + DIGITS.index(c)
    return value == zlib.crc32(body)


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def _accepted(kind: str, match: re.Match[bytes]) -> bool:
    if kind == "assign":
        return len(match[1]) >= VALUE_CHARS
    if kind == "access":
        return len(match[0]) >= ACCESS_CHARS
    return kind != "checked" or checksum_holds(match[1], match[2])


def secret_spans(data: bytes) -> list[tuple[int, int, str]]:
    """Byte spans (start, end, kind) of a text, without hexadecimal runs.

    Per kind, matches are the leftmost ones that do not overlap; one that is then found too short still
    hides what begins inside it.
    """
    spans, free = [], dict.fromkeys(PATTERNS, 0)
    for end, (kind, size) in _automaton().iter(data.lower().decode("latin-1")):
        start = end + 1 - size
        if start >= free[kind] and (match := PATTERNS[kind].match(data, start)):
            free[kind] = match.end()
            if _accepted(kind, match):
                spans.append((start, match.end(), kind))
    return spans


def hex_runs(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the long runs of hexadecimal digits of a block, none across rows."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = _HEX[data]
    turns = np.flatnonzero(np.diff(inside))
    starts, ends = turns[::2], turns[1::2]
    # rows may meet inside a run; only few runs are long enough to look at
    long = ends - starts >= HEX_DIGITS
    pieces = []
    for a, b in zip(starts[long].tolist(), ends[long].tolist(), strict=True):
        edges = [a, *at[(at > a) & (at < b)].tolist(), b]
        pieces += [(x, y) for x, y in zip(edges, edges[1:], strict=False) if y - x >= HEX_DIGITS]
    found = np.array(pieces, dtype=np.int64).reshape(-1, 2)
    return found[:, 0], found[:, 1]


def _report(spans: list[tuple[int, int, str]], data: bytes) -> tuple[list[int], str, str]:
    """Counts of the base kinds, digest of their spans, and all spans, in characters."""
    spans = sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))
    if not data.isascii():
        places = sorted({x for s in spans for x in s[:2]})
        points, total, last = {}, 0, 0
        for x in places:
            total += len(data[last:x].decode())
            points[x], last = total, x
        spans = [(points[a], points[b], kind) for a, b, kind in spans]
    listed = [f"{kind}:{a}:{b}" for a, b, kind in spans]
    base = ",".join(x for x, s in zip(listed, spans, strict=True) if s[2] in BASE_KINDS)
    counts = [sum(s[2] == kind for s in spans) for kind in BASE_KINDS]
    return counts, hashlib.sha256(base.encode()).hexdigest(), ",".join(listed)


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    nothing = ([0] * len(BASE_KINDS), hashlib.sha256(b"").hexdigest(), "")
    for batch in batches:
        for first, end, data, at in blocks(batch["text"]):
            starts, ends = hex_runs(data, at)
            owner = np.searchsorted(at, starts, side="right") - 1
            runs: dict[int, list[tuple[int, int, str]]] = {}
            for row, a, b in zip(owner.tolist(), starts.tolist(), ends.tolist(), strict=True):
                runs.setdefault(row, []).append((a - int(at[row]), b - int(at[row]), "hex"))
            body, rows = data.tobytes(), []
            for row in range(end - first):
                text = body[at[row] : at[row + 1]]
                spans = secret_spans(text) + runs.get(row, [])
                rows.append(_report(spans, text) if spans else nothing)
            counts, digests, listed = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"][first:end], *[pa.array(c, pa.int64()) for c in zip(*counts, strict=True)], pa.array(digests), pa.array(listed)],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
            )


def secret_report(docs: DataFrame) -> DataFrame:
    """Credentials in every text.

    Returns ``doc_id``; ``n_assign`` (values given to names like ``password``), ``n_access`` (access key
    ids) and ``n_hex`` (long hexadecimal runs); ``base_sha256``, a digest of the spans of these three;
    and ``spans``, all spans as ``kind:start:end`` in characters, also those of private key blocks and of
    tokens whose checksum is right. A null text counts as empty. One row comes back for each row given;
    no column but ``doc_id`` and ``text`` is read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _scanned, f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )
