"""Byte-level BPE: texts to token ids and back, with the ranks of a given vocabulary file."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableaudit.llm.common import text_or_empty

#: The split pattern that belongs to the byte-level vocabularies of this family.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A blank before a printable ASCII character always begins a piece, so texts may be cut there first.
_CHUNKS = re.compile(" (?=[!-~])").split

_CHILDREN = 16
_UNRANKED = 1 << 24
_SHORT = 64
_KNOWN_CHUNKS = 800_000
#: Characters of the texts that are encoded together.
_GROUP = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Token ids of one piece of text.

    A segment tree over the byte positions holds, for every part that is left, the
    rank of its pair with the next part; its top gives the leftmost of the lowest
    pairs. A merge changes the leaves of the merged pair and of the part before it,
    so a piece of n bytes takes n * log(n) steps, however long it is. Nodes have up
    to 16 children, so that the usual short piece is one node.
    """
    if piece in ranks:
        return (ranks[piece],)
    n = len(piece)
    after = list(range(1, n + 2))
    before = list(range(-1, n + 1))
    rank = ranks.get
    # a leaf is rank * n + position; parts that can't merge rank behind all tokens
    last = _UNRANKED
    no_pair = last * n
    leaves = [rank(piece[k : k + 2], last) * n + k for k in range(n - 1)]
    leaves.append(no_pair)
    levels = [leaves]
    while len(levels[-1]) > _CHILDREN:
        below = levels[-1]
        levels.append([min(below[k : k + _CHILDREN]) for k in range(0, len(below), _CHILDREN)])
    top, inner = levels[-1], list(zip(levels, levels[1:]))
    while (lowest := min(top)) < no_pair:
        at = lowest % n
        gone = after[at]
        end = after[at] = after[gone]
        before[end] = at
        leaves[gone] = no_pair
        leaves[at] = rank(piece[at : after[end]], last) * n + at if end < n else no_pair
        first = before[at] if at else 0
        if at:
            leaves[first] = rank(piece[first:end], last) * n + first
        if inner:
            changed = {first, at, gone}
            for below, above in inner:
                changed = {k // _CHILDREN for k in changed}
                for k in changed:
                    above[k] = min(below[k * _CHILDREN : (k + 1) * _CHILDREN])
    out, at = [], 0
    while at < n:
        out.append(ranks[piece[at : after[at]]])
        at = after[at]
    return tuple(out)


class ShortPieces:
    """Merges many pieces of up to 62 bytes at once, one merge per piece and turn.

    A piece is a column, and its tree has one node: the column's minimum is the leftmost
    of its lowest pairs. A merge changes the leaves of the merged pair and of the part
    before it. Rows 0 and n + 1 of a column mark the ends of a piece of n bytes.
    """

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for k in range(1, len(token)):
                left, right = ranks.get(token[:k]), ranks.get(token[k:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([*map(pairs.get, self.keys.tolist()), _UNRANKED], np.int64)
        self.byte_ids = np.array([ranks[bytes([k])] for k in range(256)], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that two neighbours make; _UNRANKED if they make none."""
        key = left << 32 | right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys.take(at, mode="clip") == key, self.ranks[at], _UNRANKED)

    def __call__(self, pieces: list[bytes]) -> list[bytes]:
        """The token ids of each piece, as the bytes of 32-bit integers."""
        n = len(pieces)
        length = np.array(list(map(len, pieces)))
        rows = int(length.max()) + 2
        inside = np.arange(rows - 2) < length[:, None]
        ids = np.full((n, rows), _UNRANKED)
        ids[:, 1:-1][inside] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        ids = np.ascontiguousarray(ids.T)
        position = np.arange(rows)[:, None]
        leaves = np.full((rows, n), _UNRANKED * _SHORT)
        leaves[:-1] = self._rank(ids[:-1], ids[1:]) * _SHORT + position[:-1]
        after, before = np.repeat(position + 1, n, axis=1), np.repeat(position - 1, n, axis=1)
        part = ids < _UNRANKED
        column = np.arange(n)
        while len(column):
            lowest = leaves[:, column].min(axis=0) if len(column) < n else leaves.min(axis=0)
            open_ = lowest < _UNRANKED * _SHORT
            column, lowest = column[open_], lowest[open_]
            at = lowest % _SHORT
            gone = after[at, column]
            end, first = after[gone, column], before[at, column]
            after[at, column], before[end, column] = end, at
            part[gone, column] = False
            leaves[gone, column] = _UNRANKED * _SHORT
            made = ids[at, column] = lowest // _SHORT
            leaves[at, column] = self._rank(made, ids[end, column]) * _SHORT + at
            leaves[first, column] = self._rank(ids[first, column], made) * _SHORT + first
        found = ids.T[part.T].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(part.sum(axis=0))).tolist()
        return [found[a:b] for a, b in zip([0, *ends], ends)]


class Encoder:
    """Encodes texts and remembers the words that it met last."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.short, self.split, self.known = ranks, ShortPieces(ranks), regex.compile(SPLIT).findall, {}

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        pieces = [[p.encode() for p in self.split(chunk)] for chunk in chunks]
        distinct = {p for some in pieces for p in some}
        # a piece that is a token itself is never merged from parts
        ids = {p: np.int32(self.ranks[p]).tobytes() for p in distinct if p in self.ranks}
        distinct.difference_update(ids)
        # pieces of like length share a table, which then has few empty cells
        short = sorted((p for p in distinct if len(p) < _SHORT - 1), key=len)
        for at in range(0, len(short), 4096):
            some = short[at : at + 4096]
            ids.update(zip(some, self.short(some)))
        for piece in (p for p in distinct if len(p) >= _SHORT - 1):
            ids[piece] = np.array(merge_piece(piece, self.ranks), np.int32).tobytes()
        return [b"".join(map(ids.__getitem__, some)) for some in pieces]

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        cut = [_CHUNKS(text) for text in texts]
        heads = self._encode_chunks([chunks.pop(0) for chunks in cut])
        if len(self.known) >= _KNOWN_CHUNKS:
            self.known = {}
        new = list(set().union(*cut).difference(self.known))
        found = dict(zip(new, self._encode_chunks([" " + chunk for chunk in new])))
        long = {chunk: found[chunk] for chunk in new if len(chunk) > _SHORT}
        self.known.update(found)
        out = [np.frombuffer(head + b"".join(map(self.known.__getitem__, chunks)), np.int32) for head, chunks in zip(heads, cut)]
        for chunk in long:
            del self.known[chunk]
        return out


def _groups(texts: list[str]) -> Iterator[list[str]]:
    """The texts in order, in groups of _GROUP characters or one text."""
    group: list[str] = []
    size = 0
    for text in texts:
        if group and size + len(text) > _GROUP:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


@lru_cache(maxsize=1)
def _encoder(shared: Broadcast) -> Encoder:
    """The encoder of a vocabulary; the tasks that one Python worker runs share its remembered words."""
    return Encoder(shared.value)


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(values), kind))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """doc_id and ids, the token ids of every whole text; no special tokens, a null text has none.

    The vocabulary goes to every task; its size is that of its file, whatever the table's.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(shared)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [x for group in _groups(part.column("text").to_pylist()) for x in encode(group)]
                yield pa.record_batch({"doc_id": part.column("doc_id"), "ids": _lists(ids, pa.int32())})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    return texts.mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """doc_id, ids and decoded, the bytes that the ids stand for; null ids give none."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: token for token, rank in shared.value.items()}.__getitem__
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                lists = part.column("ids")
                ids, ends = lists.flatten().to_numpy().tolist(), np.cumsum(lists.value_lengths().fill_null(0)).tolist()
                texts = [b"".join(map(token, ids[a:b])) for a, b in zip([0, *ends], ends)]
                yield pa.record_batch({"doc_id": part.column("doc_id"), "ids": part.column("ids"), "decoded": pa.array(texts, pa.binary())})

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")
