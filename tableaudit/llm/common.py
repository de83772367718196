"""Helpers shared by the corpus operators: word patterns, word hashes and lineage cuts."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.session import new_folder

#: White space between words: the blank and the control characters tab to carriage return.
SPACE = r"[\x20\x09-\x0D]"

_SPACES = b" \t\n\x0b\x0c\r"
_GOLD = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.isin(np.arange(256), list(_SPACES))
#: Bytes hashed at once; keeps the working arrays of a task within a few MB.
_SLICE = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix(_LOWER.astype(np.uint64) * _GOLD + np.uint64(1))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for n positions at least."""
    if len(_powers[0]) < n:
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        for k, base in enumerate((_BASE, inverse)):
            table = np.full(max(n, _SLICE + 1), base, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table, dtype=np.uint64)
    return _powers


def _hash_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and 64-bit hashes of the words of a text that begins and ends with white space."""
    data = np.frombuffer(text, np.uint8)
    space = _IS_SPACE[data]
    change = np.flatnonzero(space[1:] != space[:-1]) + 1
    start, end = change[::2], change[1::2]
    power, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * power[: len(data)], out=total[1:])
    return start, mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


def _pieces(text: bytes) -> Iterator[bytes]:
    """A long text in slices that end at white space."""
    at = 0
    while len(text) - at > 2 * _SLICE:
        found = re.compile(rb"[\x20\x09-\x0D]").search(text, at + _SLICE)
        if not found:
            break
        yield text[at : found.end()]
        at = found.end()
    yield text[at:]


def word_hashes(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The hashes of each text's words, in order; A-Z count as a-z, white space is SPACE."""
    group: list[bytes] = []
    size = 0
    for text in [*texts, None]:
        if group and (text is None or size + len(text) > _SLICE):
            start, hashes = _hash_words(b" " + b" ".join(group) + b" ")
            limits = np.searchsorted(start, np.cumsum([1, *(len(x) + 1 for x in group)]))
            yield from (hashes[a:b] for a, b in zip(limits[:-1], limits[1:]))
            group, size = [], 0
        if text is None:
            return
        if len(text) > _SLICE:
            yield np.concatenate([_hash_words(b" " + x + b" ")[1] for x in _pieces(text)])
        else:
            group.append(text)
            size += len(text)


def cut(df: DataFrame) -> DataFrame:
    """The same rows, written to the session's shared folder and read again.

    Later reads don't compute them anew, and the planner knows their real size.
    """
    path = new_folder(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(column: str = "text") -> Column:
    """A text column with null as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")
