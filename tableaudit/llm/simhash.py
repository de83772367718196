"""Near-duplicate detection by fingerprints whose bits vote over a text's word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tableaudit.llm.common import cut, text_or_empty
from tableaudit.llm.graph import connected_components

_SEED = 42
_ONE = np.uint64(1)


def fingerprint(text: bytes, size: int = 3) -> int:
    """64 bits, each set if it is set in over half the hashes of the text's runs of `size` words, repeats included.

    A-Z count as a-z; words are separated by white space. Fewer words are one run, and
    without words no bit is set.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(min(size, len(words)))))
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(_SEED)), np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def _print_batches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = part.column("text").cast(pa.large_binary()).to_pylist()
                prints = np.array([fingerprint(t, size) for t in texts], np.uint64)
                yield pa.record_batch({"doc_id": part.column("doc_id"), "print": pa.array(prints.view(np.int64))})
    return run


def trie_pairs(group: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (a, b) of the fingerprints of one group that differ in `distance` bits at most.

    Rows are sorted by group and fingerprint and differ from each other, so a node of the
    binary trie is a range of rows. Pairs of nodes go down bit by bit, all groups at
    once, from each root paired with itself. A pair whose paths part gains an error, and
    leaves when it has more than `distance`. Two single rows are compared at once.
    """
    edge = np.flatnonzero(np.diff(group, prepend=group[:1] - 1, append=group[-1:] + 1)) if len(group) else np.zeros(1, np.int64)
    nodes = np.stack([edge[:-1], edge[1:], edge[:-1], edge[1:], np.zeros(len(edge) - 1, np.int64)])
    found = [np.empty((2, 0), np.int64)]
    for bit in range(63, -2, -1):
        a, a_end, b, b_end, errors = nodes
        single = (a_end - a == 1) & (b_end - b == 1)
        near = single & (a != b) & (np.bitwise_count(prints[a] ^ prints[b]) <= distance)
        found.append(np.stack([a[near], b[near]]))
        a, a_end, b, b_end, errors = nodes[:, ~single]
        if bit < 0 or not len(a):
            break
        ones = np.concatenate([[0], np.cumsum(prints >> np.uint64(bit) & _ONE, dtype=np.int64)])
        a_mid, b_mid = a_end - ones[a_end] + ones[a], b_end - ones[b_end] + ones[b]
        apart = a != b
        nodes = np.concatenate([np.stack([a, a_mid, b, b_mid, errors]), np.stack([a_mid, a_end, b_mid, b_end, errors]),
                                np.stack([a, a_mid, b_mid, b_end, errors + 1]),
                                np.stack([a_mid, a_end, b, b_mid, errors + 1])[:, apart]], axis=1)
        nodes = nodes[:, (nodes[0] < nodes[1]) & (nodes[2] < nodes[3]) & (nodes[4] <= distance)]
    return tuple(np.concatenate(found, axis=1))


def _least_connected(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n rows the first row that the pairs (a, b) connect it to."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _link_batches(distance: int):
    def links(mask: np.ndarray, shared: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((prints, shared, mask))
        mask, shared, prints = mask[order], shared[order], prints[order]
        change = (mask[1:] != mask[:-1]) | (shared[1:] != shared[:-1])
        root = _least_connected(len(prints), *trie_pairs(np.concatenate([[0], np.cumsum(change)]), prints, distance))
        tied = np.flatnonzero(root != np.arange(len(root)))
        return pa.record_batch({"a": pa.array(prints[tied].view(np.int64)), "b": pa.array(prints[root[tied]].view(np.int64))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), np.int64)
        for batch in batches:
            held = np.concatenate([held, np.stack([batch.column(c).to_numpy() for c in ("mask", "shared", "print")])], axis=1)
            # the last group may go on in the next batch
            done = np.flatnonzero((held[:2] != held[:2, -1:]).any(axis=0))
            if len(done) > 20_000:
                yield links(*held[:, : done[-1] + 1].view(np.uint64))
                held = held[:, done[-1] + 1 :]
        if held.shape[1]:
            yield links(*held.view(np.uint64))
    return run


def _split_mask(mask: int, parts: int) -> list[int]:
    """The mask widened by each of `parts` shares of the bits that it leaves open."""
    free = [k for k in range(64) if not mask >> k & 1]
    return [mask | sum(1 << k for k in share) for share in (free[n::parts] for n in range(parts))]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def fingerprint_links(prints: DataFrame, distance: int = 2, crowd: int = 1000) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints `print` with at most `distance` different bits.

    Of distance + 1 shares of the bits, two such fingerprints have one in common. So
    every fingerprint stands below one node of each of distance + 1 tries, which begin
    with different shares, and tasks search the nodes apart from each other. A node with
    more than `crowd` fingerprints is split in the same way by the bits that are left;
    since fingerprints are distinct, few remain once most bits are shared. A node sends
    fewer links than it has fingerprints.
    """
    parts, spark = distance + 1, prints.sparkSession
    masks = {0: _split_mask(0, parts)}
    rows = prints.select("print", F.explode(F.array(*(F.lit(_signed(m)).cast("long") for m in masks[0]))).alias("mask"))
    links = None
    while True:
        rows = cut(rows.withColumn("shared", F.col("print").bitwiseAND(F.col("mask"))))
        sizes = cut(rows.groupBy("mask", "shared").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
        placed = rows.join(sizes.where(F.col("n") <= crowd), ["mask", "shared"]).select("mask", "shared", "print")
        found = cut(placed.repartition("mask", "shared").sortWithinPartitions("mask", "shared").mapInArrow(_link_batches(distance), "a long, b long"))
        links = found if links is None else links.unionByName(found)
        crowded = sizes.where(F.col("n") > crowd)
        if crowded.isEmpty():
            return links
        masks = {m: _split_mask(m, parts) for wider in masks.values() for m in wider}
        wider = spark.createDataFrame([(_signed(m), _signed(w)) for m, ws in masks.items() for w in ws], "mask long, wider long")
        rows = rows.join(crowded, ["mask", "shared"], "left_semi").join(F.broadcast(wider), "mask").select("print", F.col("wider").alias("mask"))


def similar_fingerprints(docs: DataFrame, size: int = 3, distance: int = 2, crowd: int = 1000) -> DataFrame:
    """Group documents whose fingerprints differ in `distance` bits at most, directly or through others.

    Returns doc_id, print (the fingerprint as a signed number) and component_id (the
    smallest doc_id of the group), one row per document. A null text is empty; texts
    without words have the fingerprint 0 and are linked like others. Rows without a
    doc_id are grouped too, but never name a group. `crowd` is 64 at least.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    prints = cut(texts.mapInArrow(_print_batches(size), "doc_id long, print long"))
    classes = cut(prints.groupBy("print").agg(F.min("doc_id").alias("first")))
    parts = connected_components(fingerprint_links(classes, distance, crowd)).withColumnRenamed("id", "print")
    rooted = cut(classes.join(parts, "print", "left").select("print", "first", F.coalesce("component", "print").alias("root")))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("print", "component_id")
    return prints.join(cut(named), "print").select("doc_id", "print", "component_id")
