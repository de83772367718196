"""Near-duplicate detection: fast similarity sketches, banding and exact verification."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableaudit.llm.common import cut, mix, text_or_empty, word_hashes
from tableaudit.llm.graph import connected_components

_GOLD = np.uint64(0x9E3779B97F4A7C15)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `size` words; of the whole text if it has fewer words."""
    if not len(words):
        return words
    n = min(size, len(words))
    out = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        out = out * _GOLD + words[k : len(words) - n + 1 + k]
    return np.unique(mix(out))


def similarity_sketches(sets: list[np.ndarray], width: int) -> np.ndarray:
    """One row of `width` coordinates per non-empty set; two sets agree in a share close to their Jaccard similarity.

    In turn i every element is hashed to a bin and a value, and each bin keeps its
    least i + value. A set leaves as soon as all its bins are filled, after about
    width * log(width) placements. From turn `width` on, all elements go to the one
    bin that the turn names, so that twice `width` turns fill every set's bins. An
    agreeing coordinate stems from one common element, and the bins depend on each
    other less than with a single hash, so the share concentrates as sharply as with
    independent hash functions.
    """
    out = np.full((len(sets), width), _EMPTY)
    length = np.array([len(s) for s in sets], np.int64)
    open_rows = np.arange(len(sets))
    row = np.repeat(open_rows, length)
    items = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    flat = out.reshape(-1)
    for turn in range(2 * width):
        if not len(items):
            break
        h = mix(items + np.uint64((turn + 1) * int(_GOLD) & int(_EMPTY)))
        place = (h >> np.uint64(32)) % np.uint64(width) if turn < width else np.uint64(turn - width)
        value = (np.uint64(turn) << np.uint64(32)) | (h & np.uint64(0xFFFFFFFF))
        np.minimum.at(flat, row * width + place.astype(np.int64), value)
        left = (out[open_rows] == _EMPTY).any(axis=1)
        if not left.all():
            items = items[np.repeat(left, length[open_rows])]
            open_rows = open_rows[left]
            row = np.repeat(open_rows, length[open_rows])
    return out


def band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """One key per band of each sketch: equal where all coordinates of the band are."""
    parts = sketches.reshape(len(sketches), bands, -1)
    key = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2])
    for k in range(parts.shape[2]):
        key = mix(key * _GOLD + parts[:, :, k])
    return key.view(np.int64)


def _texts(batch: pa.RecordBatch, column: str) -> list[bytes]:
    return batch.column(column).cast(pa.large_binary()).to_pylist()


def _sketch_batches(size: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sets = [shingle_set(w, size) for w in word_hashes(_texts(part, "text"))]
                keys = np.zeros((len(sets), bands), np.int64)
                full = [k for k, s in enumerate(sets) if len(s)]
                keys[full] = band_keys(similarity_sketches([sets[k] for k in full], bands * rows), bands)
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set_key": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]),
                    "bands": pa.FixedSizeListArray.from_arrays(pa.array(keys.reshape(-1)), bands).cast(pa.list_(pa.int64())),
                })
    return run


def links_within(ids: np.ndarray, sets: list[np.ndarray], side: np.ndarray, label: np.ndarray,
                 percent: int) -> Iterator[tuple[int, int]]:
    """Links (id, smallest id) of the sets of one cell that are similar, directly or through others.

    Sets of side 0 are compared with each other; those of side 2 with those of
    side 1. Sets with equal labels are already connected and not compared.
    """
    part = np.arange(len(sets))
    _, code = np.unique(np.concatenate(sets), return_inverse=True)
    length = np.array([len(s) for s in sets])
    start = np.cumsum(length) - length
    seen = np.zeros(code.max() + 1, bool)
    for k in np.flatnonzero(side != 1):
        other = (side == 1 if side[k] == 2 else np.arange(len(sets)) < k) & (label != label[k])
        other &= (100 * length >= percent * length[k]) & (100 * length[k] >= percent * length)
        if not other.any():
            continue
        own = code[start[k] : start[k] + length[k]]
        seen[own] = True
        common = np.add.reduceat(seen[code], start, dtype=np.int64)
        seen[own] = False
        similar = np.flatnonzero(other & (100 * common >= percent * (length + length[k] - common)))
        for j in similar:
            if label[j] != label[k]:
                part[part == part[j]] = part[k]
                label[label == label[j]] = label[k]
    for k in np.unique(part[np.bincount(part, minlength=len(part))[part] > 1]):
        members = ids[part == k]
        least = members.min()
        yield from ((int(i), int(least)) for i in members if i != least)


def _verify_batches(size: int, percent: int):
    def links(cell: list[dict]) -> list[tuple[int, int]]:
        sets = [shingle_set(w, size) for w in word_hashes([r["text"].encode() for r in cell])]
        ids, side, label = (np.array([r[c] for r in cell]) for c in ("id", "side", "label"))
        return list(links_within(ids, sets, side, label, percent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell: list[dict] = []
        for batch in batches:
            found = []
            for at in range(0, batch.num_rows, 64):
                for row in batch.slice(at, 64).to_pylist():
                    if cell and cell[0]["cell"] != row["cell"]:
                        found += links(cell)
                        cell = []
                    cell.append(row)
            yield _pairs(found)
        if cell:
            yield _pairs(links(cell))
    return run


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def _verified(texts: DataFrame, places: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) found in the cells; places: id, cell, side, label."""
    rows = texts.join(places, "id").select("cell", "id", "side", "label", "text")
    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(_verify_batches(size, percent), "a long, b long")


def _bucket_links(reps: DataFrame) -> DataFrame:
    """Each text's links to the smallest id of its buckets; a bucket is a band key that several texts share."""
    rows = reps.select("id", F.explode("bands").alias("bucket"))
    hubs = cut(rows.groupBy("bucket").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket", "hub"))
    return rows.join(hubs, "bucket").where("id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, bands: int = 40, rows: int = 6,
                    cell_docs: int = 100, cell_shingles: int = 400_000) -> DataFrame:
    """Group documents whose sets of word shingles are similar, directly or through others.

    1. A sketch of bands * rows coordinates per document. Documents with the same
       set become one text, so a group of copies of any size costs one row from here on.
    2. Texts that share the key of a band belong to one candidate group. A pair at
       the limit of 80 percent misses all 40 bands of 6 with a chance of 5 in a million.
    3. Candidate groups are verified on full shingle sets, in cells of about
       `cell_docs` texts and `cell_shingles` shingles, whatever the group's size. A
       group of several cells also sends four of its texts to every cell, which ties
       the cells together; texts that are then still apart from the group's largest
       part are compared with every text of the group, in cells again. So no pair is
       skipped unless its texts are already connected, and no cell emits more links
       than it has texts.

    Words are runs without SPACE, A-Z in lower case. A text with fewer words than a
    shingle is one shingle; an empty or null text has none and is linked with nothing.
    Returns doc_id, n_shingles, component_id (the smallest doc_id of the group) and
    kept (whether that is the row's own). Rows without a doc_id, or alone, are kept.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    sketches = cut(texts.mapInArrow(_sketch_batches(shingle_words, bands, rows),
                                    "doc_id long, n_shingles long, set_key binary, bands array<long>"))
    some = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = cut(some.groupBy("set_key").agg(F.min("doc_id").alias("id")))
    reps = some.join(classes.select("id"), F.col("doc_id") == F.col("id"), "left_semi").select(
        F.col("doc_id").alias("id"), "bands")
    groups = cut(connected_components(_bucket_links(reps)).withColumnRenamed("component", "group"))
    joined = cut(_similar_texts(texts, sketches, groups, shingle_words, percent, cell_docs, cell_shingles))

    members = sketches.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left")
    first = F.when(F.col("n_shingles") > 0, F.coalesce("component", "id")).otherwise(F.col("doc_id"))
    return members.join(joined, "id", "left").select(
        "doc_id", "n_shingles", first.alias("component_id"),
        F.coalesce(F.col("doc_id") == first, F.lit(True)).alias("kept"))


def _similar_texts(texts: DataFrame, sketches: DataFrame, groups: DataFrame, size: int, percent: int,
                 cell_docs: int, cell_shingles: int) -> DataFrame:
    """id and component of the texts that are similar to another of their candidate group."""
    sized = groups.join(sketches.select(F.col("doc_id").alias("id"), "n_shingles"), "id")
    ties = [F.min_by("id", F.xxhash64("id", F.lit(k))).alias(f"tie{k}") for k in range(4)]
    totals = cut(sized.groupBy("group").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / cell_docs), F.ceil(F.sum("n_shingles") / cell_shingles)).alias("cells"), *ties))
    placed = cut(groups.join(totals.select("group", "cells"), "group").select(
        "id", "group", "cells", F.expr("pmod(xxhash64(id), cells)").alias("cell")))
    found = cut(texts.withColumnRenamed("doc_id", "id").join(placed.select("id"), "id"))

    several = totals.where("cells > 1")
    guests = several.select(F.explode(F.array_distinct(F.array(*(f"tie{k}" for k in range(4))))).alias("id"), "group",
                            F.sequence(F.lit(0).cast("long"), F.col("cells") - 1).alias("cell")).withColumn("cell", F.explode("cell"))
    places = placed.select("id", "group", "cell").unionByName(guests).distinct().select(
        "id", F.xxhash64("group", "cell").alias("cell"), F.lit(0).alias("side"), F.col("id").alias("label"))
    links = cut(_verified(found, places, size, percent))
    if several.isEmpty():
        return links.toDF("id", "component")
    large = placed.where("cells > 1").select("id")
    done = links.join(large, links["a"] == large["id"], "left_anti").toDF("id", "component")
    links = links.join(large, links["a"] == large["id"], "left_semi")

    parts = cut(connected_components(links))
    state = cut(placed.where("cells > 1").join(parts, "id", "left").withColumn("label", F.coalesce("component", "id")))
    main = cut(state.groupBy("group", "label").count().groupBy("group").agg(F.max_by("label", "count").alias("main")))
    apart = cut(state.join(main, "group").where("label != main").drop("main"))
    if apart.isEmpty():
        return done.unionByName(parts)
    slots = cut(apart.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / cell_docs).alias("slots")))
    hosts = state.join(slots, "group").select("id", "group", "label", "cell", F.lit(1).alias("side"),
                                              F.explode(F.expr("sequence(0L, slots - 1)")).alias("slot"))
    guests = apart.join(slots, "group").select("id", "group", "label", F.explode(F.expr("sequence(0L, cells - 1)")).alias("cell"),
                                               F.lit(2).alias("side"), F.expr("pmod(xxhash64(id), slots)").alias("slot"))
    places = hosts.unionByName(guests).select("id", F.xxhash64("group", "cell", "slot").alias("cell"), "side", "label")
    return done.unionByName(connected_components(links.unionByName(_verified(found, places, size, percent))))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The documents without the near duplicates of one with a smaller doc_id; options as in near_duplicates."""
    gone = near_duplicates(docs, **options).where("not kept").select(F.col("doc_id").alias("gone_id"))
    return docs.join(gone, docs["doc_id"] == gone["gone_id"], "left_anti")
