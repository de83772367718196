"""Language-model scores: each bucket of texts is read by a backoff automaton of its own words and word pairs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableaudit.llm.common import cut, mix, text_or_empty, word_hashes

#: Tokens that every context is taken to have seen beforehand, dealt as words are without a context.
PRIOR = 300
_GOLD = np.uint64(0x9E3779B97F4A7C15)
#: Keys of words are odd, those of pairs even.
_WORD = np.uint64(1)
#: The token after a text's last word, and the context of its first.
_END = _WORD


@dataclass
class Grams:
    """The tokens of several texts: `state` is each token's place in `words`, `step` its place in `pairs`.

    pairs: sorted places a * len(words) + b of the word pairs that occur. Every text
    ends with the end token, so the token before a text's first is always the end.
    """

    length: np.ndarray
    words: np.ndarray
    state: np.ndarray
    pairs: np.ndarray
    step: np.ndarray

    @classmethod
    def read(cls, texts: list[bytes]) -> Grams:
        tokens = [np.append(w | _WORD, _END) for w in word_hashes(texts)]
        words, state = np.unique(np.concatenate(tokens), return_inverse=True)
        pairs, step = np.unique(np.roll(state, 1) * len(words) + state, return_inverse=True)
        return cls(np.array([len(t) for t in tokens]), words, state, pairs, step)

    def keys(self) -> np.ndarray:
        """What words, then pairs, are called in every bucket."""
        a, b = np.divmod(self.pairs, len(self.words))
        return np.concatenate([self.words, mix(self.words[a] * _GOLD + self.words[b]) & ~_WORD])

    def counts(self, trained: np.ndarray) -> np.ndarray:
        """How often words, then pairs, occur in the texts marked as trained."""
        used = np.repeat(trained, self.length)
        return np.concatenate([np.bincount(self.state[used], minlength=len(self.words)),
                               np.bincount(self.step[used], minlength=len(self.pairs))])


@dataclass
class Automaton:
    """A state per word, which stands for the context of that word, and one for the empty context.

    weights: log10 probability of the second word of each pair in the state of the
    first, where `arcs` says that the pair was seen. A state without an arc for the next
    word fails over to the empty context, which costs `fail` and then the word's `alone`.
    """

    alone: np.ndarray
    fail: np.ndarray
    arcs: np.ndarray
    weights: np.ndarray

    @classmethod
    def build(cls, grams: Grams, n: np.ndarray, whole: int) -> Automaton:
        """n: counts of words, then pairs, in all training texts; whole: what word counts plus one add up to."""
        single, double = np.split(n, [len(grams.words)])
        a, b = np.divmod(grams.pairs, len(grams.words))
        alone = np.log10((single + 1) / whole)
        return cls(alone, np.log10(PRIOR / (single + PRIOR)), double > 0,
                   np.log10((double + PRIOR * (single[b] + 1) / whole) / (single[a] + PRIOR)))

    def traverse(self, grams: Grams) -> np.ndarray:
        """The weight of every token from left to right; the state before a token is the word before it."""
        failed = self.fail[np.roll(grams.state, 1)] + self.alone[grams.state]
        return np.where(self.arcs[grams.step], self.weights[grams.step], failed)


_SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def _pack(*columns: np.ndarray) -> bytes:
    """Columns of 8-byte integers as compressed bytes: first the lowest byte of all values, then the next."""
    planes = np.concatenate([c.astype(np.uint64).view(np.uint8).reshape(-1, 8).T for c in columns])
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, columns: int, n: int) -> list[np.ndarray]:
    planes = np.frombuffer(pa.decompress(data, 8 * columns * n, "zstd", asbytes=True), np.uint8).reshape(columns, 8, n)
    return [np.ascontiguousarray(p.T).view(np.uint64)[:, 0] for p in planes]


def _fill_buckets(bucket_bytes: int):
    """One row per bucket of texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held, size = TaskContext.get().partitionId() << 32, [], 0

        def filled() -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(pa.Table.from_batches(held).combine_chunks())
            return pa.record_batch({"bucket": [bucket], "size": [size], "data": [sink.getvalue().to_pybytes()]})

        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                held.append(batch.slice(at, 64))
                size += held[-1].nbytes
                if size >= bucket_bytes:
                    yield filled()
                    bucket, held, size = bucket + 1, [], 0
        if held:
            yield filled()
    return run


def _open_bucket(data: bytes) -> tuple[pa.Table, Grams]:
    docs = pa.ipc.open_stream(data).read_all()
    return docs, Grams.read(docs.column("text").cast(pa.large_binary()).to_pylist())


def _deal_counts(parts: int):
    """The sorted keys of each bucket and their counts in it, a row for every range of keys."""
    limits = np.array([(k << 64) // parts for k in range(1, parts)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                docs, grams = _open_bucket(batch.column("data")[at].as_py())
                keys, n = grams.keys(), grams.counts(docs.column("trained").to_numpy())
                order = np.argsort(keys)
                keys, n = keys[order], n[order]
                cuts = [0, *np.searchsorted(keys, limits), len(keys)]
                some = [(p, i, j) for p, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])) if i < j]
                yield pa.record_batch({
                    "bucket": pa.array([batch.column("bucket")[at].as_py()] * len(some), pa.int64()), "part": pa.array([p for p, _, _ in some], pa.int64()),
                    "n": pa.array([j - i for _, i, j in some], pa.int64()),
                    "data": pa.array([_pack(np.diff(keys[i:j], prepend=np.uint64(0)), n[i:j]) for _, i, j in some], pa.binary())})
    return run


def _add_counts(dealt: pa.Table) -> pa.Table:
    """For every bucket the counts of its keys in all buckets; the first row also has the tokens and distinct words."""
    size = dealt.column("n").to_numpy()
    sent = [_unpack(data, 2, n) for data, n in zip(dealt.column("data").to_pylist(), size)]
    keys, place = np.unique(np.concatenate([np.cumsum(k, dtype=np.uint64) for k, _ in sent]), return_inverse=True)
    total = np.bincount(place, np.concatenate([n for _, n in sent])).astype(np.int64)
    words = total[(keys & _WORD == _WORD) & (total > 0)]
    first = np.arange(len(size)) == 0
    return pa.table({"bucket": dealt.column("bucket"), "part": dealt.column("part"), "n": size,
                     "data": pa.array([_pack(t) for t in np.split(total[place], np.cumsum(size)[:-1])], pa.binary()),
                     "tokens": first * words.sum(), "words": first * len(words)})


def _score_bucket(tokens: int, words: int):
    def run(bucket: pa.Table, counts: pa.Table) -> pa.Table:
        docs, grams = _open_bucket(bucket.column("data")[0].as_py())
        counts = counts.sort_by("part")
        n = np.empty(len(grams.words) + len(grams.pairs), np.int64)
        n[np.argsort(grams.keys())] = np.concatenate([_unpack(d, 1, k)[0] for d, k in zip(counts.column("data").to_pylist(), counts.column("n").to_pylist())])
        automaton = Automaton.build(grams, n, tokens + words + 1)
        start = np.cumsum(grams.length) - grams.length
        known = (n[: len(grams.words)] > 0).astype(np.int64)
        return pa.table({"doc_id": docs.column("doc_id"), "n_tokens": grams.length, "n_known": np.add.reduceat(known[grams.state], start),
                         "base_score": np.add.reduceat(automaton.alone[grams.state], start),
                         "score": np.add.reduceat(automaton.traverse(grams), start)})
    return run


def score_texts(docs: DataFrame, held_out: Column, bucket_bytes: int = 16_000_000) -> DataFrame:
    """Score every whole text with a model of the texts for which held_out is false.

    The model has all words and all pairs of words of those texts. A context counts as
    if it had seen PRIOR more tokens, dealt as words are without a context; words are
    smoothed by adding one.

    Returns a row for every row of docs, repeated ones too: doc_id, n_tokens, n_known
    (tokens that the model has seen), train_tokens, base_score (from words alone) and
    score (with contexts), as log10 probabilities. A null text is empty and consists of
    its end.

    Texts are stored in buckets of about `bucket_bytes`. A bucket sends each of its words
    and pairs once, with its own count, to the part that adds up this range of keys, and
    gets the counts in all buckets back. From these it builds the automaton that reads
    its texts. So the data sent grow with the texts, a frequent pair costs no more than
    an entry per bucket, and no task holds more than one bucket or part. Words and pairs
    are known by hashes of 63 bits.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"), (~F.coalesce(held_out, F.lit(False))).alias("trained"))
    buckets = cut(rows.mapInArrow(_fill_buckets(bucket_bytes), "bucket long, size long, data binary"))
    parts = (buckets.agg(F.sum("size")).first()[0] or 0) // bucket_bytes + 1
    dealt = buckets.select("bucket", "data").mapInArrow(_deal_counts(parts), "bucket long, part long, n long, data binary")
    counts = cut(dealt.groupBy("part").applyInArrow(_add_counts, "bucket long, part long, n long, data binary, tokens long, words long"))
    tokens, words = counts.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    own = counts.select("bucket", "part", "n", "data").groupBy("bucket")
    scored = buckets.select("bucket", "data").groupBy("bucket").cogroup(own).applyInArrow(_score_bucket(tokens, words), _SCORES)
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))
