"""Phrases whose words occur together more often than apart, counted with weighted acyclic automata."""

from __future__ import annotations

import pickle
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tableaudit.llm.common import cut, mix, text_or_empty, word_hashes

#: Characters that no phrase goes across.
BREAKS = b".,;:!?\n\x0b\x0c\r"
_TABLE = bytes.maketrans(bytes(range(65, 91)) + BREAKS, bytes(range(97, 123)) + b"." * len(BREAKS))
_BREAK = next(word_hashes([b"."]))[0]
_GOLD = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of text that are looked at together; a passage without a break may be longer.
_SLICE = 1 << 20
#: Automata that a task holds before it unites them.
_HELD = 40
#: Arcs, of 24 bytes, that it holds before it does so; if half as many are left, it passes them on.
_HELD_ARCS = 8_000_000
#: Size of the table of frequent runs: 16 MB, however many runs there are.
_FILTER_BITS = 27

#: A language and the first words of a phrase.
Path = tuple[bytes, ...]
#: Comes after every word.
_LAST_WORD = b"\xff"


@dataclass
class Automaton:
    """A weighted acyclic automaton that reads a language and then up to longest words, in order or from a phrase's end.

    arcs[n] holds three rows: the state before, the symbol and the weight of each arc that
    reads the n-th symbol; the arc's place is the state behind it. Arcs are sorted, and so are
    symbols, so all that begins alike stands together. An arc's weight is the count of what
    has been read up to it.
    """

    symbols: list[bytes]
    arcs: list[np.ndarray]

    @property
    def size(self) -> int:
        return sum(a.shape[1] for a in self.arcs)

    def paths(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of every path of n + 1 symbols, and the weights along it."""
        symbols, weights, state = [], [], np.arange(self.arcs[n].shape[1])
        for before, symbol, weight in reversed(self.arcs[: n + 1]):
            symbols.append(symbol[state])
            weights.append(weight[state])
            state = before[state]
        return np.array(symbols[::-1]).T, np.array(weights[::-1]).T


def _summed_arcs(before: np.ndarray, symbol: np.ndarray, weight: np.ndarray, symbols: int, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Arcs in order, equal ones added up, without those below `least`; and the place of each given arc among them or -1."""
    place = np.full(len(before), -1)
    given = np.flatnonzero(before >= 0)
    if not len(given):
        return np.empty((3, 0), np.int64), place
    keys, at = np.unique(before[given] * symbols + symbol[given], return_inverse=True)
    total = np.zeros(len(keys), np.int64)
    np.add.at(total, at, weight[given])
    stays = total >= least
    place[given] = np.where(stays, np.cumsum(stays) - 1, -1)[at]
    return np.stack([*np.divmod(keys, symbols), total])[:, stays], place


def count_runs(lang: bytes, tokens: list[bytes], wanted: list[np.ndarray]) -> Automaton:
    """The automaton of a text: wanted[n] tells where runs of n + 1 words begin that are to be counted."""
    symbols = sorted({lang, *compress(tokens, wanted[0].tolist())})
    code = {s: k for k, s in enumerate(symbols)}
    codes = np.fromiter(map(code.get, tokens, repeat(0)), np.int64, len(tokens))
    arcs, state = [np.array([[0], [code[lang]], [0]])], np.zeros(len(tokens), np.int64)
    for n, begins in enumerate(wanted):
        at = np.flatnonzero(begins)
        found, place = _summed_arcs(state[at], codes[at + n], np.ones(len(at), np.int64), len(symbols))
        state[at] = place
        arcs.append(found)
    return Automaton(symbols, arcs)


def unite(automata: list[Automaton], least: int = 0) -> Automaton:
    """One automaton that reads what any of them reads, weights added up.

    What is below `least` is left out, and with it all that begins so and can't weigh more.
    """
    symbols = sorted(set().union(*(a.symbols for a in automata)))
    code = {s: k for k, s in enumerate(symbols)}
    codes = [np.array([code[s] for s in a.symbols], np.int64) for a in automata]
    places, arcs = [np.zeros(1, np.int64)] * len(automata), []
    for n in range(len(automata[0].arcs)):
        parts = [np.stack([place[a.arcs[n][0]], own[a.arcs[n][1]], a.arcs[n][2]]) for a, own, place in zip(automata, codes, places)]
        found, place = _summed_arcs(*np.concatenate(parts, axis=1), len(symbols), least if n else 0)
        places = np.split(place, np.cumsum([p.shape[1] for p in parts])[:-1])
        arcs.append(found)
    return Automaton(symbols, arcs)


def unite_all(automata: Iterator[Automaton], least: int) -> Automaton:
    """The same for any number of automata, of which a few are held at once."""
    held, size, limit = [], 0, _HELD_ARCS
    for automaton in automata:
        held.append(automaton)
        size += automaton.size
        if size > limit:
            held = [unite(held)]
            size = held[0].size
            limit = max(_HELD_ARCS, 2 * size)
    return unite(held, least)


def split_ranges(automaton: Automaton, limits: list[Path]) -> Iterator[tuple[int, Automaton]]:
    """The automaton in parts, one for each range of paths between `limits` of a language and up to two words.

    A first word whose phrases are dealt to several ranges goes to all of them, with its weight.
    """
    symbols, (langs, firsts, seconds, *more) = automaton.symbols, automaton.arcs
    paths = [(symbols[langs[1, a]], symbols[b]) for a, b in firsts[:2].T.tolist()]
    low = np.array([bisect_right(limits, p) for p in paths], np.int64)
    high = np.array([bisect_right(limits, (*p, _LAST_WORD)) for p in paths], np.int64)
    place = low[seconds[0]]
    for k in np.flatnonzero(place < high[seconds[0]]).tolist():
        place[k] = bisect_right(limits, (*paths[seconds[0, k]], symbols[seconds[1, k]]))
    places = [place]
    for arcs in more:
        places.append(places[-1][arcs[0]])
    for k in range(low.min(initial=0), high.max(initial=-1) + 1):
        parts, start = [langs], 0
        for n, arcs in enumerate(automaton.arcs[1:]):
            a, b = (np.searchsorted(high, k), np.searchsorted(low, k, "right")) if not n else np.searchsorted(places[n - 1], [k, k + 1])
            parts.append(arcs[:, a:b] - np.array([[start], [0], [0]]))
            start = a
        if parts[1].shape[1]:
            used, codes = np.unique(np.concatenate([p[1] for p in parts]), return_inverse=True)
            own = np.split(codes, np.cumsum([p.shape[1] for p in parts])[:-1])
            yield k, Automaton([symbols[s] for s in used], [np.stack([p[0], c, p[2]]) for p, c in zip(parts, own)])


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, bytes]]:
    """Languages and their texts in lower case, many at a time, with a full stop between blanks for every break."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            texts = defaultdict(list)
            for lang, text in zip(*(part.column(c).cast(pa.large_binary()).to_pylist() for c in ("lang", "text"))):
                texts[lang].append(text.translate(_TABLE).replace(b".", b" . "))
            for lang, found in texts.items():
                joined, start = b" . ".join(found), 0
                while len(joined) - start > 2 * _SLICE:
                    end = joined.find(b" . ", start + _SLICE)
                    if end < 0:
                        break
                    yield lang, joined[start:end]
                    start = end
                yield lang, joined[start:]


def _run_keys(lang: bytes, words: np.ndarray, size: int) -> np.ndarray:
    """One key for each run of `size` words of a language."""
    key = np.full(max(0, len(words) - size + 1), xxh64_intdigest(lang, size), np.uint64)
    for k in range(size):
        key = key * _GOLD + words[k : k + len(key)]
    return mix(key)


def _listed(frequent: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys >> np.uint64(64 - _FILTER_BITS)
    return (frequent[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _frequent_runs(frequent: np.ndarray, lang: bytes, words: np.ndarray, known: int) -> list[np.ndarray]:
    """Where runs of one word, of two and so on may be frequent, by the table of frequent runs of up to `known` words.

    The last item is about runs of known + 1 words, of which only the parts are known.
    """
    alive = [words != _BREAK]
    for size in range(1, known + 1):
        at = np.flatnonzero(alive[-1])
        alive[-1][at] = _listed(frequent, _run_keys(lang, words, size)[at])
        alive.append(alive[-1][:-1] & alive[-1][1:])
    return alive


def _count_keys(shared, size: int):
    """Keys of the runs of `size` words whose shorter runs are frequent, with their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(parts: list[np.ndarray]) -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(parts), return_counts=True)
            return pa.record_batch({"key": pa.array(keys.view(np.int64)), "n": pa.array(n)})

        frequent = shared.value
        parts, held = [np.empty(0, np.uint64)], 0
        for lang, text in _passages(batches):
            words = next(word_hashes([text]))
            parts.append(_run_keys(lang, words, size)[_frequent_runs(frequent, lang, words, size - 1)[-1][: max(0, len(words) - size + 1)]])
            held += len(parts[-1])
            if held > 4_000_000:
                yield counted(parts)
                parts, held = [np.empty(0, np.uint64)], 0
        yield counted(parts)
    return run


def _frequent_table(texts: DataFrame, least: int, longest: int) -> tuple[np.ndarray, int]:
    """A table with a bit for every run of up to `longest` words found `least` times, and the number of such runs.

    Runs are known by 64-bit keys, of which the first bits name the place. A run that is
    frequent always has its bit; another one may share it, which costs time only.
    """
    context = texts.sparkSession.sparkContext
    table, total = np.zeros(1 << _FILTER_BITS - 3, np.uint8), 0
    for size in range(1, longest + 1):
        counts = texts.mapInArrow(_count_keys(context.broadcast(table), size), "key long, n long")
        slot = F.shiftrightunsigned("key", 64 - _FILTER_BITS) + 1  # the bitmap functions count from 1
        bits = counts.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least).groupBy(F.bitmap_bucket_number(slot).alias("at")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"), F.count(F.lit(1)).alias("n"))
        table = table.copy()
        for row in bits.toLocalIterator():
            part = np.frombuffer(row["bits"], np.uint8)
            table[(row["at"] - 1) * len(part) :][: len(part)] |= part
            total += row["n"]
    return table, total


_COUNTED = "forward boolean, range long, automaton binary, lang string, n long"


def _count_phrases(shared, longest: int):
    """A task's phrases as automata, for each direction and range of paths; and the words of each language.

    What a task holds is bounded: a range gets several automata from one with many phrases.
    """
    schema = pa.schema([("forward", pa.bool_()), ("range", pa.int64()), ("automaton", pa.binary()), ("lang", pa.string()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, limits = shared.value
        automata: dict[bool, list[Automaton]] = {True: [], False: []}
        total: Counter = Counter()
        size = 0

        def parts() -> Iterator[pa.RecordBatch]:
            for forward, found in automata.items():
                for k, part in split_ranges(unite(found), limits[forward]) if found else ():
                    yield pa.RecordBatch.from_pylist([{"forward": forward, "range": k, "automaton": pickle.dumps(part)}], schema)

        for lang, text in _passages(batches):
            words, tokens = next(word_hashes([text])), text.split()
            total[lang] += int((words != _BREAK).sum())
            wanted = _frequent_runs(frequent, lang, words, longest)[:longest]
            automata[True].append(count_runs(lang, tokens, wanted))
            automata[False].append(count_runs(lang, tokens[::-1], [w[::-1] for w in wanted]))
            size += automata[True][-1].size + automata[False][-1].size
            if len(automata[True]) > _HELD or size > _HELD_ARCS:
                automata = {forward: [unite(found)] for forward, found in automata.items()}
                size = sum(found[0].size for found in automata.values())
                if size > _HELD_ARCS // 2:
                    yield from parts()
                    automata, size = {True: [], False: []}, 0
        yield pa.RecordBatch.from_pylist([{"lang": lang.decode(), "n": n} for lang, n in total.items()], schema)
        yield from parts()
    return run


_PHRASE = "lang string, phrase string, forward boolean, a long, parts array<long>"


def _sum_ranges(least: int):
    """Every phrase of a range, with its count and the counts of its beginnings (or ends)."""
    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forward = key[0].as_py()
        whole = unite_all((pickle.loads(a.as_py()) for b in batches for a in b.column("automaton")), least)
        text = [s.decode() for s in whole.symbols]
        for n in range(2, len(whole.arcs)):
            symbols, weights = whole.paths(n)
            for at in range(0, len(symbols), 10_000):
                paths = symbols[at : at + 10_000]
                found = paths[:, 1:] if forward else paths[:, :0:-1]
                parts = weights[at : at + 10_000, 1:n]
                yield pa.record_batch({
                    "lang": pa.array([text[k] for k in paths[:, 0]]), "phrase": pa.array([" ".join(text[k] for k in p) for p in found.tolist()]),
                    "forward": pa.array([forward] * len(paths)), "a": pa.array(weights[at : at + 10_000, n]),
                    "parts": pa.FixedSizeListArray.from_arrays(pa.array(parts.reshape(-1)), n - 1).cast(pa.list_(pa.int64()))})
    return run


def _range_limits(texts: DataFrame, ranges: int, sample: int = 2000) -> dict[bool, list[Path]]:
    """Paths that divide those of all phrases into about equal ranges, by passages of `sample` texts at most; for each direction."""
    start = F.pmod(F.xxhash64("key"), F.greatest(F.char_length("text"), F.lit(1))).cast("int") + 1
    rows = texts.select("lang", F.substring("text", start, F.lit(200)).alias("text"), F.xxhash64("key").alias("draw")).orderBy("draw").limit(sample).collect()
    pairs = set()
    for row in rows:
        for piece in row["text"].encode().translate(_TABLE).split(b"."):
            words = piece.split()
            pairs |= {(row["lang"].encode(), *pair) for pair in zip(words, words[1:])}

    def divided(paths: list[Path]) -> list[Path]:
        return sorted({paths[k * len(paths) // ranges] for k in range(1, ranges)}) if paths else []

    return {True: divided(sorted(pairs)), False: divided(sorted((lang, b, a) for lang, a, b in pairs))}


def count_phrases(docs: DataFrame, least: int = 30, longest: int = 4, range_runs: int = 50_000) -> DataFrame:
    """Phrases of two to `longest` words found `least` times in their language: lang, phrase, a, n, heads, tails.

    a: occurrences, overlapping ones too; n: all words of the language; heads and tails:
    occurrences of the phrase's first and last one, two, ... words.

    1. Runs of one word, then of two and more are counted by their keys, leaving out those
       with an infrequent part. The frequent ones are noted in a table of fixed size.
    2. Every task counts the runs in the table by their words and builds weighted automata
       from them, passage by passage, one for the words in order and one from the end.
    3. The automata are cut into ranges of paths. Each range's are united and their weights added up. On the way to a phrase
       one passes its beginnings, or its ends, so their counts are at hand.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), text_or_empty().alias("text"), F.col("doc_id").alias("key"))
    table, frequent = _frequent_table(texts.select("lang", "text"), least, longest)
    limits = _range_limits(texts, frequent // range_runs + 1)
    shared = docs.sparkSession.sparkContext.broadcast((table, limits))
    counted = cut(texts.select("lang", "text").mapInArrow(_count_phrases(shared, longest), _COUNTED))
    total = counted.where("lang is not null").groupBy("lang").agg(F.sum("n").alias("n"))
    found = counted.where("range is not null").select("forward", "range", "automaton").groupBy("forward", "range").applyInArrow(_sum_ranges(least), _PHRASE)
    return found.groupBy("lang", "phrase").agg(
        F.max("a").alias("a"), F.max(F.when(F.col("forward"), F.col("parts"))).alias("heads"),
        F.max(F.when(~F.col("forward"), F.col("parts"))).alias("tails")).join(total, "lang")


def mine_phrases(docs: DataFrame, top: int = 2000, least: int = 30, longest: int = 4, inside: int = 80, **options) -> DataFrame:
    """The `top` phrases of each language that hold together best: lang, rank, phrase, a, l, r, n, score.

    docs: doc_id, lang, text. A-Z count as a-z; phrases don't cross BREAKS; a null text is
    empty, a null language is "und".

    A phrase of a occurrences is cut in two where its parts, of l and r occurrences,
    belong together least: where 2,000,000 * a / (l + r), rounded down, is smallest (of
    several such places at the first). That is its score. A phrase is left out if
    `inside` percent of its occurrences or more are inside one longer phrase.
    """
    found = cut(count_phrases(docs, least, longest, **options))
    words = F.split("phrase", " ")
    cuts = F.expr("""transform(sequence(1, size(heads)), k -> struct(
        cast(a as decimal(20, 0)) * 2000000 div (heads[k - 1] + tails[size(tails) - k]) as score, k, heads[k - 1] as l, tails[size(tails) - k] as r))""")
    scored = found.select("lang", "phrase", "a", "n", F.array_min(cuts).alias("cut"))
    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), n -> transform(sequence(1, size(words) - n + 1), k -> array_join(slice(words, k, n), ' '))))")
    longer = found.withColumn("words", words).where(F.size("words") > 2).select("lang", "a", F.explode(inner).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    scored = scored.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < inside * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score"))
