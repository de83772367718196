"""Toxicity scores from a weighted grammar of clauses: insults, threats, targets, negation and reported speech."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableaudit.llm.common import SPACE, text_or_empty

#: Words of the grammar's transducers, as stems of four letters or more, or as whole words.
INSULTS = ("bastard", "clown", "cretin", "disgusting", "dumbass", "filth", "idiot", "imbecile", "loser", "moron", "pathetic",
           "scum", "stupid", "trash", "vermin", "worthless", "abschaum", "dummkopf", "vollidiot", "connard", "crétin", "salaud",
           "estúpid", "imbécil", "pendejo")
THREATS = ("kill", "murder", "strangle", "stab", "shoot", "destroy", "hurt", "töten", "umbringen", "tuer", "matar")
TARGETS = frozenset("you your yours u he she they them him her du dich dir ihr euch sie tu toi vous te ti usted ustedes ellos".split())
NEGATIONS = frozenset("not never no isn aren wasn don doesn didn without nicht kein keine nie pas jamais nunca".split())
REPORTS = frozenset("said says called calls wrote quoted reported according claimed sagte nannte disait appelait dijo llamó".split())
INTENT_WORDS = frozenset("will ll gonna going shall want werde will vais voy".split())

_WORD = re.compile(r"[^\W\d_]+")
_CLAUSE = re.compile(r"[.!?;:\n]+")
_HEAD = 4
#: The first letters of every word that is long enough to be a stem.
_HEADS = re.compile(r"([^\W\d_]{%d})[^\W\d_]*" % _HEAD)


#: What a word is to the grammar; all but the first two are only passed on between transducers.
INSULT, THREAT, TARGET, NEGATION, REPORT, INTENT, OTHER = SYMBOLS = ("insult", "threat", "target", "negation", "report", "intent", "other")
MATCHES = (INSULT, THREAT)
_CONTROLS = {word: symbol for words, symbol in ((TARGETS, TARGET), (INTENT_WORDS, INTENT), (REPORTS, REPORT), (NEGATIONS, NEGATION)) for word in words}


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer over SYMBOLS that starts in state 0.

    arcs: (state, symbol) to the next state, the symbol passed on and a factor for the
    odds of a match. ends: by state and kind of match, the factor at the end of a clause.
    """

    arcs: dict[tuple[int, str], tuple[int, str, float]]
    ends: dict[int, dict[str, float]]


def transducer(states: int, step: Callable[[int, str], tuple[int, str, float]], end: Callable[[int, str], float] = lambda s, m: 1.0) -> Transducer:
    """The transducer of so many states that a rule for its arcs, and one for its ends, describe."""
    return Transducer({(s, x): step(s, x) for s in range(states) for x in SYMBOLS}, {s: {m: end(s, m) for m in MATCHES} for s in range(states)})


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that does what `second` does with the output of `first`; only states that can be reached are kept."""
    number, arcs, ends = {(0, 0): 0}, {}, {}
    for pair in (reached := [(0, 0)]):
        for symbol in SYMBOLS:
            a, between, x = first.arcs[pair[0], symbol]
            b, out, y = second.arcs[pair[1], between]
            if (a, b) not in number:
                number[a, b] = len(number)
                reached.append((a, b))
            arcs[number[pair], symbol] = number[a, b], out, x * y
        ends[number[pair]] = {m: first.ends[pair[0]][m] * second.ends[pair[1]][m] for m in MATCHES}
    return Transducer(arcs, ends)


@dataclass
class Grammar:
    """Five weighted transducers, composed into one that reads a clause from left to right.

    terms: chance that a text with this stem is toxic. A negation reaches over the next
    `reach` words, reported speech to the end of its clause, and a target over the whole
    clause. A threat counts only with an intent before it and a target in its clause.
    """

    terms: dict[str, float]
    negated: float = 0.05
    reported: float = 0.5
    targeted: float = 1.5
    threat: float = 0.8
    reach: int = 3
    heads: frozenset = field(init=False)
    longest: int = field(init=False)
    steps: list[dict[str, tuple[int, str, float]]] = field(init=False)
    ends: list[dict[str, float]] = field(init=False)

    def __post_init__(self):
        self.heads = frozenset(t[:_HEAD] for t in (*self.terms, *THREATS))
        self.longest = max(map(len, self.terms), default=0)
        insults = transducer(1, lambda s, x: (s, x, 1.0))
        threats = transducer(2, lambda s, x: (1 if x == INTENT else s, OTHER if x == THREAT and not s else x, 1.0))
        negations = transducer(self.reach + 1, lambda s, x: (self.reach if x == NEGATION else max(s - 1, 0), x, self.negated if s and x in MATCHES else 1.0))
        reports = transducer(2, lambda s, x: (1 if x == REPORT else s, x, self.reported if s and x in MATCHES else 1.0))
        targets = transducer(2, lambda s, x: (1 if x == TARGET else s, x, 1.0), lambda s, m: self.targeted if s else float(m == INSULT))
        whole = reduce(compose, (insults, threats, negations, reports, targets))
        self.steps = [{x: whole.arcs[s, x] for x in SYMBOLS} for s in range(len(whole.ends))]
        self.ends = [whole.ends[s] for s in range(len(whole.ends))]

    def term(self, word: str) -> float:
        """The weight of the longest stem that the word starts with."""
        for n in range(min(len(word), self.longest), _HEAD - 1, -1):
            if word[:n] in self.terms:
                return self.terms[word[:n]]
        return 0.0

    def clause(self, words: list[str]) -> float:
        """The chance that a clause is toxic: that of its likeliest match."""
        state, found, steps, heads = 0, dict.fromkeys(MATCHES, 0.0), self.steps, self.heads
        for word in words:
            symbol, weight = _CONTROLS.get(word, OTHER), 0.0
            if word[:_HEAD] in heads and symbol == OTHER:
                weight = self.term(word)
                if weight:
                    symbol = INSULT
                elif word.startswith(THREATS):
                    symbol, weight = THREAT, self.threat
            state, match, factor = steps[state][symbol]
            if weight and match in found:
                found[match] = max(found[match], weight / (1 - weight) * factor)
        odds = max(found[m] * self.ends[state][m] for m in MATCHES)
        return odds / (1 + odds)

    def score(self, text: str) -> float:
        """The chance that any clause of a text is toxic."""
        text = text.lower()
        if self.heads.isdisjoint(_HEADS.findall(text)):
            return 0.0
        clean = 1.0
        for clause in _CLAUSE.split(text):
            if not self.heads.isdisjoint(_HEADS.findall(clause)):
                clean *= 1 - self.clause(_WORD.findall(clause))
        return 1 - clean


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def out() -> pa.RecordBatch:
        return pa.record_batch({"stem": pa.array([s for s, _ in counts], pa.string()), "toxic": pa.array([t for _, t in counts], pa.int32()), "n": pa.array(counts.values(), pa.int64())})

    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            for row in batch.slice(at, 256).to_pylist():
                stems = {w[:n] for w in set(_WORD.findall(row["text"].lower())) for n in range(_HEAD, min(len(w), 10) + 1)}
                counts.update((s, row["toxic"]) for s in stems)
            if len(counts) > 300_000:
                yield out()
                counts.clear()
    yield out()


def learn_grammar(docs: DataFrame, labels: DataFrame, label: str = "toxic", most_labels: int = 20_000) -> Grammar:
    """The grammar with insults learned from labels (doc_id, 0 or 1) besides the listed ones.

    Uses `most_labels` labelled texts at most, chosen by a hash of doc_id, and of texts
    that differ in case and white space at most one. A stem becomes a term if its texts
    are toxic more often than chance explains, given the number of stems tried, and in
    nine of ten cases at least.
    """
    chosen = labels.where(F.col(label).isin(0, 1)).select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("labelled_id"), "labelled_id", "toxic").limit(most_labels)
    rows = docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
    content = F.sha2(F.regexp_replace(F.lower("text"), SPACE + "+", ""), 256)
    rows = rows.select("text", "toxic", content.alias("content")).dropDuplicates(["content", "toxic"])
    stems = rows.select("text", "toxic").mapInArrow(_count_stems, "stem string, toxic int, n long")
    stems = stems.groupBy("stem").agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"), F.sum("n").alias("n")).where("n > 1")
    rate = F.col("bad") / F.col("n")
    share = min(max(chosen.agg(F.avg("toxic")).first()[0] or 0.5, 0.001), 0.9)
    gain = F.col("n") * (rate * F.log(rate / share) + F.when(rate < 1, (1 - rate) * F.log((1 - rate) / (1 - share))).otherwise(0))
    found = stems.where("bad >= 0.9 * n").withColumn("gain", gain).where(F.col("gain") > math.log(1e5)).collect()
    terms = dict.fromkeys(INSULTS, 0.9)
    for r in sorted(found, key=lambda r: (len(r["stem"]), r["stem"])):
        if not any(r["stem"][:n] in terms for n in range(_HEAD, len(r["stem"]))):
            terms[r["stem"]] = min(0.98, (r["bad"] + 1) / (r["n"] + 2))
    return Grammar(terms)


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """doc_id and score of every whole text, from 0 to 1; an empty or null text scores 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield pa.record_batch({"doc_id": part.column("doc_id"), "score": pa.array([grammar.score(t) for t in part.column("text").to_pylist()], pa.float64())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")).mapInArrow(run, "doc_id long, score double")
