import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tableaudit.llm import phrases

SCHEMA = "doc_id long, lang string, text string, phrase string, a string"


def plain_phrases(rows, least, top):
    """The same phrases by counting all runs of words in memory."""
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[k : k + n]) for n in range(1, 5) for k in range(len(words) - n + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    longest = Counter()
    for (lang, *words), a in frequent.items():
        for n in range(2, len(words)):
            for k in range(len(words) - n + 1):
                part = (lang, *words[k : k + n])
                longest[part] = max(longest[part], a)
    found = {}
    for (lang, *words), a in frequent.items():
        if 100 * longest[lang, *words] >= 80 * a:
            continue
        score, _, left, right = min((2_000_000 * a // (counts[lang, *words[:k]] + counts[lang, *words[k:]]), k, counts[lang, *words[:k]], counts[lang, *words[k:]])
                                    for k in range(1, len(words)))
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {(lang, rank, phrase.decode(), -a, left, right, total[lang], -score) for lang, rows in found.items()
            for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1)}


@pytest.mark.parametrize("range_runs", [50_000, 3])
def test_phrases_match_plain_counts(spark, odd_texts, range_runs, monkeypatch):
    monkeypatch.setattr(phrases, "_SLICE", 500)
    draw = random.Random(8)
    known = ["New York", "state of the art", "of the", "in the  end", "é ñ 漢字", "a\x01b c"]
    texts = [*odd_texts, *("".join(draw.choice([*known, *"abcdefg"]) + draw.choice([" ", " ", "\t", ", ", ".\n", "\r"]) for _ in range(60)) for _ in range(120))]
    rows = [(k, draw.choice(["en", "de", None]), t, "x", "y") for k, t in enumerate(texts)]
    found = phrases.mine_phrases(spark.createDataFrame(rows, SCHEMA), top=40, least=12, range_runs=range_runs).collect()
    expected = plain_phrases([(r[1], r[2]) for r in rows], 12, 40)
    assert len(expected) > 60 and len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_no_phrases_in_an_empty_table(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0


def listed(automaton):
    """Everything that an automaton reads, with its weight."""
    out = {}
    for n in range(len(automaton.arcs)):
        symbols, weights = automaton.paths(n)
        out |= {tuple(automaton.symbols[s] for s in path): w[-1] for path, w in zip(symbols, weights)}
    return out


def test_automata_add_up_and_come_apart():
    def counted(text):
        tokens = text.split()
        return phrases.count_runs(b"en", tokens, [np.ones(len(tokens) - n, bool) for n in range(3)])
    one, two = counted(b"a b a b"), counted(b"b a c")
    assert listed(one) == {(b"en",): 0, (b"en", b"a"): 2, (b"en", b"b"): 2, (b"en", b"a", b"b"): 2, (b"en", b"b", b"a"): 1,
                           (b"en", b"a", b"b", b"a"): 1, (b"en", b"b", b"a", b"b"): 1}
    both = phrases.unite([one, two])
    assert listed(both) == {p: listed(one).get(p, 0) + listed(two).get(p, 0) for p in listed(one) | listed(two)}
    assert listed(phrases.unite([one, two], 2)) == {p: n for p, n in listed(both).items() if n > 1 or len(p) == 1}
    parts = dict(phrases.split_ranges(both, [(b"en", b"a", b"c"), (b"en", b"b")]))
    assert {k: {p for p in listed(part) if len(p) > 2} for k, part in parts.items()} == {
        0: {(b"en", b"a", b"b"), (b"en", b"a", b"b", b"a")}, 1: {(b"en", b"a", b"c")}, 2: {p for p in listed(both) if p[1:2] == (b"b",) and len(p) > 2}}
    assert listed(parts[0])[b"en", b"a"] == listed(parts[1])[b"en", b"a"] == 3


def test_a_task_passes_phrases_on_before_it_holds_too_many(monkeypatch):
    draw = random.Random(3)
    texts = [" ".join(draw.choice("abcdefgh") for _ in range(300)) for _ in range(30)]
    batches = [pa.record_batch({"lang": ["en"], "text": [t]}) for t in texts]
    shared = SimpleNamespace(value=(np.full(1 << phrases._FILTER_BITS - 3, 255, np.uint8), {True: [(b"en", b"d")], False: []}))

    def counted():
        rows = [r for b in phrases._count_phrases(shared, 3)(iter(batches)) for r in b.to_pylist() if r["automaton"]]
        found = {}
        for forward, k in {(r["forward"], r["range"]) for r in rows}:
            own = [pa.record_batch({"automaton": [r["automaton"]]}) for r in rows if (r["forward"], r["range"]) == (forward, k)]
            for b in phrases._sum_ranges(2)((pa.scalar(forward), pa.scalar(k)), iter(own)):
                found |= {(r["phrase"], forward): (r["a"], tuple(r["parts"])) for r in b.to_pylist()}
        return len(rows), found

    pieces, whole = counted()
    monkeypatch.setattr(phrases, "_HELD_ARCS", 1000)
    more_pieces, same = counted()
    assert pieces == 3 and more_pieces > 9
    assert same == whole and len(whole) > 900
