import random

import numpy as np
from pyspark.sql import functions as F

from tableaudit.llm import exact_dedup, near_dedup
from tableaudit.llm.common import word_hashes
from tableaudit.llm.graph import connected_components


def test_word_hashes_ignore_case_and_kind_of_space():
    a, b, c = word_hashes([b"The cat\x0bSat", b"the  CAT sat ", b"x" * 10 + b" " + b"y z " * 400_000])
    assert (a == b).all() and len(c) == 800_001


def test_sketches_agree_in_the_share_of_the_similarity():
    values = np.random.default_rng(1).integers(0, 2**63, 1500).astype(np.uint64)
    first, second = values[:1200], values[300:]
    a, b, tiny = near_dedup.similarity_sketches([first, second, values[:1]], 4000)
    assert abs((a == b).mean() - 900 / 1500) < 0.04
    assert not (tiny == np.uint64(2**64 - 1)).any()


def test_components_of_a_chain_and_a_star(spark):
    pairs = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 120)] + [(7, 7), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()))
    assert found == {**{k: 0 for k in range(31)}, **{k: 100 for k in range(100, 120)}}


def _components(texts, size):
    sets = {}
    for k, t in texts.items():
        w = (t or "").lower().split()
        sets[k] = {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    label = {k: k for k in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {k: new if v == old else v for k, v in label.items()}
    return label


def test_near_duplicates_match_brute_force_over_several_cells(spark, documents, odd_texts):
    draw = random.Random(5)
    base = [f"w{draw.randrange(500)}" for _ in range(60)]
    texts = list(odd_texts)
    for _ in range(40):
        words = list(base)
        for _ in range(draw.randrange(1, 6)):
            words[draw.randrange(60)] = f"v{draw.randrange(500)}"
        texts.append(" ".join(words))
    docs = documents(texts)
    expected = _components(dict(enumerate(texts, 1)), 2)
    rows = near_dedup.near_duplicates(docs, shingle_words=2, cell_docs=8).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == expected
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_exact_duplicates_with_any_digest(spark, documents, odd_texts):
    docs = documents([*odd_texts, "a b", "ab", "a  b", "ba"])
    rows = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert rows[1] == (3, 3) and rows[5] == (4, 2) and rows[10] == rows[11] == rows[12] == (12, 3) and rows[13] == (13, 1)
    weak = exact_dedup.exact_duplicates(docs, digest=lambda c: F.substring(F.sha2(c, 256), 1, 1))
    assert rows == {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in weak.collect()}
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == 7
    again = exact_dedup.drop_exact_duplicates(docs.unionByName(docs).unionByName(docs.withColumn("doc_id", F.lit(None).cast("long"))))
    assert sorted(again.collect()) == sorted(kept.collect())
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0
