import random

import numpy as np
import pytest
import xxhash

from tableaudit.llm import simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(3, len(words))
    hashes = [xxhash.xxh64(b" ".join(words[k : k + size]), seed=42).intdigest() for k in range(len(words) - size + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance=2):
    """The smallest place that each fingerprint is connected to, by comparing all."""
    least = list(range(len(prints)))
    for _ in prints:
        for a, p in enumerate(prints):
            for b, q in enumerate(prints):
                if (p ^ q).bit_count() <= distance:
                    least[a] = min(least[a], least[b])
    return least


def test_groups_match_a_comparison_of_all_pairs(spark, documents, odd_texts):
    draw = random.Random(5)
    base = [f"w{draw.randrange(500)}" for _ in range(400)]
    texts = [*odd_texts, *(" ".join(base[:k] + [f"v{k}"] + base[k + 1 :]) for k in range(0, 400, 10)), " ".join(base), "A b C d", "a B c D"]
    rows = simhash.similar_fingerprints(documents(texts)).collect()
    assert len(rows) == len(texts)
    prints = [plain_fingerprint(t) for t in texts]
    found = {r["doc_id"]: r for r in rows}
    assert [found[k]["print"] % (1 << 64) for k in range(1, len(texts) + 1)] == prints
    assert [found[k]["component_id"] - 1 for k in range(1, len(texts) + 1)] == components(prints)
    assert simhash.similar_fingerprints(documents([])).count() == 0


@pytest.mark.parametrize("distance", [0, 2, 3])
def test_the_trie_finds_exactly_the_near_pairs(distance):
    draw = np.random.default_rng(6)
    rows = set()
    for group in range(6):
        for _ in range(4):
            centre = int(draw.integers(1 << 63))
            rows |= {(group, centre ^ sum(1 << int(b) for b in draw.choice(64, draw.integers(4), replace=False))) for _ in range(30)}
    rows = sorted(rows)
    group, prints = np.array([g for g, _ in rows]), np.array([p for _, p in rows], np.uint64)
    a, b = simhash.trie_pairs(group, prints, distance)
    expected = {(i, j) for j in range(len(rows)) for i in range(j) if group[i] == group[j] and (rows[i][1] ^ rows[j][1]).bit_count() <= distance}
    assert len(a) == len(expected) and {tuple(sorted(p)) for p in zip(a.tolist(), b.tolist())} == expected


def test_crowded_nodes_are_split_without_losing_links(spark):
    draw = random.Random(7)
    prints = {draw.getrandbits(64) for _ in range(200)}
    for centre in list(prints)[:3]:
        prints |= {centre ^ sum(1 << b for b in draw.sample(range(30), draw.randrange(6))) for _ in range(150)}
    prints = sorted(prints)
    rows = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "print long")
    links = simhash.fingerprint_links(rows, crowd=64).collect()
    place = {p: k for k, p in enumerate(prints)}
    label = simhash._least_connected(len(prints), *(np.array([place[r[c] % (1 << 64)] for r in links], np.int64) for c in ("a", "b")))
    assert label.tolist() == components(prints)
