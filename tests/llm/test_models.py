import math
import os
import random
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from tableaudit.llm import bpe, lm_score, mixing


def test_tokens_equal_those_of_the_public_encoder(documents, odd_texts):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    public = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(3)
    texts = [*odd_texts, "".join(draw.choice("aeioußé漢🙂 '\n") for _ in range(3000)), "abcdefghij" * 3000]
    rows = bpe.decode_ids(bpe.encode_texts(documents(texts), ranks), ranks).collect()
    assert [r["ids"] for r in rows] == [public.encode_ordinary(t or "") for t in texts]
    assert [bytes(r["decoded"]).decode() for r in rows] == [t or "" for t in texts]


def test_a_piece_that_is_a_token_is_not_merged_from_parts():
    # made-up vocabulary: no merge of two tokens makes "abc"
    ranks = {**{bytes([k]): k for k in range(256)}, b"abc": 256, b"x" * 70: 257, b"de": 258}
    public = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = ["abc", "abcde", "x" * 70, "x" * 71]
    assert [list(ids) for ids in bpe.Encoder(ranks)(texts)] == [public.encode_ordinary(t) for t in texts]


def test_scores_match_plain_counts(documents, odd_texts):
    texts = [*odd_texts, *["the cat sat on the mat", "the dog sat on the log"] * 30, "unseen words"]
    rows = lm_score.score_texts(documents(texts), F.col("doc_id") == len(texts)).collect()
    counts = {}
    for t in texts[:-1]:
        for w in [*(t or "").encode().lower().split(), b""]:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for r in rows:
        tokens = [*(texts[r["doc_id"] - 1] or "").encode().lower().split(), b""]
        base = sum(math.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in tokens)
        assert r["base_score"] == pytest.approx(base) and r["n_tokens"] == len(tokens)
        assert r["n_known"] == sum(w in counts for w in tokens)
    cat = next(r for r in rows if texts[r["doc_id"] - 1] == "the cat sat on the mat")
    assert cat["score"] > cat["base_score"]


@pytest.mark.parametrize("options", [{}, {"bucket_bytes": 1000}])
def test_scores_use_every_pair_of_the_training_texts(documents, odd_texts, options):
    draw = random.Random(4)
    texts = [*odd_texts, *(" ".join(f"w{int(draw.paretovariate(0.7))}" for _ in range(60)) for _ in range(80))]
    split = [[b"", *(t or "").encode().lower().split(), b""] for t in texts]
    words, pairs = Counter(), Counter()
    for tokens in split[:-20]:
        words.update(tokens[1:])
        pairs.update(zip(tokens, tokens[1:]))
    whole = sum(words.values()) + len(words) + 1
    rows = lm_score.score_texts(documents(texts), F.col("doc_id") > len(texts) - 20, **options).collect()
    assert len(rows) == len(texts)
    for r in rows:
        tokens = split[r["doc_id"] - 1]
        score = sum(math.log10((pairs[a, b] + lm_score.PRIOR * (words[b] + 1) / whole) / (words[a] + lm_score.PRIOR)) for a, b in zip(tokens, tokens[1:]))
        assert r["score"] == pytest.approx(score) and r["n_known"] == sum(w in words for w in tokens[1:])


def test_rows_that_share_an_id_are_scored_apart(documents):
    docs = documents(["a b a b", "b", None])
    rows = lm_score.score_texts(docs.withColumn("doc_id", F.when(F.col("doc_id") < 3, 1)), F.lit(False)).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"]) for r in rows) == [(0, 1), (1, 2), (1, 5)]
    assert lm_score.score_texts(docs.limit(0), F.lit(False)).count() == 0
    unseen = lm_score.score_texts(docs, F.lit(True)).collect()
    assert len(unseen) == 3 and {(r["n_known"], r["train_tokens"], r["base_score"]) for r in unseen} == {(0, 0, 0.0)}


def test_rates_meet_the_weights(documents, odd_texts):
    texts = ["the white whale went with two"] * 60 + ["käse über größe schön"] * 30 + list(odd_texts)
    docs = documents(texts)
    labelled = docs.where("doc_id <= 90").select("doc_id", F.when(F.col("doc_id") <= 60, "en").otherwise("de").alias("domain"))
    rows = mixing.mix_documents(docs, labelled, {"en": 0.5, "de": 0.5}).collect()
    sums = [sum(r["rate"] * r["n_tokens"] * r[p] for r in rows) for p in ("p0", "p1")]
    assert sums[0] == pytest.approx(sums[1], rel=0.01) and min(r["rate"] for r in rows) >= 0
    mixed = mixing.apply_mix(docs, labelled, {"en": 0.5, "de": 0.5})
    assert mixed.columns == docs.columns


def test_every_row_is_mixed_by_its_own_rate(documents):
    docs = documents(["the white whale went with two"] * 20 + ["käse über größe schön hier da"] * 20)
    labelled = docs.select("doc_id", F.when(F.col("doc_id") <= 20, "en").otherwise("de").alias("domain"))
    rows = docs.unionByName(docs).unionByName(docs.withColumn("doc_id", F.lit(None).cast("long")))
    mixed = mixing.apply_mix(rows, labelled, {"en": 0.5, "de": 0.5})
    copies = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    # rates are about 1, and a rounded one is 0, 1 or 2
    assert 100 <= sum(copies.values()) <= 140 and 20 <= copies.pop(None) <= 60 and max(copies.values()) <= 4


def test_mixing_without_documents_or_labels(documents, odd_texts):
    docs = documents(odd_texts)
    labelled = docs.select("doc_id", F.col("lang").alias("domain"))
    assert mixing.mix_documents(docs.limit(0), labelled, {"en": 1.0}).count() == 0
    rows = mixing.mix_documents(docs, labelled.limit(0), {"en": 1.0}).collect()
    assert len(rows) == len(odd_texts) and {(r["rate"], r["domain"], r["copies"]) for r in rows} == {(1.0, None, 1)}
    assert mixing.apply_mix(docs, labelled.limit(0), {"en": 1.0}).exceptAll(docs).isEmpty()
