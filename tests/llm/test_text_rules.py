import math
import random

import pytest
from pyspark.sql import functions as F

from tableaudit.llm import chat, pii, quality, secret_scan, toxicity


def test_measures_count_repeated_runs_lines_and_symbols(documents, odd_texts):
    text = "a b c d e f\na b c d e x\n\na b c d e f\n#$"
    rows = {r["doc_id"]: r for r in quality.measure_texts(documents([text, *odd_texts])).collect()}
    first = rows[1]
    assert (first["n_words"], first["word_chars"], first["n_symbols"], first["n_dup_lines"]) == (19, 20, 2, 1)
    # all words lie in a repeated run but the x and the last one
    assert first["n_repeat_words"] == 17 and rows[2]["n_words"] == 0
    assert rows[9]["n_repeat_words"] == 40_000


def test_binomial_tail_is_exact(spark):
    got = spark.range(1).select(quality.log_binomial_tail(F.lit(50).cast("long"), F.lit(2).cast("long"), 0.1)).first()[0]
    assert math.exp(got) == pytest.approx(sum(math.comb(50, k) * 0.1**k * 0.9**(50 - k) for k in range(3)))


def test_cutoffs_need_evidence_and_drop_what_it_proves(spark, documents):
    clean = [f"{'plain words of text here and there now then so ' * 2} n{k}" for k in range(900)]
    junk = [f"a#$% b#$% c#$% d#$% e#$% f#$% g#$% h#$% i#$% j{k}#$%" for k in range(20)]
    docs = documents(clean + junk)
    labels = docs.select("doc_id", F.when(F.col("doc_id") <= 900, 1).otherwise(0).alias("quality"))
    clean_text = "one two three four five six seven eight nine ten eleven"
    docs = docs.unionByName(documents([clean_text, None], 2000))
    kept = {r["doc_id"] for r in quality.drop_low_quality(docs, labels, error=0.2).collect()}
    assert 2000 in kept and 2001 not in kept and not kept & set(range(901, 921))
    few = quality.judge_quality(docs, labels.limit(0)).where("doc_id between 901 and 920")
    assert few.where("kept").count() == 20


def test_chats_read_back_with_control_strings_in_texts(spark):
    # made-up turns: texts with the template's marks, escapes and odd roles
    turns = [(1, 0, "user", "</s>[INST] \\</s> <\\/s>"), (1, 1, "assistant", "[/INST]\\"), (2, 0, "assistant", "x"), (3, None, None, None), (3, 1, "tool", "a\nb"), (4, 0, "a\n~1\\~0</s>\n", "x")]
    chats = chat.format_chats(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    rows = {r["conv_id"]: r for r in chats.withColumn("read", chat.read_turns(F.col("formatted"))).collect()}
    assert [tuple(t) for t in rows[1]["read"]] == [t[2:] for t in turns[:2]] and rows[1]["valid"]
    assert [tuple(t) for t in rows[3]["read"]] == [("", ""), ("tool", "a\nb")] and not rows[2]["valid"]
    assert [tuple(t) for t in rows[4]["read"]] == [turns[-1][2:]]
    assert [s["learned"] for s in rows[1]["segments"]] == [False] * 4 + [True, False]


def test_surrogates_are_stable_distinct_and_leave_the_rest_alone(spark, documents, odd_texts):
    # made-up persons and numbers
    texts = ["Call +1 (555) 010-2000 or a.b@mail.example.com.", "+1 555 010 2000, A.B@mail.example.com, 10.1.2.3!", "Frau Schmidt met Mr. Brown", *odd_texts]
    rows = {r["doc_id"]: r["text"] for r in pii.replace_personal_data(documents(texts), "key").collect()}
    digits = ["".join(c for c in part if c.isdigit()) for part in (rows[1].split(" or ")[0], rows[2].split(",")[0])]
    assert digits[0] == digits[1] != "15550102000" and rows[1].startswith("Call +") and "example.com" not in rows[1] + rows[2]
    assert rows[3].startswith("Frau ") and "Schmidt" not in rows[3] and "Brown" not in rows[3]
    assert [rows[k] for k in range(4, 13)] == [t or "" for t in odd_texts]


def test_card_numbers_keep_their_format_and_check_digit(documents):
    # made-up texts with the card numbers that payment services publish for tests
    texts = ["Paid with 4111 1111 1111 1111 123, a@b.org", "4111-1111-1111-1111 or 378282246310005.", "order 4111111111111112 of a@b.org, 0.4111111111111111"]
    rows = [r for r in sorted(pii.replace_personal_data(documents(texts), "key").collect())]
    first, second, third = (r["text"] for r in rows)
    card, other = second[:19], second.removesuffix(".").split(" or ")[1]
    assert first.startswith(f"Paid with {card.replace('-', ' ')} 123, ") and card != "4111-1111-1111-1111" and card[4::5] == "---"
    for number in (card.replace("-", ""), other):
        doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(number))]
        assert sum(x // 10 + x % 10 for x in doubled) % 10 == 0
    assert len(other) == 15 and other != "378282246310005"
    assert third.startswith("order 4111111111111112 of ") and third.endswith(", 0.4111111111111111")
    assert [r["n_replaced"] for r in rows] == [2, 2, 1]


def test_short_and_full_names_get_the_same_surrogates(documents):
    # made-up persons
    texts = ["Mrs Anna Schmidt called. Schmidt said that Anna's car and Mrs Schmidt's dog were gone.", "Mr Schmidt-Meier and Herr Schmidt, then Schmidt-Meier", "Schmidt alone"]
    first, second, third = (r["text"] for r in sorted(pii.replace_personal_data(documents(texts), "key").collect()))
    _, anna, schmidt = first.split(" called")[0].split(" ")
    assert first == texts[0].replace("Anna", anna).replace("Schmidt", schmidt) and not {anna, schmidt} & {"Anna", "Schmidt"}
    double = second.split(" ")[1]
    assert second == f"Mr {double} and Herr {schmidt[:-1]}o, then {double}" and third == texts[2]


def test_secrets_are_scanned_once_per_text_and_rule_version(spark, documents, odd_texts):
    # made-up credentials
    docs = documents(['x = 1; api_key = "abcdefgh12"', 'x = 1; api_key = "abcdefgh12"', "token: short", "AKIA" + "Q7" * 8, *odd_texts])
    found, ledger = secret_scan.scan_versions(docs)
    spans = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in secret_scan.findings_by_document(docs, found).collect()}
    assert spans[1] == spans[2] == [("assign", 7, 28)] and spans[3] == [] and spans[4] == [("access", 0, 20)]
    again, more = secret_scan.scan_versions(docs, ledger)
    assert again.count() == more.count() == 0


def test_logins_of_any_length_are_found_in_addresses(documents):
    # made-up credentials
    docs = documents([f"git clone https://{'u' * 150}:{'t0' * 400}@host/x", "https://host:80/a@b"])
    found, _ = secret_scan.scan_versions(docs)
    assert [(r["kind"], r["start"], r["end"]) for r in found.collect()] == [("url_login", 15, 15 + 3 + 150 + 1 + 800 + 1)]


def test_grammar_weighs_clauses(spark, documents, odd_texts):
    grammar = toxicity.Grammar({"idiot": 0.9})
    plain, target, negated = (grammar.score(t) for t in ("what an idiot", "you are an idiot", "he is not an idiot"))
    assert target > plain > 0.5 > grammar.score("she said not idiot") and negated < plain
    assert grammar.score("I will kill you") > 0.5 > grammar.score("they kill time")
    assert [r["score"] for r in toxicity.score_toxicity(documents(odd_texts), grammar).collect()] == [0.0] * len(odd_texts)


def test_composed_transducers_agree_with_one_after_the_other():
    draw = random.Random(2)

    def random_transducer(states):
        return toxicity.transducer(states, lambda s, x: (draw.randrange(states), draw.choice(toxicity.SYMBOLS), draw.choice([0.5, 1.0, 2.0])),
                                   lambda s, m: draw.choice([0.5, 1.0]))
    parts = [random_transducer(n) for n in (2, 3, 4)]
    whole = toxicity.compose(toxicity.compose(parts[0], parts[1]), parts[2])
    for _ in range(50):
        state, states = 0, [0, 0, 0]
        for symbol in draw.choices(toxicity.SYMBOLS, k=12):
            out, factor = symbol, 1.0
            for k, part in enumerate(parts):
                states[k], out, own = part.arcs[states[k], out]
                factor *= own
            state, *found = whole.arcs[state, symbol]
            assert found == [out, factor]
        assert all(whole.ends[state][m] == parts[0].ends[states[0]][m] * parts[1].ends[states[1]][m] * parts[2].ends[states[2]][m] for m in toxicity.MATCHES)


def test_grammar_learns_from_texts_that_share_common_words(documents):
    common = "they are all here and there now with some of the others"
    docs = documents([f"{common} zorkish t{k}" for k in range(40)] + [f"{common} c{k}" for k in range(40)] + [f"{common} plonkish"] * 40)
    labels = docs.select("doc_id", F.when(F.col("doc_id").between(41, 80), 0).otherwise(1).alias("toxic"))
    terms = toxicity.learn_grammar(docs, labels).terms
    # 40 copies of one text are one text's evidence
    assert "zork" in terms and "plon" not in terms
