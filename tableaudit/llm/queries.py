"""The corpus operators applied to the tables of a data folder, one function per query."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.llm import bpe, chat, exact_dedup, lm_score, mixing, near_dedup, phrases, pii, quality, secret_scan, simhash, toxicity
from tableaudit.llm.common import read


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share four fifths of their word pairs, grouped directly or through others."""
    return near_dedup.near_duplicates(read(spark, folder, "documents"), shingle_words=2)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the risk-controlled rules keep it."""
    out = quality.judge_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def vocabulary_path(folder: str | None = None) -> str:
    """The multilingual byte-level vocabulary in the tokenizer folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token counts of every document and digests of its ids and of the bytes decoded from them."""
    coded = bpe.decode_ids(bpe.encode_texts(docs, ranks), ranks)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with the multilingual vocabulary and decoded again."""
    return token_digests(read(spark, folder, "documents"), bpe.read_ranks(vocabulary_path()))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Conversations formatted and read back: digests of their turns and of what a model learns to write."""
    chats = chat.format_chats(turns).withColumn("turns", chat.read_turns(F.col("formatted")))
    learned = chat.unescape(F.array_join(F.transform(F.filter("segments", lambda s: s["learned"]), lambda s: s["text"]), ""))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    chats = chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                         learned.alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"), "valid")
    return chats.select("conv_id", "n_turns", "turns_sha256", F.length("learned").cast("long").alias("loss_chars"),
                        F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars", "valid")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the three basic kinds and the places of all."""
    docs = read(spark, folder, "documents")
    findings, _ = secret_scan.scan_versions(docs)
    found = secret_scan.findings_by_document(docs, findings)
    basic = ("assign", "access", "hex")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, basic), F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of those with the same text but for white space."""
    out = exact_dedup.exact_duplicates(read(spark, folder, "documents"))
    return out.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


#: Target shares of the tokens of each domain; low-quality text has none.
DOMAIN_WEIGHTS = {"en": 0.58, "de": 0.15, "fr": 0.15, "es": 0.12}


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and domain of the labelled documents: the language, or "low" where the quality is."""
    named = docs.select("doc_id", "lang").join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
    return named.select("doc_id", F.when(F.col("quality") == 1, F.col("lang")).otherwise("low").alias("domain"))


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use every document so that languages meet their shares of the tokens."""
    docs = read(spark, folder, "documents")
    return mixing.mix_documents(docs, labelled_domains(docs, read(spark, folder, "labels")), DOMAIN_WEIGHTS)


def texts_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates for personal data; the key is the session's setting spark.tableaudit.pii.key."""
    return pii.replace_personal_data(read(spark, folder, "documents"), spark.conf.get("spark.tableaudit.pii.key", "sample key"))


def _in_part(parts: int, part: int) -> Column:
    """Whether a document's id falls into one part of `parts`, by the checksum of its decimal form."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    scored = lm_score.score_texts(read(spark, folder, "documents"), _in_part(7, 2))
    return scored.select("doc_id", _in_part(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a grammar learned from four fifths of the labels."""
    docs = read(spark, folder, "documents")
    grammar = toxicity.learn_grammar(docs, read(spark, folder, "labels").where(~_in_part(5, 0)))
    scored = toxicity.score_toxicity(docs, grammar)
    return scored.select("doc_id", _in_part(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of up to four words that hold together best in each language."""
    return phrases.mine_phrases(read(spark, folder, "documents"))


def similar_fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose fingerprints differ in two bits at most, grouped directly or through others."""
    found = simhash.similar_fingerprints(read(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
