"""From raw documents to training tokens: filter, deduplicate, mix and encode a corpus.

``run(spark, folder)`` applies STAGES in order to the documents table of a folder.
Each stage's result is written as Parquet to the session's shared folder and read
again, so a lost executor costs at most the stage that was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableaudit.llm import bpe, exact_dedup, mixing, near_dedup, quality
from tableaudit.llm.common import read
from tableaudit.llm.queries import DOMAIN_WEIGHTS, labelled_domains, vocabulary_path
from tableaudit.session import new_folder


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.drop_low_quality(docs, read(spark, folder, "labels"))


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_dissimilar_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: four fifths of the runs of five words in common."""
    return near_dedup.drop_near_duplicates(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn so that the languages' tokens meet their weights."""
    return mixing.apply_mix(docs, labelled_domains(docs, read(spark, folder, "labels")), DOMAIN_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document that is left."""
    return bpe.encode_texts(docs, bpe.read_ranks(vocabulary_path()))


STAGES = [
    ("quality rules", keep_good_texts),
    ("exact duplicates", keep_distinct_texts),
    ("near duplicates", keep_dissimilar_texts),
    ("domain mix", mix_domains),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of the documents that pass all stages: doc_id, ids."""
    docs = read(spark, folder, "documents")
    out = new_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
    return docs
