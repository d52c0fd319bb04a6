"""From raw documents to token ids: language, quality, near duplicates, benchmark passages, encoding.

Each stage takes ``(spark, docs, root)``, works on all documents that the stage before it kept, and returns a DataFrame.
All but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellplan.llm.decontamination import contained_items
from cellplan.llm.jobs import table
from cellplan.llm.language_id import UNKNOWN, fit_languages, identify_languages
from cellplan.llm.near_dedup import near_duplicates
from cellplan.llm.quality import fit_importance, importance, weight_cut
from cellplan.llm.scratch import stored
from cellplan.llm.sentencepiece import Vocabulary, encode_documents


def _only(docs: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    return docs.join(keys.select("doc_id"), "doc_id", how).select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a letter and those in no learned language."""
    found = identify_languages(docs, fit_languages(docs))
    return _only(docs, found.where((F.col("lang_pred") == UNKNOWN) | ~F.col("familiar") | (F.col("score") < 0.35)), "left_anti")


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose importance weight is like that of bad texts, however many there are."""
    labels = table(spark, root, "labels")
    weights = stored(importance(docs, fit_importance(docs, labels.where("quality = 1").select("doc_id"))))
    cut = weight_cut(weights, labels)
    return docs if cut is None else _only(docs, weights.where(F.col("log_weight") < cut), "left_anti")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates."""
    return _only(docs, near_duplicates(docs).where("doc_id != class_id"), "left_anti")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item. One of under five words, such as "yes", drops only documents of exactly its words."""
    return _only(docs, contained_items(docs, table(spark, root, "benchmark"), inside_from=5), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document and the text that they decode to."""
    return encode_documents(docs, Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_passages),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under root, each written to the shared scratch folder before the next."""
    docs = table(spark, root, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)
