"""Corpus jobs over a folder of input tables; each takes ``(spark, root)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellplan.llm.decontamination import contained_items
from cellplan.llm.language_id import fit_languages, identify_languages
from cellplan.llm.language_model import score_texts
from cellplan.llm.near_dedup import near_duplicates
from cellplan.llm.phrases import collocations
from cellplan.llm.quality import fit_importance, good_share, importance, resample
from cellplan.llm.sampling import fold
from cellplan.llm.sanitise import sanitise, span_digests
from cellplan.llm.scratch import stored
from cellplan.llm.sentencepiece import Vocabulary, encode_documents
from cellplan.llm.toxicity import fit_toxicity, score_toxicity


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Class of nearly equal texts for every document."""
    return near_duplicates(table(spark, root, "documents"))


def run_language_id(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = table(spark, root, "documents")
    model = fit_languages(docs.where(fold("doc_id", 4) != 2))
    return (identify_languages(docs, model)
            .select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score"))


def run_sentencepiece(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Length and digests of every document's ids and of the text that they decode to.

    model: a SentencePiece model file; by default piece_bpe_32k.model in the folder named by TOKENIZER_DIR.
    """
    vocabulary = Vocabulary.load(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    coded = encode_documents(table(spark, root, "documents"), vocabulary)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def run_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs = table(spark, root, "documents")
    model = fit_toxicity(docs, table(spark, root, "labels").where(fold("doc_id", 3) != 1))
    return (score_toxicity(docs, model)
            .select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")))


def select_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Weight of every document and whether it is selected, as many as the labels say are good."""
    weights = stored(importance(docs, fit_importance(docs, labels.where("quality = 1").select("doc_id"))))
    return resample(weights, good_share(labels))


def run_quality(spark: SparkSession, root: str) -> DataFrame:
    """Documents drawn by how much more likely their text is among good texts than among all."""
    return select_quality(table(spark, root, "documents"), table(spark, root, "labels"))


def run_decontamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents, one row per document and item."""
    return contained_items(table(spark, root, "documents"), table(spark, root, "benchmark"))


def run_language_model(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    return (score_texts(table(spark, root, "documents"), fold("doc_id", 7) != 2)
            .select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def run_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Phrases of two to four words that hold together best, ranked for each language."""
    return collocations(table(spark, root, "documents"))


def run_sanitised(spark: SparkSession, root: str) -> DataFrame:
    """Personal data and disclosing words of every document."""
    return span_digests(sanitise(table(spark, root, "documents")))
