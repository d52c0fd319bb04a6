"""Toxicity scores from boosted trees over a few dense features of a text, calibrated by isotonic regression.

Features count insults, insults close to a second-person pronoun, capitals, punctuation and letters replaced by signs.
The lexicon starts from a few common insults and grows by the words that mark toxic texts in the training sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellplan.llm.scratch import stored
from cellplan.llm.texts import slices, word_hashes

INSULTS = ("idiot", "moron", "stupid", "dumb", "loser", "scum", "trash", "pathetic", "worthless", "disgusting")
#: Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = ("you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
                 "tu", "toi", "ton", "vous", "votre", "tú", "te", "usted", "ustedes")
NEAR = 5  # words

_bytes = np.arange(256)
_UPPER = (_bytes >= 65) & (_bytes <= 90)
_LETTER = _UPPER | (_bytes >= 97) & (_bytes <= 122)
_MARK = np.isin(_bytes, np.frombuffer(b"!?.,;:\"'#$%&*+-/=@^_|~", np.uint8))
_STAND_IN = np.isin(_bytes, np.frombuffer(b"013457@$*!", np.uint8))


@dataclass(frozen=True)
class ToxicityModel:
    """Insults as word hashes; without trees every text gets the constant score."""

    lexicon: np.ndarray
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    constant: float


def _among(words: np.ndarray, some: np.ndarray) -> np.ndarray:
    if not len(some):
        return np.zeros(len(words), bool)
    return some[np.minimum(np.searchsorted(some, words), len(some) - 1)] == words


def features(texts: list[str | None], lexicon: np.ndarray) -> np.ndarray:
    """One row of features per text; a null text has the values of an empty one, all 0."""
    out = []
    pronouns = np.sort(word_hashes([" ".join(SECOND_PERSON)])[0])
    for begin, end in slices(texts):
        words, bounds = word_hashes(texts[begin:end])
        totals = lambda flags, at: np.diff(np.concatenate(([0], np.cumsum(flags)))[at])
        insult, second = _among(words, lexicon), np.flatnonzero(_among(words, pronouns))
        row = np.repeat(np.arange(end - begin), np.diff(bounds))
        where = np.flatnonzero(insult)
        near = np.zeros(len(words), bool)
        if len(second) and len(where):
            at = np.searchsorted(second, where)
            for other in (second[np.maximum(at - 1, 0)], second[np.minimum(at, len(second) - 1)]):
                near[where] |= (np.abs(other - where) <= NEAR) & (row[other] == row[where])
        kinds = np.unique(np.stack([row[where].astype(np.uint64), words[where]]), axis=1)[0].astype(int)
        parts = [(t or "").encode("utf-8", "replace") for t in texts[begin:end]]
        data = np.frombuffer(b"  ".join(parts) + b"  ", np.uint8)
        edges = np.concatenate(([0], np.cumsum([len(p) + 2 for p in parts])))
        letter = _LETTER[data]
        hidden = np.zeros(len(data), bool)
        hidden[1:-1] = letter[:-2] & _STAND_IN[data[1:-1]] & letter[2:]
        size, chars = np.maximum(np.diff(bounds), 1), np.maximum(np.diff(edges) - 2, 1)
        hits = totals(insult, bounds)
        out.append(np.column_stack([
            100 * hits / size, np.log1p(hits), np.bincount(kinds, minlength=end - begin), 100 * totals(near, bounds) / size,
            totals(_UPPER[data], edges) / np.maximum(totals(letter, edges), 1), totals(_MARK[data], edges) / chars,
            totals(data == 33, edges) / chars, 100 * totals(hidden, edges) / size]))
    return np.concatenate(out).astype(float) if out else np.zeros((0, 8))


def _with_features(docs: DataFrame, lexicon: np.ndarray, kept: list[str]) -> DataFrame:
    """Columns kept and features of docs with a column text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = features(batch.column("text").to_pylist(), lexicon)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), lists], [*kept, "features"])

    types = dict(docs.dtypes)
    schema = ", ".join([*(f"{c} {types[c]}" for c in kept), "features array<double>"])
    return docs.select(*kept, "text").mapInArrow(run, schema).withColumn("features", array_to_vector("features"))


def _marking_words(sample: DataFrame, most: int = 200) -> np.ndarray:
    """Hashes of words that occur in at least 3 toxic texts and 10 times as often there as in others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, toxic = batch.column("text").to_pylist(), np.array(batch.column("label").to_pylist(), bool)
            for begin, end in slices(texts):
                words, bounds = word_hashes(texts[begin:end])
                for flag in (False, True):
                    own = [np.unique(words[bounds[k]:bounds[k + 1]]) for k in range(end - begin) if toxic[begin + k] == flag]
                    if own:
                        word, count = np.unique(np.concatenate(own), return_counts=True)
                        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(count * flag), pa.array(count * (not flag))],
                                                         ["word", "toxic", "other"])

    n = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(n) < 2:
        return np.empty(0, np.uint64)
    lift = ((F.sum("toxic") + 0.5) / (n[1.0] + 1)) / ((F.sum("other") + 0.5) / (n[0.0] + 1))
    found = (sample.mapInArrow(run, "word long, toxic long, other long").groupBy("word").agg(F.sum("toxic").alias("n"), lift.alias("lift"))
             .where("n >= 3 and lift >= 10").orderBy(F.desc(F.col("lift") * F.sqrt("n")), "word").limit(most).collect())
    return np.array([r["word"] for r in found], np.int64).view(np.uint64)


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", most: int = 12_000) -> ToxicityModel:
    """Fit on a repeatable sample of about ``most`` labelled documents; rows without a label are left out."""
    known = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("key"), F.col(label).cast("double").alias("label"))
    part = most / max(known.count(), 1)
    chosen = known.where(F.pmod(F.xxhash64("key", F.lit("sample")), F.lit(1 << 30)) < part * (1 << 30))
    sample = stored(docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text")).join(F.broadcast(chosen), "key"))
    means = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    own = _marking_words(sample.select("text", "label"))
    lexicon = np.unique(np.concatenate([word_hashes([" ".join(INSULTS)])[0], own]))
    if len(means) < 2:
        return ToxicityModel(lexicon, None, None, next(iter(means), 0.0))
    rows = stored(_with_features(sample, lexicon, ["key", "label"]))
    # Trees and calibration see different halves, so that the calibration is not misled by what the trees remember.
    half = F.pmod(F.xxhash64("key", F.lit("half")), F.lit(2))
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=1).fit(rows.where(half == 0).coalesce(1))
    margins = trees.transform(rows.where(half == 1)).select("label", vector_to_array("probability")[1].alias("margin"))
    calibration = IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="score").fit(margins)
    return ToxicityModel(lexicon, trees, calibration, 0.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key and score, the probability from 0 to 1 that it is toxic; null counts as empty."""
    if model.trees is None:
        return docs.select(key, F.lit(model.constant).alias("score"))
    rows = _with_features(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), model.lexicon, ["key"])
    scored = model.calibration.transform(model.trees.transform(rows).select("key", vector_to_array("probability")[1].alias("margin")))
    return scored.select(F.col("key").alias(key), F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))
