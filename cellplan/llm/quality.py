"""Quality selection by importance resampling.

Two generative models of hashed word n-grams are counted: one of good texts, one of all texts. A document's weight is the
log ratio of its probabilities under both. Adding Gumbel noise to the weights and keeping the highest sums draws
documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellplan.llm.sampling import balanced_sample
from cellplan.llm.texts import TOKENS, mix, slices, word_hashes

BUCKETS = 1 << 14


def ngram_buckets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all single tokens and pairs of the texts, and the text of each.

    Tokens keep case and punctuation. Pairs of equal tokens share a bucket, as what is repeated matters less than that.
    """
    tokens, bounds = word_hashes(texts, TOKENS, lower=False)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    inside = text[1:] == text[:-1]
    pairs = mix(tokens[:-1] * np.uint64(3) + tokens[1:])
    pairs[tokens[:-1] == tokens[1:]] = 0
    return (np.concatenate((tokens, pairs[inside])) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate((text, text[1:][inside]))


def _counts(docs: DataFrame) -> np.ndarray:
    """Counts of all buckets over a column text; each task sends one row per bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for begin, end in slices(texts):
                total += np.bincount(ngram_buckets(texts[begin:end])[0], minlength=BUCKETS)
        bucket = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(total[bucket])], ["bucket", "n"])

    counts = np.zeros(BUCKETS)
    for r in docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r["bucket"]] = r["n"]
    return counts


def fit_importance(docs: DataFrame, good: DataFrame, key: str = "doc_id", text: str = "text", most: int = 20_000) -> np.ndarray:
    """Log ratio of each bucket's probability in good texts and in all texts.

    good: keys of good documents, of which a repeatable sample of about ``most`` is counted.
    """
    named = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sample = balanced_sample(good.select(F.col(key).alias("key"), F.lit(1).alias("good")), "good", "key", most)
    target, raw = _counts(named.join(F.broadcast(sample), "key", "left_semi")), _counts(named)
    smooth = lambda counts: (counts + 1) / (counts.sum() + BUCKETS)
    return np.log(smooth(target)) - np.log(smooth(raw))


def importance(docs: DataFrame, ratios: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, log_weight and n_ngrams; null and empty texts have weight 0."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for begin, end in slices(texts):
                bucket, row = ngram_buckets(texts[begin:end])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").slice(begin, end - begin), pa.array(np.bincount(row, shared.value[bucket], end - begin).astype(float)),
                     pa.array(np.bincount(row, minlength=end - begin))], ["doc", "log_weight", "n_ngrams"])

    return (docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
            .mapInArrow(run, f"doc {dict(docs.dtypes)[key]}, log_weight double, n_ngrams long").withColumnRenamed("doc", key))


def good_share(labels: DataFrame, label: str = "quality") -> float:
    """Share of labelled documents that are good, at the upper end of what the number of labels leaves open."""
    n, share = labels.where(F.col(label).isNotNull()).agg(F.count("*"), F.avg(F.col(label).cast("double"))).first()
    return min(1.0, share + 3 * (max(share * (1 - share), 1 / n) / n) ** 0.5) if n else 1.0


def weight_cut(weighted: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", most: int = 20_000) -> float | None:
    """Weight below which documents are like the bad ones among the labelled; None unless weighted has good and bad ones.

    A good document below the cut counts as much as ten bad ones above it. Where several cuts are equal, it is in their middle.
    """
    known = weighted.join(labels.select(key, F.col(label).cast("int").alias("label")), key)
    rows = balanced_sample(known, "label", key, most).select("label", "log_weight").collect()
    good, bad = (np.sort([r["log_weight"] for r in rows if r["label"] == k]) for k in (1, 0))
    if not len(good) or not len(bad):
        return None
    values = np.unique(np.concatenate((good, bad)))
    cost = 10 * np.searchsorted(good, values) / len(good) + 1 - np.searchsorted(bad, values) / len(bad)
    best = int(cost.argmin())
    return float(values[max(best - 1, 0):best + 1].mean())


def resample(weighted: DataFrame, share: float, key: str = "doc_id", error: float = 1e-4) -> DataFrame:
    """Add gumbel_key and selected, true for the given share of documents with the highest keys.

    The noise follows from the document's key, so a run can be repeated. The cut is a quantile with the given rank error.
    """
    uniform = (F.pmod(F.xxhash64(key, F.lit("gumbel")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = weighted.withColumn("gumbel_key", F.col("log_weight") - F.log(-F.log(uniform)))
    cut = keyed.approxQuantile("gumbel_key", [1 - share], error) if share < 1 else []
    return keyed.withColumn("selected", F.col("gumbel_key") >= cut[0] if cut else F.lit(True))
