"""Language identification with a string kernel.

Two texts are as alike as the sets of byte n-grams (1 to 3 long) that occur in them. Nyström landmarks reduce that
kernel to a few hundred columns, kernel ridge regression fits one classifier per language against the rest, and
whole texts are scored by one matrix product per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellplan.llm.sampling import balanced_sample
from cellplan.llm.texts import slices

UNKNOWN = "und"
LONGEST = 3
#: N-grams are hashed to so many columns.
COLUMNS = 1 << 15
_ROWS = 256
#: Of a text in a learned language, at least this share of n-grams is known from it. Texts in close relatives mostly stay below.
FAMILIAR = 0.6

_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[:128] = [c if chr(c).isalpha() else 32 for c in range(128)]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # COLUMNS x languages
    known: np.ndarray  # COLUMNS x languages, 1 where n-grams occur in texts of the language
    familiar: float  # share of known n-grams from which on a text counts as one of its language


def presence(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray]]:
    """Index of the first text and a 0/1 matrix of the n-grams that occur in each text, for consecutive texts."""
    for begin, end in slices(texts):
        for first in range(begin, end, _ROWS):
            parts = [(t or "").lower().encode("utf-8", "replace") for t in texts[first:min(end, first + _ROWS)]]
            data = _LETTERS[np.frombuffer(b" " + b" ".join(parts) + b" " * LONGEST, np.uint8)]
            row = np.repeat(np.arange(len(parts)) * COLUMNS, [len(p) + 1 for p in parts])
            seen = np.zeros(len(parts) * COLUMNS, bool)
            gram = np.zeros(len(row), np.uint32)
            for n in range(LONGEST):
                gram = (gram << np.uint32(8)) | data[n:n + len(row)]
                code = (gram + np.uint32(n)) * np.uint32(2654435761)
                seen[row + (code >> np.uint32(17))] = True
            yield first, seen.reshape(len(parts), COLUMNS)


def _unit_rows(bits: np.ndarray) -> np.ndarray:
    """Packed n-gram bits as rows of length one."""
    seen = np.unpackbits(bits, axis=1).astype(np.float32)
    seen /= np.sqrt(np.maximum(seen.sum(1, keepdims=True), 1))
    return seen


def _known_columns(packed: np.ndarray, group: np.ndarray, groups: int) -> tuple[np.ndarray, float]:
    """Columns that two texts of a group share, and the share of them from which on texts count as familiar.

    That share is lower where the sampled texts themselves have little in common, as in small samples.
    """
    counts = np.zeros((groups, COLUMNS), np.int64)
    for k in range(0, len(packed), _ROWS):
        rows = np.unpackbits(packed[k:k + _ROWS], axis=1)
        for g in np.unique(group[k:k + _ROWS]):
            counts[g] += rows[group[k:k + _ROWS] == g].sum(0, dtype=np.int64)
    known = counts > 1
    shares = [(known[g] & (row := np.unpackbits(bits).astype(bool))).sum() / max(row.sum(), 1) for g, bits in zip(group, packed)]
    return known.T.astype(np.float32), min(FAMILIAR, 0.8 * float(np.percentile(shares, 1)))


def fit_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", most: int = 1500,
                  landmarks: int = 300, ridge: float = 1e-2) -> LanguageModel:
    """Fit on a sample of about ``most`` labelled texts, balanced over languages; only n-gram bits reach the driver."""
    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, seen in presence(batch.column("text").to_pylist()):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("language").slice(first, len(seen)), pa.array([r.tobytes() for r in np.packbits(seen, axis=1)], pa.binary())],
                    ["language", "bits"])

    known = docs.where(F.col(text).rlike(r"\p{L}"))
    sample = (balanced_sample(known, language, key, most).select(F.col(key).alias("key"), F.col(language).alias("language"), F.col(text).alias("text"))
              .mapInArrow(bits, "language string, bits binary").orderBy(F.xxhash64("bits")).collect())
    languages = sorted({r["language"] for r in sample})
    if not languages:
        return LanguageModel([], np.zeros((COLUMNS, 0), np.float32), np.zeros((COLUMNS, 0), np.float32), 0.0)
    packed = np.frombuffer(b"".join(r["bits"] for r in sample), np.uint8).reshape(len(sample), -1)
    target = np.array([[1.0 if r["language"] == name else -1.0 for name in languages] for r in sample])
    marks = _unit_rows(packed[:landmarks])  # the order is random
    # The kernel with the landmarks, a few rows at a time: unpacked, all rows together would take hundreds of megabytes.
    kernel = np.concatenate([_unit_rows(packed[k:k + _ROWS // 4]) @ marks.T for k in range(0, len(packed), _ROWS // 4)])
    values, vectors = np.linalg.eigh(kernel[:len(marks)].astype(float))
    keep = values > 1e-6 * values[-1]
    root = vectors[:, keep] / np.sqrt(values[keep])
    mapped = kernel @ root
    solved = np.linalg.solve(mapped.T @ mapped + ridge * len(sample) * np.eye(keep.sum()) / 100, mapped.T @ target)
    # A text's kernel values are linear in its n-grams, so landmarks and coefficients fold into one matrix.
    known, familiar = _known_columns(packed, target.argmax(1), len(languages))
    return LanguageModel(languages, marks.T @ (root @ solved).astype(np.float32), known, familiar)


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, lang_pred, score from 0 to 1, and whether the text is familiar.

    ``familiar`` is false for texts whose n-grams are mostly foreign to the predicted language, as in languages that the
    model has not learned. A text that is null or has no letter gets ``und`` with score 0 and is not familiar, as do all
    texts if the model knows no language. Of languages with equal scores the first by name is predicted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN])
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for first, seen in presence(texts):
                some = texts[first:first + len(seen)]
                letters = np.array([bool(t) and any(map(str.isalpha, t)) for t in some])
                if len(names) > 1:
                    grams, size = seen.astype(np.float32), np.maximum(seen.sum(1), 1)
                    margins = (grams @ shared.value.weights) / np.sqrt(size)[:, None]
                    best, score = margins.argmax(1), np.clip((margins.max(1) + 1) / 2, 0, 1)
                    familiar = (grams @ shared.value.known)[np.arange(len(some)), best] >= shared.value.familiar * size
                else:
                    best, score, familiar, letters = np.zeros(len(some), int), np.zeros(len(some)), letters, letters & False
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").slice(first, len(some)), pa.array(names[np.where(letters, best, -1)].tolist(), pa.string()),
                     pa.array(np.where(letters, score, 0.0).astype(float)), pa.array(familiar & letters)], ["doc", "lang_pred", "score", "familiar"])

    return (docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
            .mapInArrow(run, f"doc {dict(docs.dtypes)[key]}, lang_pred string, score double, familiar boolean").withColumnRenamed("doc", key))
