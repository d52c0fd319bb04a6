"""MinHash fingerprints of texts.

Universal hash functions permute a text's shingles; the fingerprint keeps the low bits of each function's smallest
value. Two fingerprints agree in as many places as the texts' shingle sets have in common (their Jaccard similarity).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellplan.llm.near_dedup import band_keys, near_duplicates
from cellplan.llm.texts import shingle_hashes, slices, word_hashes

FUNCTIONS = 128
_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 1 << 63, FUNCTIONS, np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _random.integers(0, 1 << 63, FUNCTIONS, np.uint64)


def minhash(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of FUNCTIONS 32-bit minima per text; a text without shingles has the largest value everywhere."""
    out = np.full((len(offsets) - 1, FUNCTIONS), 0xFFFFFFFF, np.uint32)
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        for k in range(FUNCTIONS):
            permuted = ((shingles * _FACTORS[k] + _TERMS[k]) >> np.uint64(32)).astype(np.uint32)
            out[filled, k] = np.minimum.reduceat(permuted, offsets[filled])
    return out


def minhash_bands(shingles: np.ndarray, counts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Band keys of 4 minima each: texts with a similarity of 0.8 share one of the 32 with a probability above 0.9999."""
    return band_keys(minhash(shingles, offsets).astype(np.uint64), 4)


def similar_texts(docs: DataFrame, threshold: float = 0.8, width: int = 5) -> DataFrame:
    """Columns doc_id and class_id: texts that share a signature band are joined, and linked where their exact Jaccard similarity suffices."""
    return near_duplicates(docs, width=width, threshold=threshold, bands_of=minhash_bands)


def fingerprint_texts(texts: list[str | None], width: int = 5) -> list[str]:
    """Fingerprints as hexadecimal text, four digits for each function; null counts as empty."""
    out = []
    for begin, end in slices(texts):
        minima = minhash(*shingle_hashes(*word_hashes(texts[begin:end]), width))
        out += [row.tobytes().hex() for row in minima.astype(">u2")]
    return out


def with_fingerprints(docs: DataFrame, texts: dict[str, str], width: int = 5) -> DataFrame:
    """Replace text columns by their fingerprints; texts maps each text column to the fingerprint column's name."""
    kept = [c for c in docs.columns if c not in texts]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [pa.array(fingerprint_texts(batch.column(c).to_pylist(), width), pa.string()) for c in texts]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *made], [*kept, *texts.values()])

    types = dict(docs.dtypes)
    schema = ", ".join([*(f"`{c}` {types[c]}" for c in kept), *(f"`{c}` string" for c in texts.values())])
    return docs.mapInArrow(run, schema)


def _likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    if not len(left):
        return pd.Series([], dtype="float64")
    a, b = (np.frombuffer(bytes.fromhex("".join(s)), ">u2").reshape(len(s), FUNCTIONS) for s in (left, right))
    return pd.Series((a == b).mean(axis=1))


def likeness(left: str | Column, right: str | Column) -> Column:
    """Estimated Jaccard similarity, from 0 to 1, of the texts behind two fingerprints."""
    return F.pandas_udf(_likeness, "double")(left, right)
