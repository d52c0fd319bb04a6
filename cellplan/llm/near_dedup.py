"""Near-duplicate classes of documents from probability MinHash sketches, banding and exact verification.

Each distinct shingle of a text sends arrivals of a Poisson process, whose rate is the shingle's weight, to random
registers; a register keeps the shingle that arrives first. Arrivals stop once none can still come first, so the
cost hardly depends on the number of registers. Two texts agree in a register with the probability Jaccard
similarity of their weighted shingles. Texts that agree in a whole band of registers are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellplan.llm.scratch import stored
from cellplan.llm.texts import mix, shingle_hashes, slices, word_hashes
from cellplan.operators.components import connected_components

#: Texts with a similarity of 0.8 share one of 36 bands of 7 registers with probability 0.9998.
BANDS, BAND_SIZE = 36, 7
REGISTERS = BANDS * BAND_SIZE

SETS = "doc long, shingles array<int>"
_DOC_BITS = 14


def shingle_counts(texts: list[str | None], width: int = 5) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct shingles of consecutive texts: index of the first text, 50-bit shingles, their counts, offsets."""
    for begin, end in slices(texts):
        for first in range(begin, end, 1 << _DOC_BITS):
            some = texts[first:min(end, first + (1 << _DOC_BITS))]
            hashes, bounds = shingle_hashes(*word_hashes(some), width)
            doc = np.repeat(np.arange(len(some), dtype=np.uint64), np.diff(bounds))
            keys = np.sort((doc << np.uint64(64 - _DOC_BITS)) | (hashes >> np.uint64(_DOC_BITS)))
            heads = np.flatnonzero(np.diff(keys, prepend=keys[:1] ^ np.uint64(1)))
            keys, counts = keys[heads], np.diff(np.append(heads, len(keys)))
            offsets = np.searchsorted(keys >> np.uint64(64 - _DOC_BITS), np.arange(len(some) + 1, dtype=np.uint64))
            yield first, keys & np.uint64((1 << (64 - _DOC_BITS)) - 1), counts, offsets


def prob_minhash(shingles: np.ndarray, weights: np.ndarray, offsets: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """Sketch of each document: a row of ``registers`` shingles; zeros where a document has none."""
    docs = len(offsets) - 1
    first = np.full(docs * registers, np.inf)
    winner = np.zeros(docs * registers, np.uint64)
    doc = np.repeat(np.arange(docs), np.diff(offsets))
    seed, rate, clock, drawn = mix(shingles + np.uint64(1)), weights.astype(float), np.zeros(len(shingles)), 0
    while len(seed):
        # Few elements left mean short texts that still need many arrivals: draw several for each at once.
        draws = int(np.clip(100_000 // len(seed), 1, 64))
        bits = mix(seed[:, None] + np.arange(drawn + 1, drawn + draws + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))
        drawn += draws
        gaps = -np.log(((bits >> np.uint64(11)) + np.uint64(1)).astype(float) * 2.0 ** -53)
        times = clock[:, None] + np.cumsum(gaps, axis=1) / rate[:, None]
        slots = (doc[:, None] * registers + (((bits & np.uint64(2047)) * np.uint64(registers)) >> np.uint64(11)).astype(np.int64))
        better = times < first[slots]
        at, when = slots[better], times[better]
        np.minimum.at(first, at, when)
        won = when == first[at]
        winner[at[won]] = np.broadcast_to(seed[:, None], better.shape)[better][won]
        clock = times[:, -1]
        open_ = clock < first.reshape(docs, registers).max(axis=1)[doc]
        seed, rate, clock, doc = seed[open_], rate[open_], clock[open_], doc[open_]
    return winner.reshape(docs, registers)


def band_keys(sketches: np.ndarray, band_size: int = BAND_SIZE) -> np.ndarray:
    """One 64-bit key for each document and band."""
    docs, registers = sketches.shape
    keys = np.zeros((docs, registers // band_size), np.uint64)
    rows = sketches.reshape(docs, -1, band_size)
    for k in range(band_size):
        keys = mix(keys * np.uint64(3) + rows[:, :, k])
    return mix(keys + np.arange(keys.shape[1], dtype=np.uint64)).view(np.int64)


def prob_minhash_bands(shingles: np.ndarray, counts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Band keys of probability MinHash sketches.

    Each distinct shingle has weight 1, however often it occurs, as in the similarity that links texts.
    """
    return band_keys(prob_minhash(shingles, np.ones(len(counts)), offsets))


def _sketch_batches(width: int, bands_of: Callable):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, shingles, counts, offsets in shingle_counts(batch.column("text").to_pylist(), width):
                filled = np.diff(offsets) > 0
                keys = bands_of(shingles, counts, offsets)
                ends = np.concatenate(([0], np.cumsum(filled * keys.shape[1]))).astype(np.int32)
                part = batch.slice(begin, len(filled))
                yield pa.RecordBatch.from_arrays([part.column("doc"), part.column("copy"), pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[filled].ravel()))],
                                                 ["doc", "copy", "bands"])
    return run


def _set_batches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, shingles, _, offsets in shingle_counts(batch.column("text").to_pylist(), width):
                sets = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(shingles.astype(np.uint32).view(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column("doc").slice(begin, len(offsets) - 1), sets], ["doc", "shingles"])
    return run


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) with the exact Jaccard similarity of their distinct shingles."""
    shared = F.size(F.array_intersect("left", "right"))
    return (pairs.join(sets.select(F.col("doc").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("doc").alias("b"), F.col("shingles").alias("right")), "b")
            .select("a", "b", (shared / (F.size("left") + F.size("right") - shared)).alias("similarity")))


def _shared_buckets(texts: DataFrame) -> DataFrame:
    """Columns bucket and doc for every band key that at least two different texts have."""
    rows = texts.select(F.explode("bands").alias("bucket"), "doc")
    shared = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    return rows.join(shared, "bucket", "left_semi")


def _pair(one: str, other: str) -> list:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def _with_centre(buckets: DataFrame, order, name: str) -> DataFrame:
    """Add to each text its bucket's first text in the given order."""
    return buckets.join(buckets.groupBy("bucket").agg(F.min_by("doc", order).alias(name)), "bucket")


def _class_of(docs: DataFrame, classes: DataFrame) -> DataFrame:
    return (docs.join(classes.withColumnRenamed("node", "doc"), "doc", "left")
            .withColumn("component", F.coalesce("component", "doc")))


def _pairs_across(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs of texts from different classes that may still reach the threshold; no pair that does is left out.

    sets: doc, component, shingles. With its shingles in order of rarity, a text must share one of the first
    ``size - ceil(threshold * size) + 1`` with any text it is linked to, and nothing that comes before the first
    shared one. Texts of one class are not paired: on each shingle only those outside its largest class look for partners.
    """
    size, first = F.size("shingles").alias("size"), Window.partitionBy("doc")
    rows = sets.select("doc", "component", size, F.explode("shingles").alias("shingle"))
    held = rows.groupBy("shingle").agg(F.count("*").alias("holders"))
    prefix = (rows.join(held, "shingle")
              .withColumn("place", F.row_number().over(first.orderBy("holders", "shingle")))
              .withColumn("left", F.col("size") - F.col("place") + 1)
              .where((F.col("holders") > 1) & (F.col("place") <= F.col("size") - F.ceil(threshold * F.col("size") - 1e-9) + 1)))
    prefix = stored(prefix.select("shingle", "doc", "component", "size", "left"))
    largest = (prefix.groupBy("shingle", "component").count().groupBy("shingle")
               .agg(F.max_by("component", "count").alias("largest"), F.count("*").alias("classes")).where("classes > 1"))
    one = prefix.join(largest, "shingle").where("component != largest").alias("one")
    other = prefix.alias("other")
    shared = F.least("one.left", "other.left")
    return (one.join(other, (F.col("one.shingle") == F.col("other.shingle")) & (F.col("one.component") != F.col("other.component"))
                     & (shared >= threshold * (F.col("one.size") + F.col("other.size") - shared) - 1e-9))
            .select(*_pair("one.doc", "other.doc")).distinct())


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5,
                    threshold: float = 0.8, bands_of: Callable = prob_minhash_bands) -> DataFrame:
    """One row per document: its id, and class_id, the smallest id of the documents that it nearly repeats.

    Documents are linked when the sets of their ``width``-word shingles have at least the given Jaccard similarity,
    and a class holds all that links connect. Equal texts are always in one class; a null text counts as empty.
    Texts without any word are linked with equal texts only. Ids must be unique whole numbers.
    ``bands_of`` turns distinct shingles, their counts and each text's offsets into a row of band keys per text.
    """
    sketched = stored(
        docs.select(F.col(id_column).cast("long").alias("doc"), F.coalesce(text_column, F.lit("")).alias("text"))
        .withColumn("copy", F.unhex(F.md5("text")))
        .mapInArrow(_sketch_batches(width, bands_of), "doc long, copy binary, bands array<long>"))
    # Copies are settled here: from now on one document stands for all that have its text.
    copies = sketched.groupBy("copy").agg(F.min("doc").alias("doc"))
    buckets = stored(_shared_buckets(sketched.join(copies.select("doc"), "doc", "left_semi")))
    # Only texts that share a bucket are compared. Their ids grow with the documents, so they are not broadcast.
    sets = stored(docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
                  .join(buckets.select("doc").distinct().hint("shuffle_hash"), "doc", "left_semi").mapInArrow(_set_batches(width), SETS))

    # Each bucket compares its texts with one of them; the bands of a large group pick different ones. A second turn
    # takes the text that agreed most often so far, as the original does in a group of its edited copies.
    buckets = _with_centre(buckets, F.xxhash64("doc", "bucket"), "first")
    pairs = stored(buckets.where("doc != first").select(*_pair("doc", "first")).distinct())
    compared = stored(_compared(pairs, sets))
    agreed = (compared.select(F.explode(F.array("a", "b")).alias("doc"), (F.col("similarity") >= threshold).cast("int").alias("linked"))
              .groupBy("doc").agg(((F.sum("linked") + 1) / (F.count("*") + 2)).alias("agreed")))
    second = _with_centre(buckets.join(agreed, "doc"), F.struct(-F.col("agreed"), F.col("doc")), "second")
    again = stored(second.where("doc != second").select(*_pair("doc", "second")).distinct().join(compared, ["a", "b"], "left_anti"))
    compared = compared.union(stored(_compared(again, sets)))
    links = compared.where(F.col("similarity") >= threshold)
    classes = connected_components(links, "a", "b")

    # Texts that share a bucket but no class yet are searched in full, so that no link between two classes is missed.
    classed = _class_of(buckets, classes)
    mixed = classed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_ = stored(classed.join(mixed, "bucket", "left_semi").select("doc", "component").distinct())
    rest = stored(_pairs_across(sets.join(open_, "doc"), threshold).join(compared, ["a", "b"], "left_anti"))
    found = stored(_compared(rest, sets).where(F.col("similarity") >= threshold))
    classes = connected_components(links.union(found), "a", "b")
    return (sketched.select("doc", "copy").join(_class_of(copies, classes).select("copy", "component"), "copy")
            .select(F.col("doc").alias(id_column), F.col("component").alias("class_id")))
