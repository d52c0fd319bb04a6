"""Phrases whose words keep company more often than their parts do, for each language.

Frequent phrases are found width by width. A phrase is at most as frequent as its beginning and its end, so a pass over all
texts counts only phrases of which both, a word shorter, are known to be frequent. A phrase is counted as its beginning and
its last word, from which its text is put together once the rare ones are gone.

Tasks know the frequent phrases from a bit table of fixed size. Phrases that share a bit are counted without need, never missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellplan.llm.bit_table import bit_table, in_table
from cellplan.llm.scratch import stored
from cellplan.llm.texts import mix, slices, word_spans

#: Phrases that a task gathers before it sends their counts.
MOST_KEYS = 4_000_000
#: Copies of each part when its count is looked up, so that no task gets all phrases with a common word.
SPREAD = 8

_breaks = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
_inside = ~(_breaks | np.isin(np.arange(256), np.frombuffer(b" \t", np.uint8)))


def _phrase_keys(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Keys of phrases from the keys of all words but the last and the hash of the last word."""
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + last)


class _Text:
    """Words of a batch of texts, the keys of single words, and which words the next one follows in the same piece."""

    def __init__(self, texts: list[str | None], languages: list[str]):
        lowered = [(t or "").encode("utf-8", "replace").lower().decode() for t in texts]  # of bytes: A to Z only
        self.data, self.starts, self.ends, self.words, self.offsets = word_spans(lowered, _inside, lower=False)
        salts = {x: int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in set(languages)}
        sizes = np.diff(self.offsets)
        self.keys = mix(self.words + np.repeat(np.array([salts[x] for x in languages], np.uint64), sizes))
        piece = np.cumsum(_breaks[self.data])[self.starts] if len(self.starts) else self.starts
        text = np.repeat(np.arange(len(texts)), sizes)
        self.joined = np.append((piece[1:] == piece[:-1]) & (text[1:] == text[:-1]), False)[:len(self.words)]

    def phrases(self, table: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Every phrase of ``width`` words of which all shorter parts are in the table: key of its beginning, key of its last word."""
        at = np.flatnonzero(in_table(table, self.keys))
        keys = self.keys[at]
        for size in range(2, width + 1):
            # Two phrases in the table that start at neighbouring words make one that is a word longer.
            pair = np.flatnonzero((np.diff(at) == 1) & self.joined[at[:-1] + size - 2]) if len(at) else at
            at, first = at[pair], keys[pair]
            last = self.keys[at + size - 1]
            if size < width:
                keys = _phrase_keys(first, last)
                known = in_table(table, keys)
                at, keys = at[known], keys[known]
        return first, last

    def spelled(self, at: np.ndarray) -> pa.Array:
        """The words at these places as text."""
        sizes = self.ends[at] - self.starts[at]
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        data = self.data[np.arange(offsets[-1]) + np.repeat(self.starts[at] - offsets[:-1], sizes)]
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def _each_text(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Text, list[str]]]:
    for batch in batches:
        texts, languages = (batch.column(c).to_pylist() for c in ("text", "lang"))
        for begin, end in slices(texts):
            yield _Text(texts[begin:end], languages[begin:end]), languages[begin:end]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their keys and counts; a row without a word has the number of all words of the language."""
    for text, languages in _each_text(batches):
        names, which = np.unique(np.array(languages, object), return_inverse=True)
        totals = np.bincount(which, np.diff(text.offsets), len(names)).astype(np.int64)
        keys, at, counts = np.unique(text.keys, return_index=True, return_counts=True)
        of = which[np.searchsorted(text.offsets, at, "right") - 1]
        yield pa.RecordBatch.from_arrays(
            [pa.concat_arrays([pa.array(names, pa.string()), pa.array(names, pa.string()).take(pa.array(of))]),
             pa.concat_arrays([pa.nulls(len(names), pa.string()), text.spelled(at)]),
             pa.concat_arrays([pa.nulls(len(names), pa.int64()), pa.array(keys.view(np.int64))]),
             pa.array(np.concatenate((totals, counts)))], ["lang", "phrase", "key", "n"])


def _count_phrases(shared, width: int):
    """A task that counts the phrases of ``width`` words of which all shorter parts are in the shared table."""
    def send(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        first, last = (np.concatenate(part) for part in zip(*found))
        _, at, counts = np.unique(_phrase_keys(first, last), return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(first[at].view(np.int64)), pa.array(last[at].view(np.int64)), pa.array(counts)], ["first", "last", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for text, _ in _each_text(batches):
            found.append(text.phrases(shared.value, width))
            size += len(found[-1][0])
            if size > MOST_KEYS:
                yield send(found)
                found, size = [], 0
        if found:
            yield send(found)
    return run


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first, last = (batch.column(c).to_numpy().view(np.uint64) for c in ("first", "last"))
        yield pa.RecordBatch.from_arrays([pa.array(_phrase_keys(first, last).view(np.int64)), *batch.columns], ["key", "first", "last", "n"])


def frequent_phrases(docs: DataFrame, language: str = "lang", text: str = "text", support: int = 30, widest: int = 4) -> DataFrame:
    """Every phrase of up to ``widest`` words that occurs at least ``support`` times in its language, with its exact count.

    Columns: lang, phrase (words joined by a space), words and n; a row without a phrase has all words of the language.
    A to Z are lower-cased. Phrases do not reach over ``. , ; : ! ?`` or line ends. Texts without a language count as
    ``und``; null and empty texts have no words. Repeated rows count each time.
    """
    texts = docs.select(F.coalesce(F.col(language).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    counted = stored(texts.mapInArrow(_count_words, "lang string, phrase string, key long, n long").groupBy("lang", "phrase", "key")
                     .agg(F.sum("n").alias("n")).where(F.col("phrase").isNull() | (F.col("n") >= support)))
    words = counted.where(F.col("phrase").isNotNull())
    known = counted.select("lang", "phrase", F.when(F.col("phrase").isNull(), 0).otherwise(1).cast("long").alias("words"), "n")
    table, shorter = bit_table(words, "key"), words
    for width in range(2, widest + 1):
        shared = texts.sparkSession.sparkContext.broadcast(table)
        frequent = stored(texts.mapInArrow(_count_phrases(shared, width), "first long, last long, n long")
                          .groupBy("first", "last").agg(F.sum("n").alias("n")).where(F.col("n") >= support)
                          .mapInArrow(_with_keys, "key long, first long, last long, n long"))
        shared.unpersist()
        beginnings = shorter.select("lang", F.col("phrase").alias("begins"), F.col("key").alias("first"))
        shorter = stored(frequent.join(beginnings.hint("merge"), "first").join(words.select(F.col("phrase").alias("ends"), F.col("key").alias("last")), "last")
                         .select("lang", F.concat_ws(" ", "begins", "ends").alias("phrase"), "key", "n"))
        known = known.union(shorter.select("lang", "phrase", F.lit(width).cast("long"), "n"))
        table = table | bit_table(shorter, "key")
    return known


def collocations(docs: DataFrame, language: str = "lang", text: str = "text", support: int = 30, most: int = 2000, inside: int = 80) -> DataFrame:
    """The ``most`` phrases of two to four words in each language that hold together best, ranked.

    A phrase that occurs a times is cut into two parts that occur l and r times; ``score`` is 2,000,000 * a / (l + r), rounded
    down, at the cut that gives the least (then the first cut). Phrases of which ``inside`` percent or more occur within one
    longer frequent phrase are left out. Equal scores are ranked by count, then by text. n is the language's number of words.
    See :func:`frequent_phrases` for what counts as a phrase; languages without one have no rows.
    """
    known = frequent_phrases(docs, language, text, support)
    phrases = known.where("words > 1").withColumnRenamed("n", "a").withColumn("split", F.split("phrase", " "))

    part = "struct(cut, array_join(slice(split, 1, cut), ' ') AS left, array_join(slice(split, cut + 1, 4), ' ') AS right)"
    cuts = phrases.select("lang", "phrase", "a", F.expr(f"explode(transform(sequence(1, CAST(words AS INT) - 1), cut -> {part}))").alias("c"))
    sides = cuts.select("lang", "phrase", "a", "c.cut", F.expr("stack(2, true, c.left, false, c.right)").alias("is_left", "part"),
                        F.pmod(F.hash("phrase"), F.lit(SPREAD)).alias("copy"))
    counts = known.where("words > 0").select("lang", F.col("phrase").alias("part"), "n", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("copy"))
    # Small files make many rows here, which Spark would send through the driver to every task if it went by the files' size.
    scored = (sides.join(counts.hint("merge"), ["lang", "part", "copy"]).groupBy("lang", "phrase", "a", "cut")
              .agg(F.max(F.expr("IF(is_left, n, NULL)")).alias("l"), F.max(F.expr("IF(is_left, NULL, n)")).alias("r"))
              .withColumn("score", F.expr("CAST(2000000 AS DECIMAL(10, 0)) * CAST(a AS DECIMAL(20, 0)) div (CAST(l AS DECIMAL(20, 0)) + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")))

    within = "transform(sequence(1, CAST(words AS INT) - size + 1), start -> array_join(slice(split, start, size), ' '))"
    longer = (phrases.where("words > 2").select("lang", "a", F.expr(f"explode(flatten(transform(sequence(2, CAST(words AS INT) - 1), size -> {within})))").alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("around")))
    apart = (scored.join(longer.hint("merge"), ["lang", "phrase"], "left")
             .where(F.expr(f"around IS NULL OR 100 * CAST(around AS DECIMAL(20, 0)) < {inside} * CAST(a AS DECIMAL(20, 0))")))

    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    top = apart.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return (top.join(known.where("words = 0").select("lang", "n"), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score"))
