"""Runs: stretches of a text in which the same words come round again at a fixed distance.

A run of period q holds a block of words that also stands q words further on. Blocks have a length of a power of two and
start every half length. All texts of a batch share one suffix array in which each text's words are its own, so that a
block's occurrences are a range of it; a wavelet tree over the range gives the next occurrence behind any word.
Occurrences closer than half a block form progressions, which are read off at once. Each distance is a candidate period,
extended to both sides as far as it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellplan.llm.texts import TOKENS, slices, word_spans

#: Words in the shortest block that is searched.
SHORTEST_BLOCK = 4
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


class WaveletTree:
    """Numbers in a fixed order; answers which one comes next in value within ranges of places."""

    def __init__(self, values: np.ndarray, below: int):
        self.levels = []
        for bit in reversed(range(max(1, int(below).bit_length()))):
            low = (values >> bit & 1) == 0
            zeros = np.concatenate(([0], np.cumsum(low, dtype=np.int32)))
            self.levels.append((bit, zeros, int(zeros[-1])))
            values = np.concatenate((values[low], values[~low]))

    def successor(self, begin: np.ndarray, end: np.ndarray, least: np.ndarray, none: int) -> np.ndarray:
        """The smallest value of at least ``least`` at the places from begin to end, or ``none``."""
        low, high, smaller = begin, end, np.zeros_like(begin)
        for bit, zeros, ones_from in self.levels:
            left, right = zeros[low], zeros[high]
            one = (least >> bit & 1) == 1
            smaller = smaller + np.where(one, right - left, 0)
            low, high = np.where(one, low - left + ones_from, left), np.where(one, high - right + ones_from, right)
        found = smaller < end - begin
        low, high, left_over, value = begin[found], end[found], smaller[found], np.zeros(found.sum(), np.int64)
        for bit, zeros, ones_from in self.levels:
            left, right = zeros[low], zeros[high]
            one = left_over >= right - left
            left_over = np.where(one, left_over - (right - left), left_over)
            value |= one.astype(np.int64) << bit
            low, high = np.where(one, low - left + ones_from, left), np.where(one, high - right + ones_from, right)
        out = np.full(len(begin), none, np.int64)
        out[found] = value
        return out


class _Words:
    """Suffix order of the words of several texts, and the ranks of all their stretches of 1, 2, 4, ... words."""

    def __init__(self, words: np.ndarray, offsets: np.ndarray):
        n = self.size = len(words)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        last = np.repeat(offsets[1:], np.diff(offsets))
        key = text << 32 | np.unique(words, return_inverse=True)[1]
        self.order, self.ranks = np.argsort(key, kind="stable"), []
        slots, key, rank, length = np.arange(n), np.sort(key), np.full(n + 1, -1, np.int32), 1
        while len(slots):
            # Slots hold stretches that are still equal to others; a rank is the first slot of its equals.
            heads = np.diff(key, prepend=-1) != 0
            rank = rank.copy()
            rank[self.order[slots]] = slots[np.maximum.accumulate(np.where(heads, np.arange(len(slots)), 0))]
            again = ~(heads & np.append(heads[1:], True))
            slots = slots[again]
            if not len(slots):
                break
            self.ranks.append(rank)
            at = self.order[slots]
            follows = at + length
            second = np.where(follows < last[at], rank[np.minimum(follows, n)], -1)
            key = rank[at].astype(np.int64) << 32 | (second + 1)
            sort = np.argsort(key, kind="stable")
            self.order[slots], key, length = at[sort], key[sort], 2 * length

    def ahead(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words from i on equal those from j on, for i < j."""
        n = np.zeros_like(i)
        for k in reversed(range(len(self.ranks))):
            n += (self.ranks[k][i + n] == self.ranks[k][np.minimum(j + n, self.size)]).astype(np.int64) << k
        return n

    def behind(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words before i equal those before j, for i < j."""
        n = np.zeros_like(i)
        for k in reversed(range(len(self.ranks))):
            at = i - n - (1 << k)
            n += ((at >= 0) & (self.ranks[k][np.maximum(at, 0)] == self.ranks[k][np.maximum(j - n - (1 << k), 0)])).astype(np.int64) << k
        return n


def _distances(words: _Words, tree: WaveletTree, level: int, places: np.ndarray, begin: np.ndarray, end: np.ndarray
               ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of 2**level words and where each occurs again, at the distances that this level is in charge of."""
    size, none = 1 << level, 4 * words.size + 4
    nearest = 1 if size == SHORTEST_BLOCK else size + size // 2 - 1
    furthest, at = places + 3 * size - 2, places + nearest
    follows = tree.successor(begin, end, places + 1, none)
    own = np.flatnonzero(follows - places <= size // 2)
    if size == SHORTEST_BLOCK:
        yield places[own], follows[own]
    # Such a block has a short period, and where that holds on, larger distances are only multiples of it.
    at[own] = np.maximum(at[own], follows[own] + words.ahead(places[own], follows[own]) - size + 1)
    while len(places):
        first = tree.successor(begin, end, at, none)
        keep = first <= furthest
        places, begin, end, furthest, first = (x[keep] for x in (places, begin, end, furthest, first))
        yield places, first
        second = tree.successor(begin, end, first + 1, none)
        keep = second <= furthest
        places, begin, end, furthest, first, second = (x[keep] for x in (places, begin, end, furthest, first, second))
        step, at = second - first, second
        close = step <= size // 2
        if close.any():
            # The block has period ``step``, so it occurs at each step until that period ends.
            more = (words.ahead(first[close], second[close]) + step[close] - size) // step[close]
            more = np.minimum(more, (furthest[close] - first[close]) // step[close])
            number = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
            yield np.repeat(places[close], more), np.repeat(first[close], more) + number * np.repeat(step[close], more)
            at = second.copy()
            at[close] = first[close] + more * step[close] + 1


def find_runs(words: np.ndarray, offsets: np.ndarray, shortest: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of every run of at least ``shortest`` words and two periods, in order of start and period.

    words: numbers of the words of all texts; text i has words offsets[i]:offsets[i+1], and no run leaves its text.
    """
    if shortest < 2 * SHORTEST_BLOCK + SHORTEST_BLOCK // 2:
        raise ValueError("Runs must have at least ten words")
    index, found = _Words(words, offsets), [np.empty((3, 0), np.int64)]
    lowest = SHORTEST_BLOCK.bit_length() - 1
    if len(index.ranks) > lowest:
        # Only blocks that occur twice matter: the tree leaves out all other suffixes.
        rank = index.ranks[lowest][index.order]
        repeated = np.append(rank[1:] == rank[:-1], False) | np.append(False, rank[1:] == rank[:-1])
        kept = np.concatenate(([0], np.cumsum(repeated)))
        tree = WaveletTree(index.order[repeated], 4 * index.size + 4)
        for level in range(lowest, len(index.ranks)):
            rank = index.ranks[level][:-1]
            equal = np.bincount(rank, minlength=index.size)
            blocks = np.arange(0, index.size, 1 << level - 1)
            blocks = blocks[equal[rank[blocks]] > 1]
            begin, end = kept[rank[blocks]], kept[rank[blocks] + equal[rank[blocks]]]
            for i, j in _distances(index, tree, level, blocks, begin, end):
                start, stop, period = i - index.behind(i, j), j + index.ahead(i, j), j - i
                long = stop - start >= np.maximum(shortest, 2 * period)
                found.append(np.unique(np.stack((start[long], stop[long], period[long])), axis=1))
    start, stop, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, stop, start))
    start, stop, period = start[order], stop[order], period[order]
    # A run also repeats at multiples of its period; the smallest counts.
    first = (np.diff(start, prepend=-1) != 0) | (np.diff(stop, prepend=-1) != 0)
    start, stop, period = start[first], stop[first], period[first]
    order = np.lexsort((period, start))
    return start[order], stop[order], period[order]


def _collapse(shortest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            some = batch.column("text").to_pylist()
            for begin, end in slices(some):
                texts = some[begin:end]
                data, starts, ends, words, offsets = word_spans(texts, TOKENS, lower=False)
                start, stop, period = find_runs(words, offsets, shortest)
                again = np.zeros(len(words) + 1, np.int64)
                np.add.at(again, start + period, 1)
                np.add.at(again, stop, -1)
                kept = np.cumsum(again)[:-1] == 0
                bounds = np.searchsorted(start, offsets)
                runs, collapsed = [], []
                for k, text in enumerate(texts):
                    a, b, first = bounds[k], bounds[k + 1], offsets[k]
                    runs.append([{"start": s, "length": n, "period": p} for s, n, p in
                                 zip((start[a:b] - first).tolist(), (stop[a:b] - start[a:b]).tolist(), period[a:b].tolist())])
                    said = (text or "").encode("utf-8", "replace").split()
                    if a < b:
                        said = [said[i] for i in np.flatnonzero(kept[first:offsets[k + 1]]).tolist()]
                    collapsed.append(b" ".join(said).decode())
                item = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").slice(begin, end - begin), pa.array(np.diff(offsets)), pa.array(runs, pa.list_(item)),
                     pa.array(collapsed, pa.string())], ["doc", "n_words", "runs", "collapsed"])
    return run


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = 12) -> DataFrame:
    """Periodic runs of every whole text, and the text with each run cut down to its first period.

    Words are what stands between ASCII white space. A run has at least ``shortest`` words (ten or more) and two periods;
    no neighbouring word continues it, and ``period`` is the smallest that it has. Columns: key, n_words, runs (start,
    length and period in words, by start and then period) and collapsed, the words outside repetitions joined by spaces.
    One row per input row, repeated rows and null keys included; a null or empty text has no words and no runs.
    Other columns are ignored. Memory grows with the longest text, by about 300 bytes a word.
    """
    kind = dict(docs.dtypes)[key]
    return (docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
            .mapInArrow(_collapse(shortest), f"doc {kind}, n_words long, runs {RUNS}, collapsed string").withColumnRenamed("doc", key))


def run_digests(runs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Number of runs, the longest one (then the first, then that of the smallest period), and digests of runs and text."""
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("n"), (-r["start"]).alias("s"), (-r["period"]).alias("p"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return (runs.withColumn("best", best)
            .select(key, F.size("runs").cast("long").alias("n_runs"), (-F.col("best.s")).alias("start"), F.col("best.n").alias("length"),
                    (-F.col("best.p")).alias("period"), F.expr("1000 * best.n div -best.p").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words"))
