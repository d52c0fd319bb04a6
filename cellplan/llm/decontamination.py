"""Search for short benchmark items inside documents of any length.

Items are grouped by size, and for each group documents are cut into overlapping windows twice that size. Any passage
as long as the item lies whole in one window, so item and window are similar sets whatever the document's length, and
some of their MinHash values agree. Each candidate is then checked by exact containment of the item's shingles.
Items with few shingles leave MinHash too little to agree on; they are looked up by each of their shingles, and items
shorter than a shingle by the hash of all their words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellplan.llm.texts import shingle_hashes, slices, word_hashes

#: An item four fifths of which lie in a window shares one of 48 minima with a probability of at least 0.9999.
FUNCTIONS = 48
#: Characters of items that are searched for in one pass over the documents.
BLOCK_CHARS = 20_000_000
#: Items with fewer different shingles are looked up by them.
FEW = 8

_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 1 << 63, FUNCTIONS, np.uint64) * np.uint64(2) + np.uint64(1)


def _minima(shingles: np.ndarray, function: int) -> np.ndarray:
    return ((shingles * _FACTORS[function]) >> np.uint64(32)).astype(np.uint32)


class HashTable:
    """Items by the hashes of parts of their text."""

    def __init__(self, entries: list[tuple[int, int]]):
        entries.sort()
        self.hashes, self.items = np.array([h for h, _ in entries], np.uint64), [i for _, i in entries]

    def matches(self, hashes: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int]]:
        """(text, item) wherever a hash of a text is one of an item's."""
        if not self.items:
            return set()
        first, last = (np.searchsorted(self.hashes, hashes, side) for side in ("left", "right"))
        at = np.flatnonzero(last > first)
        # A part that a text repeats counts once.
        once = np.unique(np.stack([np.searchsorted(bounds, at, "right") - 1, first[at], last[at]]), axis=1)
        return {(int(t), i) for t, a, b in once.T for i in self.items[a:b]}


class ItemIndex:
    """MinHash values of items by size group, and the hashes of small items."""

    def __init__(self, items: list[tuple[object, str | None]], width: int = 5, inside_from: int = 1):
        self.width, self.ids = width, [i for i, _ in items]
        words, offsets = word_hashes([t for _, t in items])
        hashes, bounds = shingle_hashes(words, offsets, width)
        self.sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        lengths = np.diff(offsets)
        self.short = {}
        for length in range(inside_from, width):
            group = np.flatnonzero(lengths == length)
            if len(group):
                whole, begins = shingle_hashes(words, offsets, length)
                self.short[length] = HashTable([(int(whole[begins[k]]), int(k)) for k in group])
        self.few = HashTable([(int(h), k) for k, shingles in enumerate(self.sets) if len(shingles) < FEW for h in shingles])
        members = defaultdict(list)
        for k, shingles in enumerate(self.sets):
            if len(shingles) >= FEW:
                members[1 << max(3, int(bounds[k + 1] - bounds[k] - 1).bit_length())].append(k)
        self.groups = {}
        for size, group in members.items():
            tables = []
            for function in range(FUNCTIONS):
                values = np.array([_minima(self.sets[k], function).min() for k in group], np.uint32)
                order = np.argsort(values, kind="stable")
                low = np.zeros(1 << 16, bool)
                low[values & 0xFFFF] = True
                tables.append((values[order], np.array(group)[order], low))
            self.groups[size] = tables

    def search(self, texts: list[str | None], threshold: float) -> Iterator[tuple[int, int, float]]:
        """Text, item and containment for all items of which a text holds at least the given share."""
        words, offsets = word_hashes(texts)
        hashes, bounds = shingle_hashes(words, offsets, self.width)
        filled = np.flatnonzero(np.diff(bounds))
        if not len(filled):
            return
        cuts = {}
        for size in self.groups:
            blocks = -(-np.diff(bounds)[filled] // size)
            text = np.repeat(filled, blocks)
            place = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            cuts[size] = bounds[text] + place * size, text, np.flatnonzero(text[1:] == text[:-1])
        whole = set().union(*[table.matches(*shingle_hashes(words, offsets, length)) for length, table in self.short.items()])
        yield from ((text, item, 1.0) for text, item in sorted(whole))
        found = self.few.matches(hashes, bounds)
        for function in range(FUNCTIONS):
            permuted = _minima(hashes, function)
            for size, (starts, text, joined) in cuts.items():
                values, items, low = self.groups[size][function]
                block = np.minimum.reduceat(permuted, starts)
                window = block.copy()
                window[joined] = np.minimum(block[joined], block[joined + 1])
                maybe = np.flatnonzero(low[window & 0xFFFF])
                first, last = (np.searchsorted(values, window[maybe], side) for side in ("left", "right"))
                for k in np.flatnonzero(last > first):
                    found.update((int(text[maybe[k]]), int(i)) for i in items[first[k]:last[k]])
        for text, item in sorted(found - whole):
            share = np.isin(self.sets[item], hashes[bounds[text]:bounds[text + 1]]).mean()
            if share >= threshold:
                yield text, item, float(share)


def contained_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8, width: int = 5, doc_key: str = "doc_id",
                    item_key: str = "item_id", text: str = "text", inside_from: int = 1) -> DataFrame:
    """Document, item and containment for every item with at least ``threshold`` of its shingles in a document.

    Null or wordless texts hold nothing and are found nowhere. An item shorter than ``width`` words counts as one
    shingle of all its words; with fewer than ``inside_from`` words it is found only in texts of exactly its words.
    Items are searched for in blocks of bounded size, each in one pass over the documents.
    Repeated rows, of items or documents, each have rows of their own in the result.
    """
    types = dict(docs.dtypes)[doc_key], dict(items.dtypes)[item_key]
    schema = f"doc {types[0]}, item {types[1]}, containment double"
    kept = items.select(F.col(item_key).alias("item"), F.col(text).alias("text"))
    chars = kept.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    source = docs.select(F.col(doc_key).alias("doc"), F.col(text).alias("text"))

    def search(index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts, keys, rows = batch.column("text").to_pylist(), batch.column("doc"), []
                for begin, end in slices(texts):
                    rows += [(begin + t, index.value.ids[i], share) for t, i, share in index.value.search(texts[begin:end], threshold)]
                at = pa.array([r[0] for r in rows], pa.int64())
                yield pa.RecordBatch.from_arrays([keys.take(at), pa.array([r[1] for r in rows], item_type),
                                                  pa.array([r[2] for r in rows], pa.float64())], ["doc", "item", "containment"])
        return run

    item_type = pa.int64() if types[1] in ("bigint", "int", "smallint", "tinyint") else pa.string()
    schema = schema.replace(f"item {types[1]}", "item long" if item_type == pa.int64() else "item string")
    found = None
    for block in range(blocks):
        rows = kept.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex([tuple(r) for r in rows], width, inside_from))
        part = source.mapInArrow(search(index), schema)
        found = part if found is None else found.union(part)
    return found.select(F.col("doc").alias(doc_key), F.col("item").alias(item_key), "containment")
