"""Language model scores from hierarchical Pitman-Yor restaurants.

A word's context is the word before it. Each context has a restaurant whose dishes are the words that follow it, and all of
them share one parent: a new table in a context's restaurant is a customer of the parent, which falls back on all words
alike. Seating is redrawn by Gibbs sweeps, each word pair on its own, and predictions are averaged over the kept sweeps.

Texts are counted in chunks. A chunk sends each of its distinct word pairs once, packed by bucket, and gets back how often
training texts have it; what belongs to single words is joined to the chunk's words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellplan.llm.scratch import stored
from cellplan.llm.texts import TOKENS, mix, slices, word_hashes

#: Characters of text whose distinct words and word pairs are looked up together.
CHUNK_CHARS = 16_000_000
#: Word pairs are dealt to a square of at least so many buckets, each of about so many pairs at most.
BUCKETS, BUCKET_PAIRS = 16, 1_000_000
STRENGTH = 1.0
#: Customers that are seated one by one; the tables that later ones open follow the Poisson limit.
ONE_BY_ONE = 30
_ROWS = 512
_SENT = pa.schema([("bucket", pa.int64()), ("chunk", pa.int64()), ("words", pa.binary()), ("ends", pa.binary()), ("counts", pa.binary())])
_CODEC = pa.Codec("zstd")
_CHUNK = "chunk long, docs array<long>, training array<boolean>, sizes array<long>, places binary, words array<long>, counts array<long>"
_SETTLED = ("chunk long, bucket long, totals binary, once long, twice long, single array<long>, opened array<long>, served array<long>, "
            "moves array<boolean>, words array<long>, pairs binary")


def seat(customers: np.ndarray, pull: np.ndarray, discount: float, seeds: np.ndarray) -> np.ndarray:
    """Tables of each dish after its customers took seats; pull is the weight of a new table."""
    tables = (customers > 0).astype(float)
    uniform = lambda keys, k: (mix(keys + np.uint64(k)) >> np.uint64(11)).astype(float) * 2.0 ** -53
    more = np.flatnonzero(customers > 1)
    for k in range(1, ONE_BY_ONE):
        more = more[customers[more] > k]
        if not len(more):
            return tables
        tables[more] += uniform(seeds[more], k) < pull[more] / (pull[more] + k - discount * tables[more])
    more = more[customers[more] > ONE_BY_ONE]
    mean = pull[more] * np.log((customers[more] + pull[more]) / (ONE_BY_ONE + pull[more]))
    # A normal draw stands for the Poisson one; both have this mean and variance.
    normal = np.sqrt(-2 * np.log(uniform(seeds[more], 98) + 1e-300)) * np.cos(2 * np.pi * uniform(seeds[more], 99))
    tables[more] = np.minimum(tables[more] + np.maximum(np.round(mean + np.sqrt(mean) * normal), 0), customers[more])
    return tables


def _lowered(texts: list[str | None]) -> list[str]:
    return [(t or "").encode("utf-8", "replace").lower().decode() for t in texts]  # of bytes: A to Z only


def _packed(values: np.ndarray, kind=np.uint32) -> bytes:
    """Numbers compressed byte by byte: first the lowest byte of each, then the next, as the higher ones are mostly equal."""
    planes = values.astype(kind).view(np.uint8).reshape(len(values), -1).T if len(values) else values.astype(np.uint8)
    return planes.size.to_bytes(8, "little") + _CODEC.compress(planes.tobytes(), asbytes=True)


def _unpacked(data: bytes, kind=np.uint32) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(_CODEC.decompress(data[8:], size, asbytes=True), np.uint8) if size else np.empty(0, np.uint8)
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(planes.reshape(width, size // width).T).view(kind).ravel()


def _one_list(values: np.ndarray | list, kind: pa.DataType) -> pa.Array:
    return pa.array([values], pa.list_(kind))


def _chunk(number: int, docs: list[tuple], hashes: list[np.ndarray]) -> pa.RecordBatch:
    """Documents (id, training, size) and their words, as places in the list of distinct ones; word 0 is the end of a text.

    Frequent words come first, so that most places are small numbers.
    """
    sizes, training = np.array([d[2] for d in docs]), np.array([d[1] for d in docs], bool)
    words, places, often = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    order = np.argsort(-often, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    words, places = words[order], rank[places]
    counts = np.bincount(places, np.repeat(training, sizes), len(words)).astype(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array([number]), _one_list([d[0] for d in docs], pa.int64()), _one_list(training, pa.bool_()), _one_list(sizes, pa.int64()),
         pa.array([_packed(places + 1)], pa.binary()), _one_list(np.append(np.uint64(0), words).view(np.int64), pa.int64()),
         _one_list(np.append(training.sum(), counts), pa.int64())], ["chunk", "docs", "training", "sizes", "places", "words", "counts"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number, chars, docs, words = TaskContext.get().partitionId() << 32, 0, [], []
    for batch in batches:
        ids, training, some = (batch.column(c).to_pylist() for c in ("doc", "training", "text"))
        for begin, end in slices(some):
            for first in range(begin, end, _ROWS):
                texts = _lowered(some[first:min(end, first + _ROWS)])
                hashes, offsets = word_hashes(texts, TOKENS, lower=False)
                words.append(hashes)
                docs += zip(ids[first:first + len(texts)], training[first:first + len(texts)], np.diff(offsets).tolist())
                chars += sum(map(len, texts)) + 100 * len(texts)
                if chars >= CHUNK_CHARS:
                    yield _chunk(number, docs, words)
                    number, chars, docs, words = number + 1, 0, [], []
    if docs:
        yield _chunk(number, docs, words)


def _pair_seeds(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(mix(left + np.uint64(1)) * np.uint64(3) + right)


class _Pairs:
    """Distinct word pairs of a chunk in the order of their buckets; every text starts after the end of another."""

    def __init__(self, places: bytes, sizes: np.ndarray, words: np.ndarray, side: int):
        row = np.insert(_unpacked(places).astype(np.uint64), np.append(0, np.cumsum(sizes)), 0)
        codes, self.places = np.unique((row[:-1] << np.uint64(32)) | row[1:], return_inverse=True)
        left, right = (codes >> np.uint64(32)).astype(np.int64), (codes & np.uint64(0xFFFFFFFF)).astype(np.int64)
        seeds = _pair_seeds(words[left], words[right])
        # Rows of the square are dealt by the first word and columns by the second, so that a word is in few buckets.
        home = (mix(words + np.uint64(1)) % np.uint64(side)).astype(np.int64)
        bucket = home[left] * side + home[right]
        order = np.argsort(bucket, kind="stable")
        self.left, self.right, self.seeds, self.bucket = left[order], right[order], seeds[order], bucket[order]
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        self.places = rank[self.places]


def _words_of(values: pa.ListScalar) -> np.ndarray:
    return values.values.to_numpy(zero_copy_only=False).view(np.uint64)


def _send_pairs(side: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                chunk, places, sizes, training, words = (batch.column(c)[k] for c in ("chunk", "places", "sizes", "training", "words"))
                sizes, words = np.array(sizes.as_py()), _words_of(words)
                pairs = _Pairs(places.as_py(), sizes, words, side)
                counts = np.bincount(pairs.places, np.repeat(np.array(training.as_py(), float), sizes + 1), len(pairs.left))
                heads = np.flatnonzero(np.diff(pairs.bucket, prepend=-1))
                parts = list(zip(heads, np.append(heads[1:], len(pairs.left))))
                for bucket, (a, b) in zip(pairs.bucket[heads].tolist(), parts):
                    both, used = np.concatenate((pairs.left[a:b], pairs.right[a:b])), np.zeros(len(words), bool)
                    used[both] = True
                    ends = (np.cumsum(used) - 1)[both]
                    yield pa.RecordBatch.from_pylist([{"bucket": bucket, "chunk": chunk.as_py(), "words": _packed(words[used], np.uint64),
                                                       "ends": _packed(ends), "counts": _packed(counts[a:b])}], _SENT)
    return run


def _settle_bucket(table: pa.Table) -> pa.Table:
    """Add up a bucket's pairs over all chunks: one row of totals for each chunk, and one of all pairs in training texts."""
    read = lambda name, kind=np.uint32: [_unpacked(x, kind) for x in table.column(name).to_pylist()]
    lists, counts = read("words", np.uint64), read("counts")
    known, same = np.unique(np.concatenate(lists), return_inverse=True)
    # The places of a chunk's pairs in its own list of words become places in the list of all chunks.
    both = [part[ends].reshape(2, -1) for part, ends in zip(np.split(same, np.cumsum([len(x) for x in lists])[:-1]), read("ends"))]
    left, right = np.concatenate(both, axis=1)
    _, first, places = np.unique(left * len(known) + right, return_index=True, return_inverse=True)
    totals = np.bincount(places, np.concatenate(counts), len(first)).astype(np.int64)
    ends = np.cumsum([len(x) for x in counts])
    bucket, empty = table.column("bucket")[0].as_py(), dict.fromkeys(("once", "twice", "single", "opened", "served", "moves", "words", "pairs"))
    rows = [{"chunk": chunk, "bucket": bucket, "totals": _packed(part), **empty}
            for chunk, part in zip(table.column("chunk").to_pylist(), np.split(totals[places], ends[:-1]))]
    # A pair that occurs once has one table in every sweep, so only its words are counted.
    once, more = first[totals == 1], first[totals > 1]
    opened, served = (np.bincount(side[once], minlength=len(known)) for side in (left, right))
    moves = np.zeros(len(known), bool)
    moves[left[more]] = moves[right[more]] = True
    trained, rank = np.flatnonzero(moves | (opened + served > 0)), np.cumsum(moves) - 1
    rows.append({"chunk": None, "bucket": bucket, "totals": None, "once": len(once), "twice": int((totals == 2).sum()),
                 "single": known[trained].view(np.int64), "opened": opened[trained], "served": served[trained], "moves": moves[trained],
                 "words": known[moves].view(np.int64), "pairs": _packed(np.concatenate((rank[left[more]], rank[right[more]], totals[totals > 1])))})
    longs = pa.list_(pa.int64())
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), longs, longs, longs, pa.list_(pa.bool_()), longs, pa.binary()]
    return pa.table({name: pa.array([r[name] for r in rows], kind) for name, kind in zip(rows[0], kinds)})


def _tables(customers: np.ndarray, opened: np.ndarray, chance: np.ndarray, discount: float, seeds: np.ndarray, number: int) -> np.ndarray:
    """Tables of word pairs in a sweep, from the state before it: tables of the context, chance of the word in the parent."""
    return seat(customers, (STRENGTH + discount * opened) * chance, discount, mix(seeds + np.uint64(1000 * number)))


def _seat_pairs(discount: float, number: int):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        words = _words_of(left.column("words")[0])
        before, after, customers = _unpacked(left.column("pairs")[0].as_py()).astype(np.int64).reshape(3, -1)
        order = np.argsort(right.column("place").to_numpy())
        opened, chance = (right.column(c).to_numpy()[order].astype(float) for c in ("opened", "chance"))
        tables = _tables(customers, opened[before], chance[after], discount, _pair_seeds(words[before], words[after]), number)
        over = lambda places: pa.array(np.bincount(places, tables, len(words)).round().astype(np.int64))
        return pa.table({"word": pa.array(words.view(np.int64)), "opened": over(before), "served": over(after)})
    return run


def _seat_words(discount: float, pull: float, number: int):
    """Add the parent's tables of each word, whose customers are the tables of all contexts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            served, seeds = batch.column("served").to_numpy().astype(float), batch.column("word").to_numpy().view(np.uint64)
            parent = seat(served, np.full(len(served), pull), discount, mix(seeds + np.uint64(1000 * number + 999)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("word", "opened", "served", "moves")), pa.array(parent.astype(np.int64))],
                                             ["word", "opened", "served", "moves", "parent"])
    return run


def _parts(words: np.ndarray, parts: int) -> np.ndarray:
    return words.view(np.int64) % parts


def _send_words(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, words in zip(batch.column("chunk").to_pylist(), map(_words_of, batch.column("words"))):
                part = _parts(words, parts)
                order = np.argsort(part, kind="stable")
                found, heads = np.unique(part[order], return_index=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array([chunk] * len(found), pa.int64()),
                                                  pa.array([_packed(x, np.uint64) for x in np.split(words[order], heads[1:])], pa.binary())],
                                                 ["part", "chunk", "words"])
    return run


def _look_up(left: pa.Table, right: pa.Table) -> pa.Table:
    """What is known of the words (right) that chunks ask for (left), in the order in which they ask."""
    right = right.sort_by("word")
    known, n = right.column("word").to_numpy(), right.column("n").to_numpy()
    states = right.column("state").combine_chunks().flatten().to_numpy().reshape(len(known), -1)
    places = [np.searchsorted(known, _unpacked(x, np.int64)) for x in left.column("words").to_pylist()]
    return pa.table({"chunk": left.column("chunk"), "part": left.column("part"), "n": pa.array([_packed(n[at], np.int64) for at in places], pa.binary()),
                     "state": pa.array([_packed(states[at].T.ravel(), np.float32) for at in places], pa.binary())})


def _score_chunk(total: int, distinct: int, discount: float, side: int, numbers: list[int]):
    """Log probabilities of a chunk's documents (left) from what is known of its words and of its pairs (right)."""
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        row = {c: left.column(c)[0] for c in left.column_names}
        sizes, words = np.array(row["sizes"].as_py()), _words_of(row["words"])
        pairs = _Pairs(row["places"].as_py(), sizes, words, side)
        of_pairs = right.filter(right.column("totals").is_valid()).sort_by("bucket")
        of_words = right.filter(right.column("totals").is_null()).sort_by("part")
        customers = np.concatenate([_unpacked(x) for x in of_pairs.column("totals").to_pylist()]).astype(float)
        place = np.argsort(_parts(words, side * side), kind="stable")
        n, states = np.empty(len(words)), np.empty((len(words), len(numbers) + 1, 2))
        n[place] = np.concatenate([_unpacked(x, np.int64) for x in of_words.column("n").to_pylist()])
        states[place] = np.concatenate([_unpacked(x, np.float32).reshape(2 * len(numbers) + 2, -1).T for x in of_words.column("state").to_pylist()]).reshape(states.shape)
        chances = np.zeros(len(customers))
        for k, number in enumerate(numbers, 1):
            (before, now), chance = (states[pairs.left, j, 0] for j in (k - 1, k)), states[pairs.right, k, 1]
            tables = _tables(customers, before, states[pairs.right, k - 1, 1], discount, pairs.seeds, number)
            chances += (customers - discount * tables + (STRENGTH + discount * now) * chance) / (STRENGTH + n[pairs.left])
        doc = np.repeat(np.arange(len(sizes)), sizes + 1)
        over = lambda values: np.bincount(doc, values[pairs.places], len(sizes))
        return pa.table({"doc": row["docs"].values, "training": row["training"].values, "n_tokens": pa.array(sizes + 1),
                         "n_known": pa.array(over((n > 0).astype(float)[pairs.right]).round().astype(np.int64)),
                         "base_score": over(np.log10((n + 1) / (total + distinct + 1))[pairs.right]), "score": over(np.log10(chances / len(numbers)))})
    return run


def _discount(once: int, twice: int) -> float:
    return min(0.95, max(0.05, once / max(once + 2 * twice, 1)))


def score_texts(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text", sweeps: int = 4, kept: int = 2) -> DataFrame:
    """Log10 probability of every text under a model of the documents for which ``training`` is true.

    Tokens are what stands between ASCII white space, with A to Z lower-cased, and one end per text; a null text has
    only the end. All words that no training text has are one more word to the model. Columns: key, training,
    n_tokens, n_known (those that occur in training texts), train_tokens, base_score (single words, with one added to
    each count) and score, in which each word depends on the one before. Perplexity is ``10 ** (-score / n_tokens)``.
    """
    source = docs.select(F.col(key).cast("long").alias("doc"), F.coalesce(training, F.lit(False)).alias("training"), F.col(text).alias("text"))
    chunks = stored(source.mapInArrow(_count_words, _CHUNK))
    words = stored(chunks.select(F.explode(F.arrays_zip("words", "counts")).alias("w")).groupBy(F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("n")))
    total, distinct, once, twice = (x or 0 for x in words.agg(F.sum("n"), *[F.count_if(F.expr(x)) for x in ("n > 0", "n = 1", "n = 2")]).first())
    tokens = chunks.select(F.sum(F.expr("aggregate(sizes, 0L, (a, n) -> a + n + 1)"))).first()[0] or 0
    side = math.isqrt(max(BUCKETS, tokens // BUCKET_PAIRS) - 1) + 1
    settled = stored(chunks.select("chunk", "places", "sizes", "training", "words")
                     .mapInArrow(_send_pairs(side), "bucket long, chunk long, words binary, ends binary, counts binary")
                     .groupBy("bucket").applyInArrow(_settle_bucket, _SETTLED))
    of_training = settled.where("chunk IS NULL")
    above, discount = _discount(once, twice), _discount(*(x or 0 for x in of_training.agg(F.sum("once"), F.sum("twice")).first()))
    sums = [F.sum(c).alias(c) for c in ("opened", "served")]
    # Only words of repeated pairs get new tables in a sweep; the counts of all others are settled here.
    single = stored(of_training.select(F.inline(F.arrays_zip(F.col("single").alias("word"), "opened", "served", "moves")))
                    .groupBy("word").agg(*sums, F.max("moves").alias("moves")))
    moving, still = single.where("moves"), single.where("NOT moves")
    repeated = of_training.where(F.size("words") > 0).select("bucket", "words", "pairs")

    def state(tables: DataFrame, customers: float, parents: float) -> DataFrame:
        chance = (F.col("served") - above * F.col("parent") + (STRENGTH + above * parents) / (distinct + 1)) / (STRENGTH + customers)
        return tables.select("word", F.col("opened").cast("float").alias("opened"), chance.cast("float").alias("chance"))

    # At first every customer has a table of its own.
    parents = distinct
    states = [state(words.select("word", F.col("n").alias("opened"), F.col("n").alias("served"), F.least("n", F.lit(1)).alias("parent")), total, parents)]
    asking = states[0]
    unseen = [(STRENGTH + above * parents) / (distinct + 1) / (STRENGTH + total)]  # chance of a word that no training text has
    for number in range(1, sweeps + 1):
        asked = repeated.select(F.col("bucket").alias("own"), F.posexplode("words").alias("place", "word")).join(asking, "word").drop("word")
        drawn = repeated.groupBy("bucket").cogroup(asked.groupBy("own")).applyInArrow(_seat_pairs(discount, number), "word long, opened long, served long")
        seated = moving.drop("moves").unionByName(drawn).groupBy("word").agg(*sums).withColumn("moves", F.lit(True)).unionByName(still)
        tables = stored(seated.mapInArrow(_seat_words(above, (STRENGTH + above * parents) / (distinct + 1), number),
                                          "word long, opened long, served long, moves boolean, parent long"))
        customers, parents = (x or 0 for x in tables.agg(F.sum("served"), F.sum("parent")).first())
        states.append(state(tables, customers, parents))
        asking = state(tables.where("moves"), customers, parents)
        unseen.append((STRENGTH + above * parents) / (distinct + 1) / (STRENGTH + customers))

    known = words
    for k, (one, new) in enumerate(list(zip(states, unseen))[-kept - 1:]):
        known = (known.join(one.select("word", F.array("opened", "chance").alias(f"state_{k}")), "word", "left")
                 .withColumn(f"state_{k}", F.coalesce(f"state_{k}", F.array(F.lit(0.0), F.lit(new)).cast("array<float>"))))
    known = known.select("word", "n", F.concat(*[f"state_{k}" for k in range(kept + 1)]).alias("state"))
    of_words = (chunks.select("chunk", "words").mapInArrow(_send_words(side * side), "part long, chunk long, words binary").groupBy("part")
                .cogroup(known.groupBy(F.pmod("word", F.lit(side * side))))
                .applyInArrow(_look_up, "chunk long, part long, n binary, state binary"))
    right = of_words.unionByName(settled.where("chunk IS NOT NULL").select("chunk", "bucket", "totals"), allowMissingColumns=True)
    scored = (chunks.select(F.col("chunk").alias("own"), "docs", "training", "sizes", "places", "words").groupBy("own").cogroup(right.groupBy("chunk"))
              .applyInArrow(_score_chunk(total, distinct, discount, side, list(range(sweeps - kept + 1, sweeps + 1))),
                            "doc long, training boolean, n_tokens long, n_known long, base_score double, score double"))
    return scored.select(F.col("doc").alias(key), "training", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
