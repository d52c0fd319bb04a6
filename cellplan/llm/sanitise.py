"""Personal data in texts, and the words that give it away.

Email and IP addresses, card and phone numbers are found by their form. Besides these, a word can disclose whose data a text
is about: in the corpus it stands next to one address or number and hardly anywhere else. A value in a share p of all
documents holds -log2(p) bits; a word in documents of which a share q also has the value close by leaves -log2(q) of them.
Words that leave at most ``generalised`` bits are replaced by what kind of word they are, at most ``removed`` bits removed.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellplan.llm.bit_table import bit_table, in_table
from cellplan.llm.scratch import stored
from cellplan.llm.texts import mix, slices, word_hashes

KINDS = ("email", "ip", "card", "phone")
#: Words to each side of a value that count as close to it.
NEAR = 8
#: Distinct words that a task counts before it sends them on.
MOST_WORDS = 1_000_000
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Numbers are taken whole, so no part of one is tried again.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[A-Za-z0-9\x80-\U0010ffff]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def personal_data(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (a place in ``KINDS``) and end of each value, in code points, ordered by start and kind."""
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((match.start(), 2, match.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


def _value(text: str, kind: int) -> int:
    """Key of a value, however it is written."""
    plain = text.lower() if kind < 2 else "".join(filter(str.isdigit, text))
    return int.from_bytes(hashlib.blake2b(f"{kind}:{plain}".encode("utf-8", "replace"), digest_size=8).digest())


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words close to each value: one row for each document, value, word and surroundings; word 0 stands for the value itself."""
    for batch in batches:
        for text in batch.column("text").to_pylist():
            spans = personal_data(text) if text else []
            if not spans:
                continue
            plain, end = [], 0  # the text without the values
            for start, _, stop in spans:
                plain += [text[end:start], " " * (stop - max(start, end))]
                end = max(end, stop)
            plain = "".join(plain) + text[end:]
            rows = set()
            for start, kind, stop in spans:
                before = plain[max(0, start - 40 * NEAR):start].split(" ", start > 40 * NEAR)[-1]
                after = plain[stop:stop + 40 * NEAR].rsplit(" ", stop + 40 * NEAR < len(plain))[0]
                sides = [word_hashes([side])[0] for side in (before, after)]
                words = np.concatenate((sides[0][-NEAR:], sides[1][:NEAR]))
                value, around = _value(text[start:stop], kind), int(mix(np.array([mix(words).sum()], np.uint64))[0])
                rows.update((value, word, around) for word in (0, *words.tolist()))
            columns = np.array(sorted(rows), np.uint64).view(np.int64).T
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["value", "word", "around"])


def _known_words(batches: Iterator[pa.RecordBatch], table: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Each document's words that the table holds, once each: batch, place of the document in it, word."""
    for batch in batches if table.any() else ():
        texts = batch.column("text").to_pylist()
        for begin, end in slices(texts):
            words, offsets = word_hashes(texts[begin:end])
            held = np.flatnonzero(in_table(table, words))
            text = np.searchsorted(offsets, held, "right") - 1
            order = np.lexsort((words[held], text))
            text, words = text[order], words[held][order]
            first = (np.diff(text, prepend=-1) != 0) | np.append(True, words[1:] != words[:-1])[:len(words)]
            yield batch, begin + text[first], words[first]


def _words_of_each(table) -> object:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text, words in _known_words(batches, table.value):
            yield pa.RecordBatch.from_arrays([pa.array(batch.column("row").to_numpy()[text]), pa.array(words.view(np.int64))], ["row", "word"])
    return run


def _document_counts(table) -> object:
    """In how many documents of a task each word occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for _, _, some in _known_words(batches, table.value):
            words, place = np.unique(np.concatenate((words, some)), return_inverse=True)
            counts = np.bincount(place, np.concatenate((counts, np.ones(len(some), np.int64))), len(words)).astype(np.int64)
            if len(words) > MOST_WORDS:
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])
                words, counts = words[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])
    return run


def disclosing_words(docs: DataFrame, generalised: float = 1.0, removed: float = 0.2, contexts: int = 3, private: float = 5.0) -> DataFrame:
    """Words (as hashes) that leave at most ``generalised`` bits of some value, and whether they are to be removed.

    Needs columns row and text. Only values with ``private`` bits or more count, and only words that stand close to the value in
    ``contexts`` different surroundings or more, so that copies of one text prove nothing.
    """
    spark = docs.sparkSession
    near = stored(docs.select("text").mapInArrow(_contexts, "value long, word long, around long")
                  .groupBy("value", "word", "around").agg(F.count("*").alias("n"))
                  .groupBy("value", "word").agg(F.sum("n").alias("both"), F.count("*").alias("contexts")).where(F.col("contexts") >= contexts))
    values = near.where("word = 0").select("value", F.col("both").alias("documents"))
    table = spark.sparkContext.broadcast(bit_table(near.where("word != 0"), "word"))
    counts = docs.select("text").mapInArrow(_document_counts(table), "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    total = docs.count()
    left = (near.join(counts, "word").join(values, "value").where(-F.log2(F.col("documents") / total) >= private)
            .groupBy("word").agg(F.min(-F.log2(F.least(F.col("both") / F.col("n"), F.lit(1.0)))).alias("bits")))
    return stored(left.where(F.col("bits") <= generalised).select("word", (F.col("bits") <= removed).alias("removed")))


def _kind_of(word: str) -> str:
    return "[number]" if word.isdigit() else "[name]" if word[0].isupper() else "[word]"


def _sanitise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    for batch in batches:
        texts, words = (batch.column(c).to_pylist() for c in ("text", "words"))
        for begin, end in slices(texts):
            spans, clean = [], []
            for text, known in zip(texts[begin:end], words[begin:end]):
                text = text or ""
                found = [(a, k, b, f"[{KINDS[k]}]") for a, k, b in personal_data(text)]
                if known:
                    removed = {w["word"]: w["removed"] for w in known}
                    said = [m for m in _WORD.finditer(text)]
                    hashes = word_hashes([m[0] for m in said])[0].view(np.int64).tolist()
                    covered = np.zeros(len(text) + 1, bool)
                    for a, _, b, _ in found:
                        covered[a:b] = True
                    found += [(m.start(), len(KINDS), m.end(), "" if removed[h] else _kind_of(m[0]))
                              for m, h in zip(said, hashes) if h in removed and not covered[m.start():m.end()].any()]
                    found.sort()
                parts, last = [], 0
                for a, _, b, instead in found:
                    if a >= last:
                        parts += [text[last:a], instead]
                    last = max(last, b)
                spans.append([{"kind": (*KINDS, "term")[k], "start": a, "end": b} for a, k, b, _ in found])
                clean.append("".join(parts) + text[last:])
            yield pa.RecordBatch.from_arrays([batch.column("doc").slice(begin, end - begin), pa.array(spans, pa.list_(item)), pa.array(clean, pa.string())],
                                             ["doc", "spans", "sanitised"])


def sanitise(docs: DataFrame, key: str = "doc_id", text: str = "text", **limits: float) -> DataFrame:
    """Every text with its personal data and disclosing words replaced, and where they stood.

    Columns: key, spans (kind, start and end in code points, by start and then kind: email, ip, card, phone, term) and
    sanitised. ``limits`` are those of :func:`disclosing_words`. A null or empty text has no spans and becomes empty. Repeated
    rows and null keys keep a row each; equal rows get the same result. Other columns are ignored.
    """
    source = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"), F.xxhash64(key, text).alias("row"))
    words = disclosing_words(source, **limits)
    table = docs.sparkSession.sparkContext.broadcast(bit_table(words, "word"))
    # Stored, so that its size is known: Spark then sends it to the texts if it is small, and shuffles both if not.
    said = stored(source.select("row", "text").mapInArrow(_words_of_each(table), "row long, word long").join(words, "word")
                  .groupBy("row").agg(F.collect_set(F.struct("word", "removed")).alias("words")))
    return (source.join(said, "row", "left").select("doc", "text", "words")
            .mapInArrow(_sanitise, f"doc {dict(docs.dtypes)[key]}, spans {SPANS}, sanitised string").withColumnRenamed("doc", key))


def span_digests(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Number of values of each kind, a digest of where they stand, all spans as text, and a digest of the sanitised text."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(key, *map(count, KINDS), F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), F.sha2("sanitised", 256).alias("sanitised_sha256"))
