"""Encoding and decoding with merge-type (BPE) SentencePiece vocabularies.

Merging is not replayed. A piece can end a text's encoding exactly if it may stand behind the last piece of what comes
before it, so one pass over all vocabulary matches fills a table with each prefix's unique last piece, and the ids are
read from that table backwards. Whether two pieces may stand side by side depends on those two alone.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellplan.llm.texts import slices

SPACE = "▁"
#: Encoded words that a task keeps; the memory grows by about 300 bytes for each.
MOST_WORDS = 800_000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their scores, the first id of the 256 byte pieces, and the ids that stand for no text."""

    pieces: list[str]
    scores: list[float]
    bytes_from: int
    silent: frozenset[int]
    begin: int
    end: int

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        return cls([model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids],
                   next(i for i in ids if model.is_byte(i)),
                   frozenset(i for i in ids if model.is_control(i) or model.is_unknown(i)), model.bos_id(), model.eos_id())


class _Words(dict):
    """Ids of words seen before, as little-endian bytes; others are encoded when asked for."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MOST_WORDS:
            self.clear()
        self[word] = ids = array("I", self.encode(SPACE + word)).tobytes()
        return ids


class Codec:
    """Encodes texts to ids and ids back to texts."""

    def __init__(self, vocabulary: Vocabulary):
        v = self.vocabulary = vocabulary
        special = v.silent | frozenset(range(v.bytes_from, v.bytes_from + 256))
        self.ids = {piece: i for i, piece in enumerate(v.pieces) if i not in special}
        self.length = [len(p) for p in v.pieces]
        texts = [b"" if i in v.silent else bytes([i - v.bytes_from]) if i in special
                 else p.replace(SPACE, " ").encode() for i, p in enumerate(v.pieces)]
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.text_size = np.array([len(t) for t in texts])
        self.text_from = np.cumsum(self.text_size) - self.text_size
        self.parts: dict[int, tuple[int, int]] = {}
        self.matches = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            # Runs of spaces have equal scores, so their merges depend on the place; they are merged one by one below.
            if piece.startswith(SPACE * 2) or not self._reachable(piece, i):
                continue
            self.matches.add_word(piece, i)
        self.matches.make_automaton()
        self.fits: dict[int, bool] = {}
        self.runs: dict[int, list[int]] = {}
        self.words = _Words(self._prefix_table)

    def _merge(self, text: str) -> tuple[list[str], tuple[str, str] | None]:
        """Merge neighbours in order of score, the left one first; also the two sides of the last merge."""
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, int, str]] = []
        last = None

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(parts) and (i := self.ids.get(both := parts[left] + parts[right])) is not None:
                heapq.heappush(queue, (-self.vocabulary.scores[i], left, right, both))

        for k in range(len(parts) - 1):
            offer(k, k + 1)
        while queue:
            _, left, right, both = heapq.heappop(queue)
            if parts[left] is None or parts[right] is None or after[left] != right or parts[left] + parts[right] != both:
                continue
            last = parts[left], parts[right]
            parts[left], parts[right] = both, None
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [p for p in parts if p is not None], last

    def _reachable(self, piece: str, i: int) -> bool:
        """Whether merging a piece's own text gives that piece; notes the two pieces of its last merge."""
        if len(piece) == 1:
            return True
        merged, last = self._merge(piece)
        if len(merged) > 1:
            return False
        self.parts[i] = self.ids[last[0]], self.ids[last[1]]
        return True

    def _side_by_side(self, left: int, right: int) -> bool:
        """Whether two pieces stay apart when their joint text is merged.

        Takes the merges of both back, the latest first. A merge across the border would have come first if its score
        beats that of the next merge on either side; on equal scores the left one wins.
        """
        pieces, scores, ids, parts = self.vocabulary.pieces, self.vocabulary.scores, self.ids, self.parts
        left_next = right_next = float("-inf")
        while True:
            across = ids.get(pieces[left] + pieces[right])
            if across is not None and scores[across] > left_next and scores[across] >= right_next:
                return False
            left_parts, right_parts = parts.get(left), parts.get(right)
            if left_parts is None and right_parts is None:
                return True
            if right_parts is None or left_parts is not None and scores[left] < scores[right]:
                left_next, right_next, left = scores[left], float("-inf"), left_parts[1]
            else:
                left_next, right_next, right = float("-inf"), scores[right], right_parts[0]

    def _prefix_table(self, text: str) -> list[int]:
        """Ids of a text without two neighbouring spaces."""
        length, fits, size = self.length, self.fits, len(self.length)
        last: list[int | None] = [None] * len(text)
        for end, piece in self.matches.iter(text):
            if last[end] is not None:
                continue
            begin = end - length[piece]
            if begin >= 0 and (previous := last[begin]) is not None:
                key = previous * size + piece
                fit = fits.get(key)
                if fit is None:
                    if len(fits) >= MOST_WORDS:
                        fits.clear()
                    fits[key] = fit = self._side_by_side(previous, piece)
                if not fit:
                    continue
            last[end] = piece
        ids, at = [], len(text) - 1
        while at >= 0:
            piece = last[at]
            if piece is None:  # a character that the vocabulary lacks
                ids.extend(self.vocabulary.bytes_from + b for b in reversed(text[at].encode("utf-8", "replace")))
                at -= 1
            else:
                ids.append(piece)
                at -= length[piece]
        ids.reverse()
        return ids

    def _run(self, spaces: int) -> list[int]:
        if spaces not in self.runs:
            if len(self.runs) > 1000:
                self.runs.clear()
            self.runs[spaces] = [self.ids[p] for p in self._merge(SPACE * spaces)[0]]
        return self.runs[spaces]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text without begin and end ids."""
        if not text:
            return np.empty(0, np.uint32)
        words = text.replace(SPACE, " ").split(" ")
        if "" not in words:
            return np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.uint32)
        out, spaces, lone = [], 0, array("I", [self.ids[SPACE]]).tobytes()
        for word in words:
            if not word:
                spaces += 1
                continue
            ids = self.words[word]
            if spaces:
                if ids.startswith(lone):  # the word leaves its space to the run before it
                    spaces, ids = spaces + 1, ids[4:]
                out.append(array("I", self._run(spaces)).tobytes())
                spaces = 0
            out.append(ids)
        if spaces:
            out.append(array("I", self._run(spaces)).tobytes())
        return np.frombuffer(b"".join(out), np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        """Text of ids; control ids stand for none, and the space put before every text goes."""
        sizes = self.text_size[ids]
        ends = np.cumsum(sizes)
        at = np.repeat(self.text_from[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        text = self.text[at].tobytes().decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


_codecs: dict[int, Codec] = {}


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ids (little-endian unsigned 32-bit, with begin and end ids) and decoded, their text.

    A null text counts as empty: its ids are the begin and end ids, its decoded text is empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(tuple(shared.value.pieces))
        if key not in _codecs:  # a Python worker serves many tasks
            _codecs.clear()
            _codecs[key] = Codec(shared.value)
        codec = _codecs[key]
        begin, end = (np.array([i], np.uint32) for i in (shared.value.begin, shared.value.end))
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for first, stop in slices(texts):
                ids = [np.concatenate((begin, codec.encode(t or ""), end)) for t in texts[first:stop]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").slice(first, stop - first), pa.array([i.tobytes() for i in ids], pa.binary()),
                     pa.array([codec.decode(i) for i in ids], pa.string())], ["doc", "ids", "decoded"])

    kind = dict(docs.dtypes)[id_column]
    return (docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
            .mapInArrow(run, f"doc {kind}, ids binary, decoded string").withColumnRenamed("doc", id_column))
