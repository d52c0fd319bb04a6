"""Chat formatting with a round-trip check of every turn.

A conversation is written as one ``<|im_start|>role``, text, ``<|im_end|>`` block per turn. Every block is parsed again;
while the role and text that come back differ from the source, the conflicting control strings in them are escaped.
The blocks of a conversation, in turn order, are its formatted text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"

#: Strings that tokenizers commonly turn into control ids: none may stand in a turn's text as it is.
CONTROLS = (OPEN, CLOSE, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


@dataclass(frozen=True)
class Turn:
    """A parsed turn and where its escaped text stands in the block."""

    role: str
    text: str
    start: int
    length: int


class ChatTemplate:
    """Writes and reads turns. Escaping puts a backslash behind a control string's first character."""

    def __init__(self, controls: tuple[str, ...] = CONTROLS):
        rest = "|".join(re.escape(c[0]) + r"(?=\\*" + re.escape(c[1:]) + ")" for c in controls)
        self._escapable = re.compile(f"(?:{rest})")
        self._escaped = re.compile("(" + rest + r")\\")
        self._control = re.compile("|".join(map(re.escape, controls)))

    def escape(self, text: str) -> str:
        return self._escapable.sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(lambda m: m[1], text)

    def parse(self, block: str) -> Turn | None:
        """The turn of one block, or None where the block breaks the grammar."""
        head = block.find("\n")
        if not block.startswith(OPEN) or head < 0 or not block.endswith(CLOSE + "\n"):
            return None
        role, text = block[len(OPEN):head], block[head + 1:-len(CLOSE) - 1]
        if self._control.search(role) or self._control.search(text):
            return None
        role = re.sub(r"\\(n|\\)", lambda m: "\n" if m[1] == "n" else "\\", self.unescape(role))
        return Turn(role, self.unescape(text), head + 1, len(text))

    def format(self, role: str | None, text: str | None) -> tuple[str, Turn]:
        """Block of one turn, escaped as far as needed to read back the same; a null role or text is empty."""
        role, text = role or "", text or ""
        written = role, text
        while True:
            block = f"{OPEN}{written[0]}\n{written[1]}{CLOSE}\n"
            turn = self.parse(block)
            if turn and (turn.role, turn.text) == (role, text):
                return block, turn
            if written != (role, text):
                raise ValueError(f"control strings overlap, so this turn cannot be escaped: {block[:200]!r}")
            written = self.escape(role.replace("\\", r"\\").replace("\n", r"\n")), self.escape(text)


def format_turns(turns: DataFrame, trained_roles: tuple[str, ...] = ("assistant",), template: ChatTemplate | None = None) -> DataFrame:
    """Columns conv_id, turn, block, loss_start, loss_length for every row of conv_id, turn, role, text.

    The loss span (code points, from 0) covers the text of turns by ``trained_roles``; elsewhere its length is null.
    Repeated rows stay. Each turn is formatted where it is read: conversations are not gathered.
    """
    template = template or ChatTemplate()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [template.format(r, t) for r, t in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist())]
            trained = [t.role in trained_roles for _, t in done]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), pa.array([b for b, _ in done], pa.string()),
                 pa.array([t.start if m else None for (_, t), m in zip(done, trained)], pa.int64()),
                 pa.array([t.length if m else None for (_, t), m in zip(done, trained)], pa.int64())],
                ["conv_id", "turn", "block", "loss_start", "loss_length"])

    return (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
            .mapInArrow(run, "conv_id long, turn long, block string, loss_start long, loss_length long"))


DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                     ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def conversation_digests(blocks: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """What reads back from formatted conversations, one row each, to compare with the source or an earlier run.

    turns_sha256 covers role, newline, text, newline of every turn; loss_sha256 the unescaped text of all loss spans;
    formatted_chars counts the formatted text. Blocks stream through in turn order (equal turn numbers: by their text),
    so a very long conversation is never held in memory.
    """
    template = template or ChatTemplate()
    def digest(now: list) -> dict:
        conv, turns, all_text, chars, loss_text, length = now
        return {"conv_id": conv, "n_turns": turns, "turns_sha256": all_text.hexdigest(), "loss_chars": chars,
                "loss_sha256": loss_text.hexdigest(), "formatted_chars": length}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for conv, block, start, length in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "block", "loss_start", "loss_length"))):
                if now is None or conv != now[0]:
                    if now is not None:
                        done.append(digest(now))
                    now = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                turn = template.parse(block)
                now[1] += 1
                now[2].update(f"{turn.role}\n{turn.text}\n".encode())
                now[5] += len(block)
                if length is not None:
                    text = template.unescape(block[start:start + length])
                    now[3] += len(text)
                    now[4].update(text.encode())
            yield pa.RecordBatch.from_pylist(done, DIGESTS)
        if now is not None:
            yield pa.RecordBatch.from_pylist([digest(now)], DIGESTS)

    return (blocks.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "block")
            .mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
