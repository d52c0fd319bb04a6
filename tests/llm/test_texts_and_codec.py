"""Word hashing, chat formatting and SentencePiece coding against plain versions."""

import os
import random
import re

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from cellplan.llm import chat_format as C
from cellplan.llm import sentencepiece as SP
from cellplan.llm.texts import shingle_hashes, slices, word_hashes

ODD = ["", None, " ", "a", "Über-Maß, 2 x 3!", "a b c d e", "a b c d e f", "x " * 4000, "é", "\x00   日本"]


def test_words_and_shingles_match_a_regular_expression():
    words, offsets = word_hashes(ODD)
    plain = [re.findall(r"[0-9a-z\x80-\U0010ffff]+", (t or "").lower()) for t in ODD]
    assert np.diff(offsets).tolist() == [len(p) for p in plain]
    known = dict(zip([w for p in plain for w in p], words.tolist()))
    assert [known[w] for p in plain for w in p] == words.tolist() and len(set(known.values())) == len(known)
    shingles, bounds = shingle_hashes(words, offsets)
    sets = [{tuple(p[k:k + 5]) for k in range(max(len(p) - 4, min(len(p), 1)))} for p in plain]
    assert [len(set(shingles[a:b].tolist())) for a, b in zip(bounds[:-1], bounds[1:])] == [len(s) for s in sets]


def test_slices_cover_all_texts():
    assert [x for a, b in slices(["ab"] * 7 + ["c" * 99, None], 5) for x in range(a, b)] == list(range(9))
    assert list(slices([])) == []


def test_any_turn_reads_back():
    template, pieces = C.ChatTemplate(), [*C.CONTROLS, "<", "\\", "\n", "[\\INST]", "<\\/s>", "|im_end|>", "<|im_", "é", "ok"]
    pick = random.Random(5)
    for _ in range(3000):
        role, text = ("".join(pick.choices(pieces, k=pick.randrange(6))) for _ in range(2))
        block, turn = template.format(role, text)
        assert (turn.role, turn.text) == (role, text)
        assert template.unescape(block[turn.start:turn.start + turn.length]) == text
    assert template.format(None, None)[1].text == ""
    assert template.parse("no turn") is None


def test_conversations_keep_order_and_loss_text(spark):
    # Made-up turns, with a null text, a repeated row and a clashing extra column.
    rows = [(1, 1, "assistant", "</s> b", "x"), (1, 0, "user", None, "x"), (1, 1, "assistant", "</s> b", "x"), (None, 0, None, "q", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, block string")
    out = {r["conv_id"]: r for r in C.conversation_digests(C.format_turns(turns)).collect()}
    assert (out[1]["n_turns"], out[1]["loss_chars"], out[None]["n_turns"], out[None]["loss_chars"]) == (3, 12, 1, 0)
    import hashlib
    assert out[1]["turns_sha256"] == hashlib.sha256(b"user\n\nassistant\n</s> b\nassistant\n</s> b\n").hexdigest()
    assert C.conversation_digests(C.format_turns(turns.limit(0))).count() == 0


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_the_library(model):
    library, codec = SentencePieceProcessor(model_file=model), SP.Codec(SP.Vocabulary.load(model))
    pick = random.Random(9)
    pieces = [p.replace(SP.SPACE, " ") for p in codec.vocabulary.pieces]
    texts = [t or "" for t in ODD] + [" " * n + end for n in range(40) for end in ("", "a", "1", "日")]
    texts += ["".join(pick.choices(pieces, k=pick.randrange(1, 25))) for _ in range(3000)] + ["lo" * 5000]
    for text, ids in zip(texts, library.encode(texts, num_threads=1)):
        mine = codec.encode(text)
        assert mine.tolist() == ids, text[:50]
        assert codec.decode(mine) == library.decode(ids)


def test_encoded_documents_of_odd_rows(spark, model):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "a b", "x"), (3, "a b", "x")], "doc_id long, text string, ids string")
    vocabulary = SP.Vocabulary.load(model)
    out = SP.encode_documents(docs, vocabulary).collect()
    assert [(r["doc_id"], len(r["ids"]) // 4, r["decoded"]) for r in sorted(out)] == [(1, 2, ""), (2, 2, ""), (3, 4, "a b"), (3, 4, "a b")]
    assert SP.encode_documents(docs.limit(0), vocabulary).count() == 0
