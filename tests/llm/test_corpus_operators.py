"""Operators on made-up documents, against brute force or held-out rows, with odd rows among them."""

import itertools
import math
import random

import numpy as np
import pytest

from cellplan.llm import language_model as LM
from cellplan.llm import near_dedup as N
from cellplan.llm.decontamination import contained_items
from cellplan.llm.fingerprints import fingerprint_texts, likeness, similar_texts, with_fingerprints
from cellplan.llm.language_id import UNKNOWN, fit_languages, identify_languages
from cellplan.llm.language_model import score_texts
from cellplan.llm.quality import fit_importance, good_share, importance, resample
from cellplan.llm.token_counts import document_lengths, token_files
from cellplan.llm.toxicity import fit_toxicity, score_toxicity

PICK = random.Random(11)
SYLLABLES = {"a": ["ka", "ro", "ti", "men", "sul"], "b": ["ß", "öd", "gru", "pfe", "cht"]}


def prose(words: int, language: str = "a") -> str:
    """Made-up text of one of two languages."""
    return " ".join("".join(PICK.choices(SYLLABLES[language], k=PICK.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    PICK.seed(11)  # the same texts, whichever tests ran before
    texts = [prose(60, "ab"[k % 2]) for k in range(240)] + [None, "", "?! 12", "one", prose(9000)]
    rows = [(k, t, "ab"[k % 2] if k < 240 else None, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string").repartition(3).cache()


def edited(text: str, share: float) -> str:
    return " ".join(w if PICK.random() > share else prose(1) for w in text.split())


def components(texts: dict[int, str], threshold: float = 0.8) -> dict[int, int]:
    sets = {k: {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for k, t in texts.items()}
    own = {k: k for k in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        both = len(sets[a] & sets[b])
        if (texts[a] or "") == (texts[b] or "") or both and both >= threshold * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((own[a], own[b]))
            own = {k: low if v == high else v for k, v in own.items()}
    return own


def test_near_duplicate_classes_equal_brute_force(spark):
    texts, original = {}, prose(150)
    for k in range(60):  # edited copies of one text, some of them linked only through others
        texts[len(texts)] = edited(original, k / 1500)
    passage = prose(60)
    for _ in range(40):  # a shared passage does not make texts alike
        texts[len(texts)] = passage + " " + prose(60)
    texts |= dict(enumerate([None, "", "one", "one", "two words", original, original, prose(300)], len(texts)))
    frame = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, doc string")
    want = components(texts)
    assert {r["doc_id"]: r["class_id"] for r in N.near_duplicates(frame).collect()} == want
    assert {r["doc_id"]: r["class_id"] for r in similar_texts(frame).collect()} == want
    assert N.near_duplicates(frame.limit(0)).count() == 0


def test_sketches_estimate_weighted_similarity():
    a, b = np.arange(900, dtype=np.uint64), np.arange(300, 1200, dtype=np.uint64)
    sketches = N.prob_minhash(np.concatenate((a, b)), np.ones(1800), np.array([0, 900, 1800, 1800]), 2000)
    assert abs((sketches[0] == sketches[1]).mean() - 0.5) < 0.06
    assert (sketches[2] == 0).all()


def test_benchmark_items_are_found_in_long_texts(spark):
    items = [(k, prose(n)) for k, n in enumerate((12, 20, 45, 200))] + [(90, None), (91, ""), (92, "hi")]
    changed = items[2][1].split()
    changed[20] = "other"
    texts = [prose(5000) + " " + items[k][1] + " " + prose(300) for k in range(4)] + [prose(400), None, "", "Hi!", prose(700) + " " + " ".join(changed)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, item string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["containment"] for r in contained_items(docs, bench).collect()}
    assert set(found) == {(0, 0), (1, 1), (2, 2), (3, 3), (7, 92), (8, 2)} and found[8, 2] < 1 == found[0, 0]
    assert contained_items(docs, bench.limit(0)).count() == contained_items(docs.limit(0), bench).count() == 0


def test_items_of_any_length_equal_brute_force(spark):
    PICK.seed(5)
    vocabulary = prose(40).split()  # few words, so that short items occur by chance
    # Made-up items for the test of 1 to 14 words, some repeated, and texts that hold parts of them.
    items = [(k, " ".join(PICK.choices(vocabulary, k=1 + k % 14))) for k in range(280)] + [(900, "!"), (901, None), (902, "ka ka ka ka ka ka ka"), (902, "ka ka ka ka ka ka ka")]
    texts = [" ".join(PICK.choices(vocabulary, k=PICK.choice([1, 3, 40, 3000])) + (PICK.choice(items)[1] or "").split()[PICK.randint(0, 1):]
                      + PICK.choices(vocabulary, k=9)) for _ in range(80)] + [items[3][1], "ka " * 300, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def parts(text: str | None, width: int) -> set:
        words = (text or "").split()
        return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}

    def expected(inside_from: int) -> dict:
        found = {}
        for doc, text in enumerate(texts):
            held = {width: parts(text, width) for width in range(1, 6)}
            for item, words in items:
                size = len((words or "").split()) if words != "!" else 0
                own = parts(words, min(size, 5)) if size else set()
                if 0 < size < inside_from and (text or "").split() != words.split():
                    continue
                if own and len(own & held[min(size, 5)]) >= 0.8 * len(own):
                    found[doc, item] = len(own & held[min(size, 5)]) / len(own)
        return found

    for inside_from in (1, 5):
        rows = contained_items(docs, spark.createDataFrame(items, "item_id long, text string"), inside_from=inside_from).collect()
        assert {(r["doc_id"], r["item_id"]): r["containment"] for r in rows} == pytest.approx(expected(inside_from))


def test_fingerprints_estimate_similarity(spark):
    text = prose(2000)
    half = text[:len(text) // 2]
    a, b, c = fingerprint_texts([text, half + " " + prose(1000), text])
    rows = spark.createDataFrame([(a, b), (a, c)], "a string, b string").select(likeness("a", "b").alias("x")).collect()
    assert abs(rows[0]["x"] - 1 / 3) < 0.15 and rows[1]["x"] == 1
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "w")], "doc_id long, text string")
    assert len({r["f"] for r in with_fingerprints(odd, {"text": "f"}).collect()}) == 2


def test_languages_of_held_out_texts(docs):
    out = {r["doc_id"]: r for r in identify_languages(docs, fit_languages(docs.where("doc_id % 3 != 0"))).collect()}
    assert all(out[k]["lang_pred"] == "ab"[k % 2] for k in range(0, 240, 3))
    assert [out[k]["lang_pred"] for k in (240, 241, 242)] == [UNKNOWN] * 3 and len(out) == docs.count()
    one = {r["doc_id"]: r["familiar"] for r in identify_languages(docs, fit_languages(docs.where("lang = 'a'"))).collect()}
    assert all(one[k] == (k % 2 == 0) for k in range(240)) and one[244] and not one[240]
    nothing = identify_languages(docs, fit_languages(docs.limit(0)))
    assert {r["lang_pred"] for r in nothing.collect()} == {UNKNOWN}


def test_toxicity_of_held_out_texts(spark):
    rows = [(k, (prose(40) + " you idiot and moron " + prose(9)) if k % 4 == 0 else prose(50), int(k % 4 == 0)) for k in range(400)] + [(400, None, 0), (401, "", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs, labels = frame.select("doc_id", "text"), frame.select("doc_id", "toxic")
    out = {r["doc_id"]: r["score"] for r in score_toxicity(docs, fit_toxicity(docs, labels.where("doc_id % 3 != 0"))).collect()}
    assert len(out) == 402 and all((out[k] >= 0.7) == (k % 4 == 0) for k in range(0, 400, 3)) and out[400] < 0.7
    assert {r["score"] for r in score_toxicity(docs, fit_toxicity(docs, labels.limit(0))).collect()} == {0.0}


def test_resampling_prefers_texts_like_the_good_ones(spark):
    rows = [(k, prose(50) if k % 5 else " ".join(w + "%%%" for w in prose(50).split()), int(k % 5 > 0)) for k in range(1000)] + [(1000, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    weights = importance(frame, fit_importance(frame, frame.where("quality = 1").select("doc_id")))
    out = {r["doc_id"]: r["selected"] for r in resample(weights, 0.8).collect()}
    assert abs(sum(out.values()) - 801) <= 1 and sum(out[k] for k in range(0, 1000, 5)) < 10
    assert 0.8 < good_share(frame.select("quality")) < 0.85 and good_share(frame.limit(0)) == 1
    assert resample(weights.limit(0), 0.5).count() == 0


def test_language_model_beats_single_words(docs):
    from pyspark.sql import functions as F
    out = {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id") % 7 != 2).collect()}
    assert len(out) == docs.count()
    held = [r for r in out.values() if r["doc_id"] % 7 == 2 and r["doc_id"] < 240]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    texts = {r["doc_id"]: (r["text"] or "").lower().split() + [None] for r in docs.collect()}
    from collections import Counter
    counts = Counter(w for k, t in texts.items() if k % 7 != 2 for w in t)
    total = sum(counts.values())
    for k, r in out.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in texts[k])
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(texts[k]), sum(counts[w] > 0 for w in texts[k]), total)
        assert math.isclose(r["base_score"], base, rel_tol=1e-6)
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_language_model_follows_the_order_of_words(spark):
    from pyspark.sql import functions as F
    words = [f"w{k}" for k in range(40)]
    ordered = [" ".join(words[k % 30:k % 30 + 10]) for k in range(300)]
    turned = [" ".join(reversed(t.split())) for t in ordered[:30]]
    docs = spark.createDataFrame(list(enumerate(ordered + turned)), "doc_id long, text string").repartition(3)
    out = {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id").between(30, 299)).collect()}
    for k in range(30):
        assert math.isclose(out[k]["base_score"], out[300 + k]["base_score"]) and out[k]["score"] > out[300 + k]["score"] + 5


def test_chances_of_all_texts_sum_to_one(spark):
    from pyspark.sql import functions as F
    training = ["a", "b", "a b", "b a", "a b", "", "a", "a a"] * 40
    every = [" ".join(t) for n in range(7) for t in itertools.product("abc", repeat=n)]  # c stands for all new words
    docs = spark.createDataFrame(list(enumerate(training + every)), "doc_id long, text string").repartition(3)
    rows = score_texts(docs, F.col("doc_id") < len(training)).where("not training").collect()
    assert 0.99 < sum(10 ** r["score"] for r in rows) < 1.0001


def test_token_files_are_split_at_separators(spark, tmp_path):
    np.array([5, 6, 9, 9, 1, 2, 3, 4, 5, 6, 7, 8, 9, 1], np.uint16).tofile(tmp_path / "a")
    np.array([9], np.uint16).tofile(tmp_path / "b")
    (tmp_path / "empty").write_bytes(b"")
    want = [("a", 0, 0, 2), ("a", 1, 3, 0), ("a", 2, 4, 8), ("a", 3, 13, 1), ("b", 0, 0, 0)]
    for size in (2, 6, 1000):
        out = document_lengths(token_files(spark, str(tmp_path)), 9, block_bytes=size).collect()
        assert sorted((r["path"].rpartition("/")[2], r["place"], r["start"], r["n_tokens"]) for r in out) == want


def test_texts_that_differ_in_repeats_only_are_near_duplicates(spark):
    texts = []
    for _ in range(12):
        start, line = prose(30), prose(10)
        texts += [" ".join([start] + [line] * n) for n in (2, 50)]  # 40 distinct shingles each
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["class_id"] for r in N.near_duplicates(frame).collect()} == {k: k - k % 2 for k in range(24)}


def test_a_word_is_looked_up_in_few_buckets_of_pairs():
    words = np.arange(5001).astype(np.uint64)
    row = np.ravel(np.column_stack((np.ones(5000, int), np.arange(1, 5001))))  # word 1 stands before every other word
    pairs = LM._Pairs(LM._packed(row), np.array([len(row)]), words, 8)
    assert len(np.unique(pairs.bucket)) > 8 and len(np.unique(pairs.bucket[pairs.left == 1])) <= 8


def test_small_numbers_are_packed_small():
    for values, kind in ((np.arange(20000) % 250, np.uint32), (np.array([0.5, 1e9, -3]), np.float32), (np.arange(0), np.uint64)):
        assert np.array_equal(LM._unpacked(LM._packed(values, kind), kind), values.astype(kind))
    assert len(LM._packed(np.random.default_rng(3).integers(0, 200, 20000))) < 25000
