"""Collocations against counts of every phrase in plain Python."""

import random
import re
from collections import Counter

from cellplan.llm.phrases import collocations


def every_collocation(rows, support, most, inside=80):
    count, total = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            count.update((lang, tuple(words[i:i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    frequent = {k: a for k, a in count.items() if a >= support and len(k[1]) > 1}
    covered = set()
    for (lang, words), a in frequent.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                if 100 * a >= inside * frequent[lang, words[i:i + k]]:
                    covered.add((lang, words[i:i + k]))
    out = {}
    for (lang, words), a in frequent.items():
        if (lang, words) not in covered:
            cuts = [(2_000_000 * a // (count[lang, words[:k]] + count[lang, words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), count[lang, words[:k]], count[lang, words[k:]]))
    return {(lang, rank): (phrase.decode(), -a, left, right, total[lang], -score)
            for lang, found in out.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most], 1)}


def made_up(seed):
    pick = random.Random(seed)
    words = [a + b for a in ("ka", "ro", "É", "ü", "Mi") for b in ("n", "S", "-", "x1", "")]
    sayings = [" ".join(pick.choices(words, k=k)) for k in (2, 3, 4, 4, 5)]
    said = lambda: " ".join(pick.choice(sayings) if pick.random() < 0.2 else pick.choice(words) + pick.choice(["", "", ",", ".", "\n", "  "]) for _ in range(60))
    rows = [(said(), pick.choice(["a", "b", None])) for _ in range(400)]
    return rows + [(None, "a"), ("", None), (" .\t", "c"), ("one\x0btwo\x1fthree", "a")] + [rows[0]] * 40 + [(" ".join(sayings * 4000), "b")]


def test_collocations_equal_plain_counts(spark):
    rows = made_up(3)
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, phrase string, n long").repartition(5)
    for support, most in ((30, 2000), (12, 25)):
        found = {(r["lang"], r["rank"]): tuple(r)[2:] for r in collocations(frame, support=support, most=most).collect()}
        assert found == every_collocation(rows, support, most)


def test_phrases_that_share_a_bit_are_counted(spark, monkeypatch):
    monkeypatch.setattr("cellplan.llm.bit_table.TABLE_BITS", 1 << 10)
    rows = made_up(7)
    found = {(r["lang"], r["rank"]): tuple(r)[2:] for r in collocations(spark.createDataFrame(rows, "text string, lang string"), support=5).collect()}
    assert found == every_collocation(rows, 5, 2000)


def test_repeated_counts_are_not_sent_to_every_task(spark):
    plan = collocations(spark.createDataFrame([("a b c. " * 40, "x")], "text string, lang string"))._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("SortMergeJoin") == 2


def test_tables_without_frequent_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert collocations(spark.createDataFrame([(None, None), ("a b c", "x")], "text string, lang string")).count() == 0
