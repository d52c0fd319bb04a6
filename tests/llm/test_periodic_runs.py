"""Periodic runs against a search over every period and word."""

import random

import numpy as np
import pytest

from cellplan.llm.periodic_runs import find_runs, periodic_runs, run_digests


def every_run(words, shortest=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                if i + period - start >= max(shortest, 2 * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_runs_equal_a_search_over_all_periods():
    pick = random.Random(5)
    for _ in range(400):
        texts = []
        for _ in range(pick.randint(1, 4)):
            words = [pick.randrange(pick.choice([1, 2, 3, 5])) for _ in range(pick.randint(0, 90))]
            if len(words) > 4:  # made up: the end repeats itself, at times with one wrong word
                begin = pick.randrange(len(words) - 1)
                period = pick.randint(1, max(1, (len(words) - begin) // 2))
                words = [w if i < begin else words[begin + (i - begin) % period] for i, w in enumerate(words)]
                words[pick.randrange(len(words))] = pick.choice([0, 9])
            texts.append(words)
        offsets = np.cumsum([0, *map(len, texts)])
        start, end, period = find_runs(np.array(sum(texts, []), np.uint64), offsets)
        want = [(a + first, n, p) for first, words in zip(offsets.tolist(), texts) for a, n, p in every_run(words)]
        assert list(zip(start.tolist(), (end - start).tolist(), period.tolist())) == want


def test_texts_with_and_without_runs(spark):
    song = " ".join(["la", "li", "lu"] * 5)
    texts = {0: "so " + song + " end", 1: None, 2: "", 3: " \t\n", 4: "one two", 5: "a b" * 3, 6: "x " * 40000, 7: song, 8: "A a " * 6}
    frame = spark.createDataFrame([(k, t, "x", 1) for k, t in texts.items()] + [(7, song, "y", 2), (None, song, None, None)],
                                  "doc_id long, text string, doc string, runs long")
    rows = periodic_runs(frame).collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(rows) == 11 and [r["runs"] for r in rows if r["doc_id"] == 7] == [[(0, 15, 3)]] * 2
    assert (found[0]["runs"], found[0]["collapsed"]) == ([(1, 15, 3)], "so la li lu end")
    assert [found[k]["n_words"] for k in (1, 2, 3, 4)] == [0, 0, 0, 2] and found[4]["collapsed"] == "one two"
    assert (found[6]["runs"], found[6]["collapsed"]) == ([(0, 40000, 1)], "x") and found[8]["runs"] == [(0, 12, 2)]
    longest = {r["doc_id"]: r for r in run_digests(periodic_runs(frame)).collect()}
    assert tuple(longest[0])[1:6] == (1, 1, 15, 3, 5000) and tuple(longest[1])[1:6] == (0, None, None, None, None)


def test_empty_table_and_short_runs(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    with pytest.raises(ValueError):
        find_runs(np.zeros(3, np.uint64), np.array([0, 3]), shortest=4)
