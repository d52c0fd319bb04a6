"""Personal data against plain patterns, and words that give a person away. All persons, addresses and numbers are made up."""

import random
import re

import pytest

from cellplan.llm.sanitise import KINDS, personal_data, sanitise, span_digests


def by_pattern(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])

    def luhn(number):
        return sum(sum(map(int, str(int(d) * (1 + k % 2)))) for k, d in enumerate(reversed(number))) % 10 == 0

    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 14 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m)) <= 15]
    return sorted(found)


def test_values_equal_plain_patterns():
    pick = random.Random(2)
    parts = ["a", "b.c", "@", "@", ".", "-", "+1", " ", "555", "0", "12", "255", "256", "4539 1488 0343 6467", "é", "_", "(", ")", "x@y.zz", "10.0.0.1"]
    for _ in range(20000):
        text = "".join(pick.choices(parts, k=pick.randint(1, 14)))
        assert personal_data(text) == by_pattern(text), text
    assert personal_data("a" * 200_000 + "@") == personal_data("1" * 200_000) == personal_data("") == []


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(4)
    said = lambda n: " ".join(pick.choice("ka ro ti men sul gru pfe".split()) + pick.choice("abcde") for _ in range(n))
    texts = {k: said(40) for k in range(300)}
    for k in range(5):  # Mira Voss is always next to one address, and the desk number is in every third text
        texts[k] = f"{said(9)} Mira Voss, mira@voss.example {said(9)}"
    for k in range(100, 200):
        texts[k] += " call the desk +1 (200) 555-0100 now " + said(3)
    copy = f"{said(9)} Copied person c@opy.example {said(9)}"
    return texts | {k: copy for k in range(300, 310)} | {310: None, 311: "", 312: "Mira was here, İ!", 313: said(30000)}


def test_words_that_disclose_a_person(spark, texts):
    rows = [(k, t, "x", 1) for k, t in texts.items()] + [(1, texts[1], "y", None), (None, "see 10.0.0.1", None, None)]
    found = sanitise(spark.createDataFrame(rows, "doc_id long, text string, spans string, row int").repartition(4))
    out = {r["doc_id"]: r for r in found.collect()}
    assert found.count() == len(rows) and out[None]["sanitised"] == "see [ip]"
    for k, text in texts.items():
        spans = [(s["start"], s["kind"], s["end"]) for s in out[k]["spans"]]
        assert [s for s in spans if s[1] != "term"] == [(a, KINDS[b], c) for a, b, c in by_pattern(text or "")]
        assert [text[a:b] for a, kind, b in spans if kind == "term"] == (["Mira", "Voss"] if k < 5 else ["Mira"] if k == 312 else [])
    assert "Mira" not in out[0]["sanitised"] and "Voss" not in out[0]["sanitised"] and "[email]" in out[0]["sanitised"]
    assert out[312]["sanitised"] == "[name] was here, İ!" and out[310]["sanitised"] == out[311]["sanitised"] == "" and out[20]["sanitised"] == texts[20]
    digest = {r["doc_id"]: r for r in span_digests(found).collect()}
    assert tuple(digest[150])[1:5] == (0, 0, 0, 1) and digest[312]["spans"] == "term:0:4"


def test_empty_table(spark):
    assert sanitise(spark.createDataFrame([], "doc_id long, text string")).count() == 0
