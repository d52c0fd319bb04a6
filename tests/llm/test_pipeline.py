"""The corpus pipeline on a small corpus: each stage drops what it should and keeps the columns of documents."""

import random

import pytest

import corpus_pipeline as P

PICK = random.Random(3)


def prose(words: int) -> str:
    """Made-up text."""
    return " ".join("".join(PICK.choices(["ka", "ro", "ti", "men", "sul", "ve"], k=PICK.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    item = prose(25)
    texts = [prose(80) for _ in range(300)]
    texts += [None, "", "12 !!"] + [" ".join(w + "%%%" for w in prose(60).split()) for _ in range(30)]  # 300-332: rejected
    texts += [texts[0], texts[1] + " end", prose(40) + " " + item + " " + prose(40)]  # 333-335: copy, near copy, leak
    texts += [" ".join("".join(PICK.choices(["ка", "ро", "ти", "мен", "сул"], k=3)) for _ in range(n)) for n in (5, 50, 3000)]  # 336-338: not learned
    rows = [(k, t, "aa" if k < 336 else None, "s", len(t or ""), "x") for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, selected string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(k, int(k < 300), 0) for k in range(333)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_stages_drop_only_what_they_should(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept, columns = {r["doc_id"] for r in docs.collect()}, docs.columns
    gone = {}
    for name, stage in P.STAGES[:-1]:
        docs = P.stored(stage(spark, docs, corpus))
        assert docs.columns == columns
        now = {r["doc_id"] for r in docs.collect()}
        gone[name], kept = kept - now, now
    assert gone["language_id"] == {300, 301, 302, 336, 337, 338}
    assert gone["quality"] <= set(range(303, 333)) and len(gone["quality"]) > 15
    assert gone["near_dedup"] == {333, 334} and gone["decontamination"] == {335}
    assert {r["doc_id"] for r in P.run(spark, corpus).collect()} == kept


def test_an_empty_corpus_gives_no_ids(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    for _, stage in P.STAGES:
        docs = P.stored(stage(spark, docs, corpus))
    assert docs.count() == 0


def test_quality_keeps_clean_texts_when_most_junk_is_gone_already(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").where("doc_id < 300 or doc_id between 303 and 306")
    assert {r["doc_id"] for r in P.keep_good_quality(spark, docs, corpus).collect()} >= set(range(300))
    clean = docs.where("doc_id < 300")
    assert P.keep_good_quality(spark, clean, corpus).count() == 300
