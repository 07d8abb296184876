"""The corpus pipeline's stages on a small corpus made up for these tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


def _words(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randrange(3, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Clean texts, junk, exact and near copies, a benchmark item, repeated rows, and rows without an id."""
    rng = random.Random(12)
    folder = str(tmp_path_factory.mktemp("corpus"))
    item = _words(rng, 30)
    clean = [(i, f"{_words(rng, 60)}. {_words(rng, 40)}.") for i in range(60)]
    junk = [(100 + i, "### $$$ " * 40) for i in range(20)]
    exact = [(200, clean[0][1]), (None, clean[1][1]), (3, clean[3][1])]
    near = [(300, clean[5][1] + " more"), (None, clean[6][1] + " more")]
    leaks = [(400, f"{_words(rng, 20)} {item} {_words(rng, 20)}."), (None, f"{_words(rng, 20)} {item} {_words(rng, 20)}.")]
    rows = clean + junk + exact + near + leaks
    names = "doc_id long, text string, source string, score int, whole_text string, dropped_id int, whole string, key int, row int, `a b` int"
    docs = spark.createDataFrame([(i, t, f"s{n % 2}", n, "w", n, "w", n, n, n) for n, (i, t) in enumerate(rows)], names)
    labels = [(i, 1, 0) for i, _ in clean[:40]] + [(i, 0, 0) for i, _ in junk[:15]]
    tables = {
        "documents": docs,
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, item)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder, rows


def test_each_stage_drops_what_it_should(spark, corpus, tmp_path):
    folder, rows = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == columns
        left[name] = sorted(r.text for r in docs.collect())
    texts = [t for _, t in rows if not t.startswith("#")]
    assert left["quality"] == sorted(texts)
    assert left["exact copies"] == sorted(set(texts))
    groups = [{t, t.removesuffix(" more")} for t in set(texts) if t.endswith(" more")]
    assert len(left["near copies"]) == len(set(texts)) - 2
    assert all(len(g & set(left["near copies"])) == 1 for g in groups)
    assert left["benchmark leaks"] == sorted(set(left["near copies"]) - {t for _, t in rows[-2:]})


def test_the_mix_takes_from_what_is_left(spark, corpus):
    folder, rows = corpus
    mix = corpus_pipeline.run(spark, folder).collect()
    known = [t for _, t in rows if not t.startswith("#")]
    assert mix and all(any(r.text.strip() in t for t in known) for r in mix)
