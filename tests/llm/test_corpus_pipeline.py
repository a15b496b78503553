"""Each stage of the corpus pipeline on rows made up for these tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
rng = random.Random(3)
WORDS = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(500)]


def prose(n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n)) + "."


# lines are as long as those that the quality stage learns from
PASSAGE = "\n".join(prose(15) for _ in range(2))
#: A card number and an address made up for this test.
PRIVATE = "4111 1111 1111 1111 and jo.doe@mail.example.com"
GOOD = {i: "\n".join(prose(15) for _ in range(4)) for i in range(40)}
TEXTS = GOOD | {50: GOOD[3], 51: GOOD[3], 60: f"{prose(15)}\n{PASSAGE}\n{prose(15)}\n{prose(15)}", 61: f"{prose(15)}\n{prose(9)} {PRIVATE}\n{prose(15)}",
                **{i: "$$$ ### " * 40 for i in range(70, 90)}, 95: None, 96: ""}


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", "web", len(t) if t else None) for i, t in TEXTS.items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 70), 0) for i in TEXTS if i < 90 and i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b", PASSAGE)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_out_what_it_should(spark, base):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.settled(stage(spark, docs, base), name)
        assert after.columns == docs.columns
        left[name], docs = {r.doc_id: r.text for r in after.collect()}, after
    assert set(GOOD) <= set(left["quality"]) and not set(range(70, 90)) & set(left["quality"])
    assert set(left["quality"]) - set(left["near_copies"]) >= {50, 51} and 3 in left["near_copies"]
    assert set(left["near_copies"]) - set(left["decontamination"]) == {60}
    hidden = left["personal_data"]
    assert not any(x in hidden[61] for x in PRIVATE.split(" and ")) and all(hidden[i] == GOOD[i] for i in GOOD)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, base)
    assert {r.doc_id for r in packed.collect()} == set(hidden)


def test_no_documents_pass_through_every_stage(spark, base):
    docs = spark.read.parquet(f"{base}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, base).count() == 0
