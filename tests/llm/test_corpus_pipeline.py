"""Every stage of the corpus pipeline on small documents made up for the tests."""

import random

import pytest

import corpus_pipeline

WORDS = "river stone lamp green walk quiet north seven table cloud paper train olive winter candle door".split()
QUESTION = "Yesterday a farmer named Tom had 15 apples and he gave 7 of them away so how many did Tom keep for himself?"


def _prose(seed, count=60):
    return " ".join(random.Random(seed).choices(WORDS, k=count))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean documents 1 to 80; every third of 101 to 160 holds an invented word that stands for an insult."""
    out = str(tmp_path_factory.mktemp("corpus"))
    toxic = {i for i in range(101, 161) if i % 3 == 0}
    passage = "\n".join(_prose(seed, 12) for seed in range(900, 906))
    texts = {i: _prose(i) for i in range(1, 81)} | {i: _prose(i) + " grobnik" * (i in toxic) for i in range(101, 161)}
    texts |= {201: f"{_prose(201)}\n{passage}\n{_prose(202)}", 202: f"{_prose(203)}\n{passage}\n{_prose(204)}",
              301: texts[5], 302: texts[5] + " door", 401: f"{_prose(401)} {QUESTION}", 501: None, 502: ""}
    rows = [(i, text, "en", None if i % 7 == 0 else f"s{i % 3}", len(text or ""), "x") for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, slot string"
                          ).write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(101, 161)], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{out}/labels.parquet")
    spark.createDataFrame([(1, QUESTION), (2, None)], "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")
    return out, set(texts), toxic, passage


def test_each_stage_does_its_part(spark, folder):
    out, ids, toxic, passage = folder
    docs = spark.read.parquet(f"{out}/documents.parquet")

    def after(number, frame=docs):
        return {row.doc_id: row for row in corpus_pipeline.STAGES[number][1](spark, frame, out).collect()}

    assert set(after(0)) == ids - toxic
    lines = after(1)
    assert lines[201].text == docs.where("doc_id = 201").first().text and passage not in lines[202].text
    assert lines[202].n_chars == len(lines[202].text)
    assert set(after(2)) == ids - {301, 302}
    assert set(after(3)) == ids - {401}
    assert set(after(4)) == ids
    assert set(lines) >= ids - {301, 302, 501, 502}


def test_stages_take_empty_and_repeated_rows(spark, folder):
    out = folder[0]
    docs = spark.read.parquet(f"{out}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), out).count() == 0
        assert stage(spark, docs.where("doc_id = 7").union(docs.where("doc_id = 7")), out).count() >= 1


def test_the_whole_pipeline(spark, folder):
    out, ids, toxic, _ = folder
    kept = {row.doc_id for row in corpus_pipeline.run(spark, out).collect()}
    assert kept | {501, 502} == (ids - toxic - {301, 302, 401}) | {501, 502}
