"""The preparation pipeline, stage by stage and whole, on made-up documents."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=80):
    r = random.Random(seed)
    return [f"{r.choice('bcdfg')}{r.choice('aeiou')}{r.randrange(3000)}" for _ in range(n)]


@pytest.fixture()
def folder(spark, scratch):
    """The benchmark beside which documents lie."""
    item = " ".join(prose(1, 14))
    spark.createDataFrame([("item", item), ("short", "quite few words"), ("none", None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def made_up_documents():
    """Ids by what should become of them."""
    near = prose(2, 200)
    texts = {
        "clean": [" ".join(prose(i)) for i in range(10, 16)],
        "copies": [" ".join(prose(3))] * 3,
        "near": [" ".join(near), " ".join([*near[:100], "changed", *near[101:]])],
        "contaminated": [" ".join([*prose(4, 20), *prose(1, 14), *prose(5, 20)])],
        "empty": [None, "", "12 34"],
    }
    rows, ids = [], {}
    for kind, own in texts.items():
        ids[kind] = list(range(len(rows), len(rows) + len(own)))
        rows += own
    return rows, ids


def documents_of(spark, rows):
    return spark.createDataFrame([(i, t, None, "web", len(t or "")) for i, t in enumerate(rows)], COLUMNS)


def kept(stage, spark, docs, folder):
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    return {r.doc_id for r in out.collect()}


def test_each_stage(spark, folder):
    rows, ids = made_up_documents()
    docs, every = documents_of(spark, rows), set(range(len(rows)))
    assert kept(corpus_pipeline.recognised_languages, spark, docs, folder) == every - set(ids["empty"])
    # null and empty texts are equal
    assert kept(corpus_pipeline.distinct_texts, spark, docs, folder) == every - set(ids["copies"][1:]) - {ids["empty"][1]}
    assert kept(corpus_pipeline.dissimilar_texts, spark, docs, folder) == every - set(ids["copies"][1:]) - {ids["near"][1]}
    assert kept(corpus_pipeline.uncontaminated_texts, spark, docs, folder) == every - set(ids["contaminated"])
    encoded = corpus_pipeline.encoded_texts(spark, docs, folder)
    assert {r.doc_id for r in encoded.collect()} == every and encoded.filter("n_tokens = 0").count() == 2


def test_whole_run(spark, folder):
    rows, ids = made_up_documents()
    documents_of(spark, rows).write.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in found.collect()} == {*ids["clean"], ids["copies"][0], ids["near"][0]}


def test_empty_table(spark, folder):
    documents_of(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
