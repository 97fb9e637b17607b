"""Tokens, languages, scores and phrases on made-up texts, odd ones included.
Tokenizers are compared with their library."""

import array
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from wavescope.llm.bpe import encode_documents, word_model
from wavescope.llm.context_trees import score_documents
from wavescope.llm.language_id import (
    STATE,
    Direction,
    Network,
    gradients,
    held_out_third,
    identify_languages,
    learn_languages,
    least_probability,
    parameters,
    position_probabilities,
)
from wavescope.llm.phrase_index import phrase_matches
from wavescope.llm.quality import classify_quality
from wavescope.llm.token_counts import byte_model, count_tokens

ODD = [
    None, "", "   ", "a   b  \n\n c ", "<|endoftext|>hi  <|startoftext|> It's I'LL don't", "ΣΑΣ ΟΔΟΣ", "İstanbul", "\x00\x1c\x1f a\x1cb",
    "日本語　テスト１２ ½ ", "é ﬁ Å 🎉🎉 👨‍👩‍👧", "==--__!!!???", "x" * 3000, "a\u0085b c", "unbelievable thndble hahahe", "unbelievable thndble hahahe",
]


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_encoding(texts):
    own = library("word_bpe_49k.json")
    for r in encode_documents(texts(ODD), word_model()).collect():
        ids = own.encode(ODD[r.doc_id] or "", add_special_tokens=False).ids
        assert array.array("I", bytes(r.token_ids)).tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded == own.decode(ids, skip_special_tokens=False)


def test_token_counts(texts):
    own = library("byte_bpe_50k.json")
    got = dict(count_tokens(texts(ODD), byte_model()).collect())
    assert got == {i: len(own.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(ODD)}


def sentences(kind, n, seed=0):
    r = random.Random(f"{kind}{seed}")
    parts = {"aa": ["the", "ing", "sh", "wo", "ght"], "bb": ["eau", "que", "ión", "lle", "ñi"]}[kind]
    return [" ".join("".join(r.choices(parts, k=r.randint(1, 3))) for _ in range(25)) for _ in range(n)]


def test_gradients_against_finite_differences():
    random_ = np.random.default_rng(0)
    ways = tuple(Direction(random_.normal(0, 0.2, (3, 256, STATE)), random_.normal(0, 0.2, (3, STATE, STATE))) for _ in range(2))
    for way in ways:
        way.byte[:2] += 0.5
    net = Network(["a", "b", "c"], ways, random_.normal(0, 1, (2 * STATE, 3)), np.zeros(3))
    text, label = random_.integers(97, 101, (9, 4)).astype(np.uint8), np.array([0, 1, 2, 1])

    def loss():
        chance = position_probabilities(net, text)
        return -np.log(chance[label, :, np.arange(4)]).mean()

    step = 1e-2
    for p, g in zip(parameters(net), gradients(net, text, label), strict=True):
        # the entries that matter most
        for at in np.argsort(-np.abs(g).ravel())[:6]:
            was = p.flat[at]
            sides = []
            for change in (step, -step):
                p.flat[at] = was + change
                sides.append(loss())
            p.flat[at] = was
            assert (sides[0] - sides[1]) / (2 * step) == pytest.approx(g.flat[at], rel=0.05, abs=2e-4)


def test_only_passages_are_drawn_for_training(texts):
    labelled = texts([f"{i} " + "long text " * 50 for i in range(40)]).withColumn("lang", F.lit("aa"))
    net = learn_languages(labelled)
    assert net.labels == ["aa"] and len(net.bias) == 1


def test_languages(spark, texts):
    labelled = spark.createDataFrame(
        [(i, t, k) for k in ("aa", "bb") for i, t in enumerate(sentences(k, 60))] + [(99, None, "aa"), (98, "x", None)], "doc_id long, text string, lang string"
    )
    rows = [None, "", "12 34!", *sentences("aa", 20, 1), *sentences("bb", 20, 1)]
    got = [r.lang_pred for r in identify_languages(texts(rows), labelled).orderBy("doc_id").collect()]
    assert got[:3] == ["und"] * 3
    assert sum(a == b for a, b in zip(got[3:], ["aa"] * 20 + ["bb"] * 20, strict=True)) >= 38
    assert {r.lang_pred for r in identify_languages(texts(rows), labelled.limit(0)).collect()} == {"und"}


def test_texts_without_a_recognised_language_are_dropped(spark, texts):
    """Without labels every text with a letter stays; with them the network decides."""
    rows = [None, "12 34!", *sentences("aa", 90), *sentences("bb", 90)]
    unlabelled = texts(rows).withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in corpus_pipeline.recognised_languages(spark, unlabelled, "").collect()} == set(range(2, 182))
    # made-up texts of both languages, which have no right answer among the two
    mixed = [f"{a[:60]} {b[:60]}" for a, b in zip(sentences("aa", 60, 2), sentences("bb", 60, 2), strict=True)]
    labelled = texts([*rows, *mixed]).withColumn("lang", F.when(F.col("doc_id") < 92, "aa").when(F.col("doc_id") < 182, "bb").otherwise("mixed"))
    labelled = labelled.withColumn("lang", F.when((F.col("lang") == "mixed") & ~held_out_third(), None).otherwise(F.col("lang")))
    kept = {r.doc_id for r in corpus_pipeline.recognised_languages(spark, labelled, "").collect()}
    assert len(kept & set(range(2, 182))) >= 178 and len(kept - set(range(182))) <= 10 and not kept & {0, 1}


def test_least_probability(spark):
    rows = [("a", "b", 0.3), ("a", "b", 0.4), ("a", "a", 0.45), ("a", "b", 0.5), ("b", "a", 0.5), ("a", "a", 0.6), ("b", "b", 0.9), ("a", "b", 0.95), ("a", None, 0.1)]
    judged = spark.createDataFrame(rows, "lang_pred string, lang string, score double")
    assert least_probability(judged) == pytest.approx(0.6, abs=0.002)
    assert least_probability(judged.filter("lang_pred = lang")) == pytest.approx(0.45, abs=0.002)
    assert least_probability(judged.limit(0)) == 0


def test_scores_prefer_text_like_the_training_text(texts):
    rows = [*sentences("aa", 50), *sentences("aa", 5, 1), "zq xj 9%", None]
    docs = texts(rows).withColumn("kind", F.when(F.col("doc_id") < 50, "aa"))
    got = score_documents(docs, ("aa",)).orderBy("doc_id").collect()
    assert all(r.score < 0 and r.score / r.n_tokens > -3 for r in got[50:55])
    assert got[55].score / got[55].n_tokens < -3 and got[55].n_known == 1
    assert (got[56].n_tokens, got[56].n_known, got[56].train_tokens) == (1, 1, 50 * 26)


def test_scores_depend_on_the_order_of_words(texts):
    rows = ["one two three four"] * 20 + ["one two three four", "four two one three"]
    docs = texts(rows).withColumn("kind", F.when(F.col("doc_id") < 20, "aa"))
    *_, same, other = score_documents(docs, ("aa",)).orderBy("doc_id").collect()
    assert same.base_score == pytest.approx(other.base_score) and same.score > other.score + 1


def test_quality_sees_order_and_repetition(texts):
    # made-up junk: ordinary words in another order, and one of them again and again
    rows = ["one two three four five six"] * 40 + ["six four two one five three", "two " * 50]
    docs = texts(rows).withColumn("lang", F.lit("aa"))
    *good, shuffled, repeated = classify_quality(docs, docs.filter("doc_id < 40")).orderBy("doc_id").collect()
    assert all(r.kept for r in good)
    assert shuffled.perplexity > shuffled.threshold and not shuffled.kept
    assert repeated.repeated > repeated.most_repeated and not repeated.kept


def test_quality(texts):
    rows = [*sentences("aa", 50), *sentences("aa", 5, 1), "}{ ]] 9% ^^ ~~ 00"]
    docs = texts(rows).withColumn("lang", F.when(F.col("doc_id") != 3, "aa"))
    got = classify_quality(docs, docs.filter("doc_id < 50"), 1.0).orderBy("doc_id").collect()
    assert [r.kept for r in got[:50]] == [True] * 50 and not got[-1].kept
    assert all(r.kept for r in classify_quality(docs, docs.limit(0)).collect())


@pytest.mark.parametrize("slack", [0, 2])
def test_phrases(spark, texts, slack):
    item = "one two three four five six seven eight nine ten eleven"
    items = spark.createDataFrame([(1, item), (20, "Short item"), (3, None), (None, "no id here")], "item_id long, text string")
    rows = [f"x {item.upper()}! y", "one two three four five new six seven eight nine ten", "a short-item", "no id here", None, "", "ten nine eight"]
    got = [(r.n_words, r.n_hit, r["items"]) for r in phrase_matches(texts(rows), items, slack=slack).orderBy("doc_id").collect()]
    assert got[0] == (13, 11, ["1"]) and got[2] == (3, 2, ["20"]) and got[3] == (3, 3, [])
    assert got[4] == got[5] == (0, 0, []) and got[6] == (3, 0, [])
    assert (got[1][2] == ["1"]) == (slack > 0)
