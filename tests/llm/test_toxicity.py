"""The toxicity model: held-out accuracy, its features against plain ones, and odd rows."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cardscreen.llm import toxicity as T


def _made_up(spark, n=600):
    """Texts of made-up words. Toxic ones hold one of two mild insults, or the pair "go away"."""
    chance = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    rows, labels = [], []
    for i in range(n):
        text = [chance.choice(words) for _ in range(chance.randint(5, 80))]
        if i % 5 == 0:
            text.insert(chance.randrange(len(text)), chance.choice(["Dimwit!", "oaf", "go away"]))
        elif i % 5 == 1:
            text[1:1] = ["go"]
            text += ["away"]  # the same words apart are harmless
        rows.append((i, " ".join(text), i % 7))
        labels.append((i, int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, score INT")
    return docs, spark.createDataFrame(labels, "doc_id LONG, toxic INT")


def test_held_out_texts_are_told_apart(spark):
    docs, labels = _made_up(spark)
    weights = T.learn_weights(docs, labels.where(~T.held_out()))
    assert 0 < len(weights.features) < 1000
    got = {r.doc_id: r for r in T.score_toxicity(docs, weights).collect()}
    held_out = [i for i in got if zlib.crc32(str(i).encode()) % 5 == 0]
    right = sum(got[i].predicted == (i % 5 == 0) for i in held_out)
    assert len(held_out) > 80 and right / len(held_out) > 0.95
    again = T.learn_weights(docs.repartition(7), labels.where(~T.held_out()).repartition(3))
    assert np.array_equal(again.values, weights.values) and again.bias == weights.bias


def test_odd_rows(spark):
    docs, labels = _made_up(spark, 200)
    weights = T.learn_weights(docs, labels.union(labels).union(spark.createDataFrame([(None, 1), (3, None)], labels.schema)))
    odd = spark.createDataFrame([(1, None), (1, ""), (None, "oaf"), (2, "... !"), (2, "w1 " * 200_000)], "doc_id LONG, text STRING")
    got = T.score_toxicity(odd, weights).collect()
    assert len(got) == 5 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    assert len({r.score for r in got[:2] + got[3:4]}) == 1  # texts without a word are alike
    assert T.score_toxicity(odd.limit(0), weights).count() == 0
    assert T.learn_weights(docs, labels.limit(0)) is None and T.learn_weights(docs, labels.where("toxic = 0")) is None
    assert {r.score for r in T.score_toxicity(odd, None).collect()} == {0.0}


def test_features_are_words_and_pairs_within_a_text():
    def different(*texts):
        row, feature = T.text_features(pa.array(texts, pa.large_string()))
        return [set(feature[row == i].tolist()) for i in range(len(texts))]

    one, same, other, apart = different("a b c", " A, b\nC. ", "c b a", "a")
    assert len(one) == 9 and one == same  # a, b, c and their stems, ab, bc, a_c
    assert len(one & other) == 6 and apart < one


def test_documents(spark, data_root):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").collect()}
    got = [r for r in T.document_toxicity(spark, f"{data_root}/sf0.1").collect() if r.held_out and r.doc_id in labels]
    caught = [r.predicted for r in got if labels[r.doc_id] == 1]
    assert len(caught) > 50 and np.mean(caught) > 0.8
    assert np.mean([r.predicted for r in got if labels[r.doc_id] == 0]) < 0.01


@pytest.mark.parametrize("sample", [100])
def test_learning_takes_a_bounded_sample(spark, monkeypatch, sample):
    docs, labels = _made_up(spark)
    sizes = []
    monkeypatch.setattr(T, "_learn", lambda batches: iter([pa.RecordBatch.from_arrays(
        [pa.array([T.BIAS]), pa.array([float(sum(b.num_rows for b in batches))])], ["feature", "weight"])]))
    sizes.append(T.learn_weights(docs, labels, sample=sample).bias)
    assert sizes == [float(sample)]
