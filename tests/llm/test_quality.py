"""Text quality by attention over passages: gradients, held-out rows and odd texts."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from eventweave.llm import quality
from eventweave.llm.quality import learn_quality, quality_score
from tests.llm.test_text_operators import prose


def test_gradients_match_small_differences():
    draw = np.random.default_rng(3)
    shapes = {"encoder": (6, 4), "shift": (4,), "signal": (4, 3), "gate": (4, 3), "weight": (3,), "classifier": (4,), "offset": (1,)}
    parts = {k: draw.normal(size=s) for k, s in shapes.items()}
    x, starts, y = draw.normal(size=(9, 6)), np.array([0, 1, 5]), np.array([1.0, 0.0, 1.0])

    def loss() -> float:
        total = 0.0
        for rows, label in zip(np.split(x, starts[1:]), y):
            codes = np.tanh(rows @ parts["encoder"] + parts["shift"])
            raw = (np.tanh(codes @ parts["signal"]) / (1 + np.exp(-codes @ parts["gate"]))) @ parts["weight"]
            share = np.exp(raw) / np.exp(raw).sum()
            chance = 1 / (1 + np.exp(-(share @ codes @ parts["classifier"] + parts["offset"][0])))
            total -= np.log(chance if label else 1 - chance) / len(y)
        return total

    for name, slope in quality._gradients(parts, x, starts, y).items():
        for at in np.ndindex(parts[name].shape):
            before = parts[name][at]
            parts[name][at] = before + 1e-6
            more = loss()
            parts[name][at] = before - 1e-6
            assert abs((more - loss()) / 2e-6 - slope[at]) < 1e-6, name
            parts[name][at] = before


def test_one_bad_passage_is_seen_in_held_out_texts(documents, odd_texts):
    texts = []
    for i in range(240):  # every third text gets a passage of made-up noise somewhere
        words = prose(i, 400 + 10 * (i % 30)).split()
        if i % 3 == 0:
            at = random.Random(i).randrange(200)
            words[at:at + 150] = [w.upper() + "!!" for w in words[at:at + 150]]
        texts.append(" ".join(words))
    docs = documents(texts + odd_texts).withColumn("quality", F.when(F.col("doc_id") < 240, (F.col("doc_id") % 3 != 0).cast("int")))
    model = learn_quality(docs.where("doc_id < 160 or doc_id >= 240"))
    scores = {r["doc_id"]: r["s"] for r in docs.select("doc_id", quality_score(F.col("text"), model).alias("s")).collect()}
    assert np.mean([(scores[i] > 0.5) == (i % 3 != 0) for i in range(160, 240)]) > 0.95
    assert len(scores) == 240 + len(odd_texts) and all(0 <= s <= 1 for s in scores.values())
    assert scores[240] == scores[241]  # none and empty


def test_without_both_labels_all_texts_score_alike(documents):
    docs = documents(["a", None, "b c"]).withColumn("quality", F.lit(1))
    for labelled, score in ((docs, 1.0), (docs.where("false"), 0.5)):
        assert docs.select(quality_score(F.col("text"), learn_quality(labelled)).alias("s")).distinct().collect() == [(score,)]


def test_texts_of_any_length_are_read_whole(monkeypatch):
    draw = np.random.default_rng(5)
    shapes = {"encoder": (quality.N_FEATURES, 4), "shift": (4,), "signal": (4, 3), "gate": (4, 3), "weight": (3,), "classifier": (4,), "offset": (1,)}
    model = quality.QualityModel({k: draw.normal(size=s) for k, s in shapes.items()})
    text = prose(1, 3000)
    whole = model.score(text)
    monkeypatch.setattr(quality, "PASSAGES_AT_ONCE", 2)
    assert abs(model.score(text) - whole) < 1e-3 < abs(model.score(text[:-2000] + "!" * 2000) - whole)
