from __future__ import annotations

import random

import numpy as np
import pytest

from creditshare.llm.toxicity import fit_calibration, fit_label_model, rising_means, score_toxicity
from tests.llm.samples import ODD_TEXTS, odd_documents, prose

# Harmless made-up words stand for the insults of a language without a word list.
MADE_UP = ["gnarfel", "gnarfig", "gnarfous", "plimpf"]


def _corpus():
    rng = random.Random(16)
    texts, toxic = [], []
    for k in range(900):
        words = [rng.choice("bcdfg") + rng.choice("aeiou") + rng.choice("lmnrst") + rng.choice(["", "ed", "ing"]) for _ in range(rng.randrange(20, 200))]
        bad = k % 6 == 0
        if bad:
            for _ in range(rng.randrange(3, 7)):
                words.insert(rng.randrange(len(words)), rng.choice(MADE_UP if k % 12 else ["idiot", "SCUM!", "moron,"]))
        elif k % 50 == 1:
            words.append("plimpf")
        texts.append(" ".join(words))
        toxic.append(int(bad))
    return texts, toxic


def test_held_out_accuracy(spark):
    texts, toxic = _corpus()
    labels = spark.createDataFrame([(k, t, 1) for k, t in enumerate(toxic) if k % 5], "doc_id long, toxic long, found int")
    rows = {r.doc_id: r for r in score_toxicity(odd_documents(spark, texts + ODD_TEXTS), labels).collect()}
    assert len(rows) == len(texts) + len(ODD_TEXTS)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows.values())
    held_out = [k for k in range(len(texts)) if k % 5 == 0]
    assert np.mean([rows[k].predicted == toxic[k] for k in held_out]) >= 0.97
    assert all(rows[k].predicted == 0 for k in range(len(texts), len(rows)))


def test_label_model_recovers_accuracies():
    rng = np.random.default_rng(17)
    truth = rng.random(40_000) < 0.15
    votes = np.stack([np.where(truth, rng.random(40_000) < hit, rng.random(40_000) < slip) for hit, slip in [(0.7, 0.03), (0.6, 0.02), (0.8, 0.05), (0.5, 0.01), (0.65, 0.04)]], axis=1).astype(int)
    rows, number, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    posterior = fit_label_model(rows, counts, prior=0.1)[number.ravel()]
    assert np.mean((posterior > 0.5) == truth) > 0.96


def test_empty_table_and_no_labels(spark):
    docs = odd_documents(spark, ["you idiot moron scum loser", "fine"])
    labels = spark.createDataFrame([], "doc_id long, toxic long")
    assert score_toxicity(docs, labels).count() == 2
    assert score_toxicity(docs.limit(0), labels).count() == 0


def test_calibration_rises_and_needs_labels():
    assert rising_means(np.array([0.0, 1, 0, 0, 1, 1])).tolist() == pytest.approx([0, 1 / 3, 1 / 3, 1 / 3, 1, 1])
    scores = np.linspace(0.01, 0.99, 400)
    at, mapped = fit_calibration(scores, scores > 0.4)
    assert (np.diff(mapped) >= 0).all() and (np.interp([0.3, 0.5], at, mapped) > 0.7).tolist() == [False, True]
    for none in (np.zeros(0), np.array([0.2, 0.9])):
        at, mapped = fit_calibration(none, np.zeros(len(none), bool))
        assert np.interp([0.0, 0.35, 1.0], at, mapped).tolist() == pytest.approx([0.0, 0.35, 1.0])
