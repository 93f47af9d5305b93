"""Severity grades on made-up texts; the insults are placeholders."""

import random

import numpy as np

from patronage.llm.toxicity import fit_cumulative_link, fit_severity, score_severity

INSULTS = "grubwit zorkish".split()


def corpus(seed, n):
    rnd = random.Random(seed)
    plain = [f"w{k}" for k in range(200)]
    rows, labels = [], []
    for key in range(n):
        words = rnd.choices(plain, k=60)
        toxic = int(key % 4 == 0)
        for _ in range(toxic * rnd.randint(1, 6)):
            words.insert(rnd.randrange(60), rnd.choice(INSULTS) + rnd.choice(["", "s", ",", "ness"]))
        rows.append((key, " ".join(words)))
        labels.append((key, toxic))
    return rows, labels


def test_held_out_accuracy(spark):
    rows, labels = corpus(1, 600)
    model = fit_severity(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([*labels, (5, None), (None, 1), (9999, 1)], "doc_id long, toxic int"),
    )
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    rows, labels = corpus(2, 400)
    got = {r.doc_id: r for r in score_severity(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert np.mean([got[k].toxic == bool(t) for k, t in labels]) >= 0.98
    heavy = {k: sum(w in text for w in INSULTS for text in t.split()) for k, t in rows}
    order = np.corrcoef([heavy[k] for k in heavy], [got[k].severity for k in heavy])[0, 1]
    assert order > 0.8


def test_shared_weights_recover_the_order_of_grades():
    rnd = np.random.default_rng(3)
    x = rnd.normal(size=(4000, 3))
    grade = np.searchsorted([-1.0, 0.5, 2.0], x @ [1.5, -1.0, 0.0] + rnd.logistic(size=4000))
    weights, thresholds = fit_cumulative_link(x, grade)
    assert np.allclose(weights, [1.5, -1.0, 0.0], atol=0.15) and np.allclose(thresholds, [-1.0, 0.5, 2.0], atol=0.2)


def test_odd_rows_and_no_toxic_labels(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, "", "b")], "doc_id long, text string, severity string")
    model = fit_severity(df, spark.createDataFrame([(1, 0)], "doc_id long, toxic int"))
    assert [(r.severity, r.toxic) for r in score_severity(df, model).collect()] == [(0.0, False)] * 2
    assert score_severity(df.limit(0), model).count() == 0
