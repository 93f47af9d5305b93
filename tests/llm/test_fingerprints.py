"""Likeness from peeled sketches against the sets of digests themselves."""

import random

import numpy as np
import pyarrow as pa

from patronage.llm.fingerprints import fingerprint_versions, likeness, paragraph_digests


def test_likeness_equals_that_of_the_sets():
    rnd = random.Random(10)
    word = lambda: f"w{rnd.randrange(3000)}"
    a, b = [], []
    for n in (0, 1, 5, 40, 400, 4000):
        for share in (0, 0.1, 0.5, 1):
            words = [word() for _ in range(n)]
            a.append(" ".join(words))
            b.append(" ".join(w if k >= share * n else word() for k, w in enumerate(words)))
    x, y = paragraph_digests(pa.array(a)), paragraph_digests(pa.array(b))
    sets = [[set(d[i:j].tolist()) for i, j in zip(at[:-1], at[1:])] for d, at in (x, y)]
    want = [len(p & q) / len(p | q) if p | q else 1.0 for p, q in zip(*sets)]
    assert np.allclose(likeness(x, y), want)


def test_columns(spark):
    text = "\n".join(f"paragraph {k} has its own words" for k in range(40))
    rows = [(1, text, text), (2, text, text.replace("20", "21")), (3, None, ""), (4, "one", "other"), (5, text, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, old string")
    got = {r.doc_id: r for r in fingerprint_versions(df, versions={"old": "old"}).collect()}
    assert got[1].fingerprint == got[1].old_fingerprint == got[5].fingerprint and got[1].old_likeness == 1
    assert got[2].fingerprint != got[2].old_fingerprint and 0.9 < got[2].old_likeness < 1
    assert got[3].old_likeness == 1 and got[4].old_likeness == 0 and got[5].old_likeness == 0
    assert fingerprint_versions(df.limit(0), versions={"old": "old"}).count() == 0
