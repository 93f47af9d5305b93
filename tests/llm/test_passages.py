"""Shared passages planted in random text, and runs compared word by word."""

import random
from collections import defaultdict

import pytest

from patronage.llm.passages import shared_passages


def test_planted_passages(spark):
    rnd = random.Random(6)
    word = lambda: f"w{rnd.randrange(5000)}"
    passages = [[word() for _ in range(n)] for n in (51, 60, 120)]
    rows, holders = [], [[], [], []]
    for key in range(120):
        words = [word() for _ in range(rnd.randint(20, 300))]
        if key % 6 < 3:
            at = rnd.randrange(len(words))
            words[at:at] = passages[key % 6]
            holders[key % 6].append((key, at))
        rows.append((key, " ".join(words)))
    got = shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for k, found in enumerate(holders):
        ids = {key for key, _ in found}
        mine = [r for r in got if r.doc_id in ids]
        assert {r.doc_id for r in mine} | {r.first_doc_id for r in mine} == ids
        where = dict(found)
        assert all(r.start_word <= where[r.doc_id] and r.start_word + r.n_words >= where[r.doc_id] + len(passages[k]) for r in mine)
    assert {r.doc_id for r in got} <= {key for found in holders for key, _ in found}


def test_edited_passage_is_found(spark):
    words = [f"w{k}" for k in range(200)]
    changed = words[:100] + ["new"] + words[102:150] + ["more", "words"] + words[150:]
    rows = [(1, " ".join(words)), (2, " ".join(changed)), (None, " ".join(words)), (3, None), (4, "short text")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    (row,) = shared_passages(df).collect()
    assert (row.doc_id, row.first_doc_id, row.start_word, row.first_n_words) == (2, 1, 0, 200)
    assert 0.8 <= row.similarity < 1
    assert shared_passages(df.limit(0)).count() == 0


@pytest.mark.parametrize("quoted", [False, True])
@pytest.mark.parametrize("edited", [False, True])
def test_one_of_three_copies_is_left(spark, quoted, edited):
    """Passages of 50 to 60 words, each in three documents: two are repeats, the earliest is none."""
    rnd = random.Random(9)
    text = lambda n: [f"w{rnd.randrange(9000)}" for _ in range(n)]
    rows, copies = [], {}
    keys = rnd.sample(range(100_000), 2000)
    for k in range(300):
        passage = text(rnd.randint(51 if edited else 50, 60))
        mine = sorted(keys.pop() for _ in range(3))
        for n, key in enumerate(mine):
            said = list(passage)
            if edited and n:
                said[rnd.randrange(len(said))] = "edited"
            rows.append((key, " ".join(text(rnd.randint(0, 80)) + said + text(rnd.randint(0, 80)))))
            copies[key] = k
        if quoted:
            rows.append((-1 - k, " ".join(text(40) + passage[4:46] + text(40))))
    rnd.shuffle(rows)
    found = defaultdict(set)
    for r in shared_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect():
        assert r.first_doc_id < r.doc_id and copies[r.doc_id] == copies[r.first_doc_id]
        found[copies[r.doc_id]].add(r.doc_id)
    assert max(map(len, found.values())) == 2
    print("recall", quoted, edited, sum(map(len, found.values())) / 600)
    assert sum(map(len, found.values())) >= 0.9 * 600


@pytest.mark.parametrize("edited", [False, True])
def test_repeat_among_many_partial_quotes(spark, edited):
    """The only whole copy is neither the first nor the last of many documents that quote a part of the passage."""
    rnd = random.Random(4)
    text = lambda n: [f"w{rnd.randrange(9000)}" for _ in range(n)]
    rows, repeats = [], {}
    for k in range(60):
        passage = text(58)
        for n in range(12):
            said = passage if n in (5, 11) else passage[5:50]
            if edited and n == 11:
                said = said[:52] + ["edited"] + said[53:]
            rows.append((100 * n + k, " ".join(text(30) + said + text(30))))
        repeats[1100 + k] = 500 + k
    rnd.shuffle(rows)
    found = shared_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert {(r.doc_id, r.first_doc_id) for r in found} == set(repeats.items())
