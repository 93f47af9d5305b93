"""Each text with the next one, against a sorted list."""

import random

import pytest

from patronage.llm.following import with_next_text


@pytest.mark.parametrize("count", [0, 1, 2, 500])
def test_matches_sorted_list(spark, count):
    keys = random.Random(3).sample(range(-(10**12), 10**12), count)
    rows = [(k, None if k % 7 == 0 else f"text {k}", "x") for k in keys]
    df = spark.createDataFrame(rows, "id long, body string, next_text string").repartition(5)
    got = {r.id: (r.body, r.next_text) for r in with_next_text(df, "id", "body").collect()}
    ordered = sorted(rows)
    assert got == {k: (text, ordered[(i + 1) % count][1]) for i, (k, text, _) in enumerate(ordered)}


@pytest.mark.parametrize("keys", [[None], [None, None, 4], [7, 7, 7, 9], [5, 5]])
def test_null_and_repeated_keys(spark, keys):
    df = spark.createDataFrame([(k, str(k)) for k in keys], "doc_id long, text string")
    got = with_next_text(df).collect()
    assert sorted(r.text for r in got) == sorted(map(str, keys))
    # A key is followed by itself where it repeats, and the largest one by the smallest.
    known = sorted(k for k in keys if k is not None) or [None]
    ordered = [None] * (len(keys) - len(known)) + known
    follows = sorted(zip(map(str, ordered), map(str, [*ordered[1:], known[0]])))
    assert sorted((r.text, r.next_text) for r in got) == follows
