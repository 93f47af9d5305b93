"""Near-duplicate groups against a comparison of all pairs."""

import random
from itertools import combinations

from patronage.llm.components import connected_components
from patronage.llm.near_duplicates import near_duplicate_groups


def shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def brute_force(rows, size, percent):
    sets = {k: shingles(t, size) for k, t in rows}
    group = {k: k for k in sets}
    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k], group[k] == k) for k in sets}


def edited(rnd, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rnd.randrange(len(words))] = f"e{rnd.randrange(10**6)}"
    return " ".join(words)


def test_matches_brute_force(spark):
    rnd = random.Random(4)
    vocabulary = [f"w{k}" for k in range(300)]
    rows = []
    for size, copies in ((120, 90), (60, 6), (200, 5), (30, 4), (4, 3)):
        base = rnd.choices(vocabulary, k=size)
        rows += [edited(rnd, base, rnd.randint(0, max(1, size // 25))) for _ in range(copies)]
    rows += [" ".join(rnd.choices(vocabulary, k=rnd.randint(1, 80))) for _ in range(60)]
    rows += ["one", "One", "two words", "two words", "", None, " \n ", "x" * 50_000]
    rows = list(enumerate(rows))
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(df, words=3, percent=85).collect()}
    assert got == brute_force(rows, 3, 85)


def test_odd_keys_and_empty_table(spark):
    rows = [(None, "a b c d e f", 1), (5, "a b c d e f", 2), (5, "a b c d e f", 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicate_groups(df).collect())
    assert got == [(0, None, True), (5, 5, True), (5, 5, True)]
    assert near_duplicate_groups(df.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(200, 210), (210, 205), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 160)} | {200: 200, 205: 200, 210: 200}
