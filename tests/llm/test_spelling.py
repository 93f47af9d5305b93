"""Near words against all pairs; the words are made up."""

import random

from patronage.llm.spelling import levels, spelling_variants, text_words


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def by_brute_force(counts, ratio=10):
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    forms = {}
    for w, found in near.items():
        best = min(found, key=lambda x: (-counts[x], x), default=None)
        if best is not None and counts[best] >= ratio * counts[w]:
            forms[w] = best

    def root(w):
        return root(forms[w]) if w in forms else w

    return {w: (forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}


def edited(rng, word):
    k = rng.randrange(len(word))
    return rng.choice([word[:k] + word[k + 1 :], word[:k] + rng.choice("abé") + word[k:], word[:k] + rng.choice("abé") + word[k + 1 :]])


def test_equals_all_pairs(spark):
    rng = random.Random(3)
    counts = {}
    for length in [7] * 12 + [8, 9, 12, 15, 16, 17, 18, 25, 40, 90]:
        word = "".join(rng.choice("abé") for _ in range(length))
        counts[word] = rng.choice([2, 300])
        for _ in range(12):
            word = edited(rng, word) if rng.random() < 0.5 else edited(rng, next(iter(counts)))
            if len(word) >= 7:
                counts.setdefault(word, rng.choice([2, 2, 3, 25, 30]))
    counts |= {"aaaaaaa": 2, "aaaaaaaa": 20, "aaaaaaaaa": 200, "baaaaaaa": 20}
    rows = [(w, "x") for w, n in counts.items() for _ in range(n)] + [(None, "x"), ("short", "x"), ("short", "x"), ("onlyonce", "x")]
    out = spelling_variants(spark.createDataFrame(rows, "word string, root string").repartition(4)).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in out} == by_brute_force(counts)
    assert len(out) == len(counts) and any(r.form and r.root != r.form for r in out)


def test_words_of_texts(spark):
    rows = [(1, "Weather, WEATHER; wea-ther ÉtéÉtait2Straßen"), (2, None), (3, ""), (4, "a" * 100_000)]
    got = text_words(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.word) for r in got) == [
        (1, "straßen"), (1, "weather"), (1, "weather"), (1, "ÉtéÉtait"), (4, "a" * 100_000)
    ]


def test_very_long_words(spark):
    word = "ab" * 5000
    rows = [(w,) for w in (word, word[:7000] + word[7001:]) for _ in range(2)]
    got = {r.n_near for r in spelling_variants(spark.createDataFrame(rows, "word string")).collect()}
    assert got == {1} and len(levels(1_000_000)) < 70


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
