"""Removal of repeated lines against a brute-force comparison of all earlier lines."""

import random

from patronage.llm import lines
from patronage.llm.lines import remove_repeated_lines
from patronage.plans.workspace import written


def _near(a: list[str], b: list[str]) -> bool:
    """Word edit distance of at most one, by the textbook table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1] <= 1


def _expected(rows, min_words):
    seen, out = [], {}
    for key, text in sorted((r for r in rows if r[0] is not None and r[1] is not None), key=lambda r: r[0]):
        kept = []
        for line in text.split("\n"):
            words = line.split(" ")
            if line.strip():
                repeated = any(
                    line == other or (min(len(words), len(w)) >= min_words and _near(words, w)) for other, w in seen
                )
                seen.append((line, words))
                if repeated:
                    continue
            kept.append(line)
        out[key] = "\n".join(kept)
    return out


def test_matches_brute_force(spark):
    rnd = random.Random(5)
    words = "a b c d e f g".split()
    base = [[rnd.choice(words) for _ in range(rnd.randint(1, 14))] for _ in range(25)]
    rows = []
    for key in range(60):
        lines = []
        for _ in range(rnd.randint(0, 4)):
            line = list(rnd.choice(base))
            for _ in range(rnd.randint(0, 2)):
                i = rnd.randrange(len(line) + 1)
                line[i : i + rnd.randint(0, 1)] = [rnd.choice(words)] * rnd.randint(0, 1)
            lines.append(" ".join(line))
        rows.append((key, "\n".join(lines)))
    got = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == _expected(rows, 8)


def test_odd_rows(spark):
    long_line = " ".join(f"w{i}" for i in range(3000))
    rows = [
        (None, "same line", "x"),
        (2, None, "x"),
        (3, "same line\n\nsame line\n", None),
        (4, long_line, "x"),
        (5, long_line.replace("w1500 ", ""), "x"),
        (6, "", "x"),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, removed_lines string")
    got = {(r.doc_id): (r.text, r.removed_lines) for r in remove_repeated_lines(df).collect()}
    assert got == {
        None: ("same line", 0),
        2: (None, 0),
        3: ("same line\n\n", 1),
        4: (long_line, 0),
        5: ("", 1),
        6: ("", 0),
    }


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_word_more_in_either_half(spark):
    words = [f"w{i}" for i in range(11)]
    rows = [(k, " ".join(words[:k] + ["more"] + words[k:])) for k in range(12)] + [(-1, " ".join(words))]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == _expected(rows, 8)


def test_many_equal_lines_take_linear_time(spark):
    count = 200_000
    df = spark.createDataFrame([(1, "a line\n" * count + "another"), (2, "new\na line\nlast")], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.removed_lines) for r in remove_repeated_lines(df).collect()}
    assert got == {1: ("a line\nanother", count - 1), 2: ("new\nlast", 1)}


def test_each_line_is_split_once(spark, monkeypatch):
    """Hashing both halves of a line must not cut it into words again for each of them."""
    plans = {}

    def noted(df, job):
        plans[job] = df._jdf.queryExecution().optimizedPlan().toString()
        return written(df, job)

    monkeypatch.setattr(lines, "written", noted)
    text = "one two three four five six seven eight nine"
    remove_repeated_lines(spark.createDataFrame([(1, text), (2, text + " ten")], "doc_id long, text string"))
    assert plans["distinct-lines"].count("split(_text") == 1
