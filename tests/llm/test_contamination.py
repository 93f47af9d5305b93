"""Benchmark items planted in random text, copied, paraphrased, and in part."""

import random

from patronage.llm.contamination import _bits, find_contamination, longest_common_subsequence


def test_longest_common_subsequence():
    rnd = random.Random(8)
    for _ in range(200):
        a, b = ([rnd.randrange(6) for _ in range(rnd.randint(0, 20))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            row = _next_row(row, x, b)
        assert longest_common_subsequence(_bits(a), len(a), b) == row[-1]


def _next_row(row, x, b):
    out = [0]
    for j, y in enumerate(b):
        out.append(row[j] + 1 if x == y else max(row[j + 1], out[-1]))
    return out


def test_planted_items(spark):
    rnd = random.Random(9)
    word = lambda: f"w{min(int(rnd.paretovariate(0.6)), 20_000)}"
    items = [(k, " ".join(word() + f"q{rnd.randrange(400)}" * (j % 3 == 0) for j in range(30)) + ". Answer is " + word() + ".") for k in range(20)]
    rows, want = [], set()
    for key in range(300):
        words = [word() for _ in range(rnd.randint(30, 200))]
        if key % 10 == 0:
            item = rnd.choice(items)
            said = item[1].split()
            if key % 20 == 0:
                said[3], said[11] = word(), word()  # a slight paraphrase
            at = rnd.randrange(len(words))
            words[at:at] = said
            want.add((key, item[0]))
        rows.append((key, " ".join(words)))
    rows += [(1000, None), (1001, ""), (None, "nothing")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (99, None), (98, "")], "item_id long, text string")
    got = find_contamination(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want
    assert all(0.5 <= r.overlap <= 1 for r in got)
    assert find_contamination(documents.limit(0), benchmark).count() == 0
    assert find_contamination(documents, benchmark.limit(0)).columns == ["doc_id", "item_id", "cosine", "overlap"]


def test_much_copied_item(spark):
    rnd = random.Random(10)
    text = lambda n: " ".join(f"w{rnd.randrange(3000)}" for _ in range(n))
    items = [(k, text(30)) for k in range(20)]
    rows = [(key, f"{text(40)} {items[0][1]} {text(40)}" if key % 3 == 0 else text(110)) for key in range(600)]
    found = find_contamination(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(key, 0) for key in range(0, 600, 3)}


def test_long_item(spark):
    rnd = random.Random(11)
    text = lambda n: " ".join(f"w{rnd.randrange(3000)}" for _ in range(n))
    items = [(k, text(n)) for k, n in enumerate((250, 400, 30))]
    rows = [(key, f"{text(75)} {items[key][1]} {text(90)}" if key < 3 else text(300)) for key in range(200)]
    found = find_contamination(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {(r.doc_id, r.item_id, r.overlap) for r in found.collect()} == {(0, 0, 1.0), (1, 1, 1.0), (2, 2, 1.0)}
