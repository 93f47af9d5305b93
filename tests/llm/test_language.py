"""Language identification on sentences that the test builds from word lists."""

import random

from patronage.llm.language import fit_language_dictionaries, identify_language

WORDS = {
    "en": "the of and to in that was with for this from have which their would there about".split(),
    "de": "der die und das nicht von sie ist des sich mit dem dass auch eine werden über".split(),
    "fr": "le de un les des et est que dans pour qui sur avec pas plus être même très".split(),
}


def texts(seed, n, size):
    rnd = random.Random(seed)
    return [(k, " ".join(rnd.choices(WORDS[name], k=size)), name) for k, name in enumerate(list(WORDS) * n)]


def test_held_out_accuracy(spark):
    learn = spark.createDataFrame([*texts(1, 40, 60), (900, None, "de"), (901, "nobody says", None)], "doc_id long, text string, lang string")
    dictionaries = fit_language_dictionaries(learn)
    assert set(dictionaries) == set(WORDS)
    held_out = texts(2, 40, 30)
    got = identify_language(spark.createDataFrame(held_out, "doc_id long, text string, language string"), dictionaries).collect()
    want = {k: name for k, _, name in held_out}
    assert sum(r.language == want[r.doc_id] for r in got) >= 0.98 * len(want)


def test_odd_texts(spark):
    dictionaries = {"en": b"the of and to in that was", "de": b"der die und das nicht"}
    rows = [(1, None), (2, ""), (3, "12 -- 34\n"), (4, "the of and to in that was " * 3000)]
    got = {r.doc_id: r for r in identify_language(spark.createDataFrame(rows, "doc_id long, text string"), dictionaries).collect()}
    assert all(got[k].language == "und" and not got[k].language_accepted and got[k].language_margin == 0 for k in (1, 2, 3))
    assert got[4].language == "en" and 0 < got[4].language_margin <= 1


def test_nothing_to_learn_from(spark):
    rows = spark.createDataFrame([(1, "some words", None), (None, "le mot", "fr")], "doc_id long, text string, lang string")
    for df in (rows, rows.limit(0)):
        assert fit_language_dictionaries(df) == {}
        got = identify_language(df, {}).collect()
        assert [(r.language, r.language_margin, r.language_accepted) for r in got] == [("und", 0, False)] * df.count()


def test_language_whose_rows_have_no_key(spark):
    rows = spark.createDataFrame([(1, "some words", "en"), (None, "le mot", "fr")], "doc_id long, text string, lang string")
    assert set(fit_language_dictionaries(rows)) == {"en"}
