"""Removal of repeated lines, exact or off by one word, with DataFrame functions only.

Near-equal lines are found by their deletion neighbourhood: two lines within
one word edit of each other (a word replaced, inserted or deleted) have a common
variant after deleting at most one word from each. Variants are hashed keys, each
the line's running sum less one word, so a line of n words costs n steps.

Such lines also share their first or last half word for word. Halves are few, so
they are compared first, and only lines with a common half get variants.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.steps import joined
from patronage.plans.workspace import written

#: Lines with fewer words are only compared as a whole.
MIN_WORDS = 8
_RANGE = 1 << 40


def remove_repeated_lines(df: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``df`` without the lines that an earlier line repeats, and ``removed_lines``, their number in each row.

    The order is that of ``key``, then the place within the text. A line goes if an
    earlier one is equal or, where both have ``min_words`` words or more, differs in one
    word at most. Blank lines stay. Rows with null key or text stay as they are; rows that
    share a key count as copies of one document. A text may end up empty.
    """
    lines = _lines(df, key, text)
    dropped = _repeated(lines, min_words)
    numbers = written(dropped.groupBy("_key").agg(F.sort_array(F.collect_set("_line")).alias("_gone")), "repeated-lines")
    out = joined(df.withColumn("_key", F.col(key)), numbers, "_key", "left", entries=F.size("_gone"))
    return out.select(
        *(
            F.when(F.col("_gone").isNull(), F.col(text)).otherwise(F.array_join(_without(F.split(text, "\n"), F.col("_gone")), "\n")).alias(text) if c == text else F.col(f"`{c}`")
            for c in df.columns
            if c.lower() != "removed_lines"
        ),
        F.coalesce(F.size("_gone"), F.lit(0)).alias("removed_lines"),
    )


def _without(lines: Column, gone: Column) -> Column:
    """``lines`` less those at the ascending places ``gone``, put together from the runs between them."""
    before = F.concat(F.array(F.lit(-1)), gone)

    def runs(every: Column) -> Column:
        after = F.concat(gone, F.array(F.size(every)))
        return F.flatten(F.zip_with(before, after, lambda i, j: F.slice(every, i + 2, j - i - 1)))

    # A one-element array binds the lines, so the text is split once and not for every run.
    return F.flatten(F.transform(F.array(lines), runs))


def _lines(df: DataFrame, key: str, text: str) -> DataFrame:
    rows = df.where(F.col(key).isNotNull() & F.col(text).isNotNull())
    every = rows.select(F.col(key).alias("_key"), F.posexplode(F.split(text, "\n")).alias("_line", "_text"))
    return every.where(F.trim("_text") != "").withColumns(
        {"_a": F.xxhash64("_text"), "_b": F.xxhash64(F.lit(1), "_text")}  # together the line's identity
    )


def _repeated(lines: DataFrame, min_words: int) -> DataFrame:
    """``_key`` and ``_line`` of every line to remove."""
    words = F.split("_text", " ")
    distinct = written(
        lines.withColumn("_halves", _once(words, lambda w: _halves(w, min_words)))
        .groupBy("_a", "_b")
        .agg(F.min(F.struct("_key", "_line")).alias("_first"), F.count("*").alias("_copies"), F.any_value("_halves").alias("_halves")),
        "distinct-lines",
    )
    near = written(_near(lines, distinct), "near-lines")
    marked = distinct.select("_a", "_b", "_first", "_copies").join(near.withColumn("_near", F.lit(True)), ["_a", "_b"], "left")
    bad = written(marked.where((F.col("_copies") > 1) | F.col("_near")).drop("_copies"), "bad-lines")
    here = F.struct("_key", "_line")
    return joined(lines.drop("_text"), bad, ["_a", "_b"]).where(F.col("_near").isNotNull() | (here != F.col("_first"))).select("_key", "_line")


def _once(values: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of the values, which are worked out once, however often it names them."""
    return F.transform(F.array(values), use)[0]


def _halves(words: Column, min_words: int) -> Column:
    """Hashes of the line's first and last half.

    Of two lines within one edit, the longer with n words, the first or the last
    (n - 1) / 2 words are equal. As either line may be the longer one, both lengths count.
    """
    n = F.size(words)
    sizes = F.array_distinct(F.array(F.floor((n - 1) / 2).cast("int"), F.floor(n / 2).cast("int")))
    first = F.transform(sizes, lambda p: F.xxhash64(F.lit(0), F.slice(words, 1, p)))
    last = F.transform(sizes, lambda p: F.xxhash64(F.lit(1), F.slice(words, n - p + 1, p)))
    return F.when(n >= min_words, F.concat(first, last))


def _near(lines: DataFrame, distinct: DataFrame) -> DataFrame:
    """Identity of each line with an earlier one that differs from it by one word."""
    halves = distinct.select("_a", "_b", "_first", F.explode("_halves").alias("_half"))
    shared = halves.groupBy("_half").count().where("count > 1").select("_half")
    suspects = written(halves.join(shared, "_half", "left_semi").select("_a", "_b", "_first").distinct(), "suspect-lines")
    places = suspects.select("_a", "_b", F.col("_first._key").alias("_key"), F.col("_first._line").alias("_line"))
    found = written(
        joined(lines.drop("_a", "_b"), places, ["_key", "_line"]).select(
            "_a", "_b", F.struct("_key", "_line").alias("_place"), F.split("_text", " ").alias("_words")
        ),
        "suspect-words",
    )
    n = F.size("_words").cast("long")
    plain = F.transform("_words", lambda w: F.pmod(F.xxhash64(w), F.lit(_RANGE)))
    placed = F.transform("_words", lambda w, i: F.pmod(F.xxhash64(w, i), F.lit(_RANGE)))
    variants = lambda values: _less_each(values, lambda rest, i: F.xxhash64(n, i, rest))
    # Lines with the same words but for one at the same place are all within one edit: the earliest stands for them.
    replaced = found.select("_place", F.explode(_once(placed, variants)).alias("hash"))
    replaced = written(replaced, "line-variants")
    earliest = replaced.groupBy("hash").agg(F.min("_place").alias("_other"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    pairs = replaced.join(earliest, "hash").where(F.col("_other") < F.col("_place")).select("_place", "_other")
    # A line with one word more meets the shorter line itself. The half without that word is equal word for word, so
    # lines that have the same words in another order don't meet.
    longer = found.select(F.col("_place").alias("_long"), F.explode(F.array_distinct(_once(plain, _one_word_shorter))).alias("hash"))
    whole = found.select(F.col("_place").alias("_short"), F.explode(_once(plain, _itself)).alias("hash"))
    inserted = longer.join(whole, "hash").select(
        F.greatest("_long", "_short").alias("_place"), F.least("_long", "_short").alias("_other")
    )
    checked = (
        pairs.union(inserted)
        .distinct()
        .join(found, "_place")
        .join(found.select(F.col("_place").alias("_other"), F.col("_words").alias("_others")), "_other")
    )
    return checked.where(_within_one_edit(F.col("_words"), F.col("_others"))).select("_a", "_b").distinct()


def _halves_of(values: Column, size: Column) -> tuple[Column, Column]:
    """Hashes of the first and the last half of a line, which has ``size`` words but for one more, perhaps, between them."""
    first, last = F.floor(size / 2).cast("int"), F.ceil(size / 2).cast("int")
    return F.xxhash64(F.lit(0), F.slice(values, F.lit(1), first)), F.xxhash64(F.lit(1), F.slice(values, F.size(values) - last + 1, last))


def _itself(values: Column) -> Column:
    """Two keys of a line: either half word for word, and the sum of all words."""
    return F.transform(F.array(*_halves_of(values, F.size(values))), lambda half: F.xxhash64(half, _total(values)))


def _one_word_shorter(values: Column) -> Column:
    """For each word, a key that ``_itself`` gives to the line without it: that with the half the word isn't in."""
    size = F.size(values) - 1
    first, last = _halves_of(values, size)
    # A one-element array binds what all words share, so it is worked out once.
    shared = F.array(F.struct(_total(values).alias("sum"), first.alias("first"), last.alias("last")))
    half = F.floor(size / 2).cast("int")
    return F.flatten(
        F.transform(shared, lambda s: F.transform(values, lambda v, i: F.xxhash64(F.when(i >= half, s["first"]).otherwise(s["last"]), s["sum"] - v)))
    )


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a + b)


def _less_each(values: Column, key: Callable[[Column, Column], Column]) -> Column:
    """``key`` of the values' sum less one of them, and of its place, for each value in turn."""
    # A one-element array binds the sum, so it is not worked out again for every word.
    return F.flatten(F.transform(F.array(_total(values)), lambda s: F.transform(values, lambda v, i: key(s - v, i))))


def _within_one_edit(a: Column, b: Column) -> Column:
    """Whether the words before the first difference and those after the last one leave one word at most."""
    longer = F.greatest(F.size(a), F.size(b))

    def equal_from_start(x: Column, y: Column) -> Column:
        same = F.zip_with(x, y, lambda v, w: F.coalesce(v == w, F.lit(False)))
        return F.coalesce(F.nullif(F.array_position(same, False), F.lit(0)) - 1, longer)

    return equal_from_start(a, b) + equal_from_start(F.reverse(a), F.reverse(b)) >= longer - 1
