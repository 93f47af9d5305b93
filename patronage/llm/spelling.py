"""Words grouped with their likely misspellings.

Two words are near if one inserted, deleted or replaced character turns one into
the other. Near words are found by walking a trie of all words level by level.
The trie is a table of edges, and what is under way is a table of states: a word,
how much of it has been read, the node reached, and the edits spent. One join
per level moves every state along the edges below its node; a state that ends
on a word after one edit has found a neighbour.

One edit leaves the first or the last half of a word untouched. So words are entered
forwards and backwards, and each walk starts at the node of the untouched half,
where few words are left below. Every edge has a 256-bit signature of the word ends
below it, by which nearly all states that lead nowhere go at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.steps import joined
from patronage.plans.workspace import written

#: First character of a word entered forwards or backwards.
FORWARDS, BACKWARDS = ">", "<"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(df: DataFrame, text: str = "text", key: str = "doc_id", min_length: int = 7) -> DataFrame:
    """``key`` and ``word`` for every run of letters A-Z, a-z and U+00C0 to U+00FF of at least ``min_length``.

    Only A-Z are lower-cased. Repeated words are repeated rows; a null or empty text has none.
    """
    runs = df.select(F.col(key), F.explode(F.regexp_extract_all(text, F.lit(f"([A-Za-zÀ-ÿ]{{{min_length},}})"))).alias("run"))
    plain = F.octet_length("run") == F.length("run")
    return runs.select(key, F.when(plain, F.lower("run")).otherwise(F.translate("run", _UPPER, _LOWER)).alias("word"))


def levels(longest: int) -> list[int]:
    """Depths at which the trie has nodes: every character at first, then blocks of a fifth of the depth.

    So even a word of a million letters takes some sixty levels.
    """
    depths = [1]
    while depths[-1] <= longest:
        depths.append(depths[-1] + (1 if depths[-1] < 16 else depths[-1] // 4))
    return depths


def _slot(start: str) -> str:
    """SQL for the place of a word's characters from ``start`` on in a signature of 256 bits."""
    return f"pmod(hash(substring(word, {start})), 256)"


def _edges(entered: DataFrame, depths: list[int]) -> DataFrame:
    """``depth``, ``node`` (the characters above), ``label`` (those of the edge) and ``tails``, the signature of the word ends below."""
    passed = [
        F.when((F.col("first") <= a) & (F.length("word") > a), F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")))
        for a, b in zip(depths, depths[1:])
    ]
    cut = entered.select("word", F.explode(F.array_compact(F.array(*passed))).alias("at")).select(
        F.col("at.a").alias("depth"),
        F.expr("substring(word, 1, at.a)").alias("node"),
        F.expr("substring(word, at.a + 1, at.b - at.a)").alias("label"),
        F.expr(_slot("at.b + 1")).alias("slot"),
    )
    part = "bit_or(if(slot >= {0} AND slot < {0} + 64, shiftleft(1L, slot % 64), 0L))"
    tails = F.array(*[F.expr(part.format(64 * k)) for k in range(4)])
    return cut.groupBy("depth", "node", "label").agg(tails.alias("tails"))


def _edited(states: DataFrame, edges: DataFrame, block: int) -> DataFrame:
    """``word`` and ``near``: where a state can end if its one edit lies on the next edge.

    An edge has ``block`` characters unless a word ends before the next level.
    """
    shifts = {-1: "inserted", 0: "replaced", 1: "deleted"}
    looking = states.withColumns({name: F.expr(_slot(f"pos + {block + shift + 1}")) for shift, name in shifts.items()})

    def end(shift: int, name: str) -> Column:
        read = f"length(label) + {shift}"
        below = f"length(label) < {block} OR (tails[cast({name} / 64 AS int)] & shiftleft(1L, {name} % 64)) != 0"
        near = f"levenshtein(substring(word, pos + 1, {read}), label) = 1"
        rest = f"concat(node, label, substring(word, pos + {read} + 1))"
        return F.expr(f"CASE WHEN ({below}) AND pos + {read} <= length(word) AND {near} THEN {rest} END")

    ends = F.array(*[end(*way) for way in shifts.items()])
    return joined(looking, edges, "node").select("word", F.explode(ends).alias("near")).where("near IS NOT NULL")


def near_words(counts: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all words one edit apart, both ways round, each pair once.

    ``counts`` is a written table of distinct ``word`` and their ``n``.
    """
    half = F.floor(F.length("word") / 2).cast("int")
    briefest, longest = counts.agg(F.min(F.length("word")), F.max(F.length("word"))).first()
    if longest is None:
        return counts.select("word", F.col("word").alias("near"), F.col("n").alias("near_n"))
    depths = levels(longest + 1)
    depths = depths[sum(d <= (briefest - 1) // 2 + 1 for d in depths) - 1 :]

    def level_of(letters: Column) -> Column:
        """Deepest level with at most so many letters after the mark."""
        return F.coalesce(*[F.when(letters + 1 >= d, F.lit(d)) for d in reversed(depths)])

    def enter(mark: str, spelled: Column, untouched: Column) -> DataFrame:
        # The shortest word that can be near this one starts its walk at the level ``first``.
        first = level_of(F.floor((F.length("word") - 1) / 2).cast("int"))
        return counts.select(F.concat(F.lit(mark), spelled).alias("word"), level_of(untouched).alias("start"), first.alias("first"))

    entered = written(
        enter(FORWARDS, F.col("word"), half).union(enter(BACKWARDS, F.reverse("word"), F.length("word") - half)), "trie-words"
    )
    edges = written(_edges(entered, depths), "trie-edges")
    steps = []
    for depth, below in zip(depths, depths[1:]):
        # Without an edit so far, a state stands at the node of the word's own first characters.
        states = entered.where((F.col("start") <= depth) & (F.length("word") >= depth)).select(
            "word", F.lit(depth).alias("pos"), F.expr(f"substring(word, 1, {depth})").alias("node")
        )
        at = edges.where(F.col("depth") == depth).select("node", "label", "tails")
        steps.append(written(_edited(states, at, below - depth), "trie-ends"))

    def spelled(name: str) -> Column:
        letters = F.substring(name, 2, longest + 1)
        return F.when(F.col(name).startswith(FORWARDS), letters).otherwise(F.reverse(letters)).alias(name)

    ends = reduce(DataFrame.union, steps).select(spelled("word"), spelled("near"))
    known = counts.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    return joined(ends, known, "near").groupBy("word", "near").agg(F.max("near_n").alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following the forms from each word ends.

    Every pass doubles the distance, so passes grow with the logarithm of the longest chain.
    """
    links = written(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = joined(links, onward, "root", "left")
        links = written(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-forms")
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")


def spelling_variants(words: DataFrame, word: str = "word", min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Every word with its near words and the form it is likely a misspelling of.

    ``words`` has one row per occurrence; null words, words of fewer than ``min_length``
    characters and those that occur fewer than ``min_count`` times are left out. A word's
    ``form`` is its most frequent near word (ties: the smallest in code-point order) if that one
    occurs at least ``ratio`` (2 or more) times as often, else null. ``root`` follows the forms to the last one
    and is the word itself where it has none. ``n`` counts the word, ``n_near`` its near
    words, ``form_n`` the form. Other columns are ignored; without rows the result is empty.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, or forms could go round in circles")
    counts = words.select(F.col(word).alias("word")).where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    counts = written(counts.where(F.col("n") >= min_count), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    nearest = written(near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best), "near-words")
    has_form = -F.col("best.less") >= ratio * F.col("n")
    with_form = written(
        joined(counts, nearest, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(has_form, F.col("best.near")).alias("form"),
            F.when(has_form, -F.col("best.less")).alias("form_n"),
        ),
        "word-forms",
    )
    out = joined(with_form, _roots(with_form.where("form IS NOT NULL")), "word", "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
