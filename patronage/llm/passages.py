"""Passages that documents share, found by compact windows.

The tokens of a text are its five-word shingles. For one hash function, the least
token of a stretch stands for the stretch, and all long enough stretches with the same
least token form one compact window: a node of the Cartesian tree over the hashes.
Two documents with a common passage have a window around the same token of it. So a few
windows per hundred words, keyed by the words next to that token, are enough to find
every common passage; an edit may hide it from one hash function, but rarely from all.
Candidates are confirmed word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from patronage.llm.steps import joined
from patronage.llm.text_arrays import mixed, shingle_hashes, stretch_hashes, text_bytes, text_slices, word_hashes
from patronage.plans.workspace import written

SHINGLE = 5
#: Words next to a window's least token, itself included, that must be equal for two windows to meet.
RUN = 16
#: Hash functions, each with windows of its own.
HASHES = 3
_FACTORS = np.random.default_rng(23).integers(1, 1 << 62, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = np.uint64((1 << 24) - 1)
#: Differing words of either text that may be stepped over, fewest first, and equal words that must follow.
_EDIT = 3
_STEPS = sorted(((i, j) for i in range(_EDIT + 1) for j in range(_EDIT + 1) if i or j), key=lambda s: (max(s), sum(s)))
_FOLLOW = 4
#: Pairs of texts whose words are hashed at once: few, so that the numbers stay in the processor's cache.
_PAIRS = 32


def shared_passages(
    df: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 50, similarity: float = 0.8
) -> DataFrame:
    """Passages that repeat one of an earlier document, one row for each.

    Columns: ``key``, ``start_word``, ``n_words``, and where it repeats: ``first_<key>``,
    ``first_start_word``, ``first_n_words``, with ``similarity``, the Jaccard similarity of
    the five-word shingles. Passages have ``min_words`` words or more in both documents and
    at least the given similarity. A place of a run that many documents share is compared with
    the first one and the one before it, and if that finds no passage, with all other earlier ones that have
    like words around it. The document with the smallest key is never reported, so one copy is left if all
    that is reported goes. Words are cut at white space, with A-Z as a-z.
    Null keys and null or short texts have no passages; rows with equal keys count as one document.
    """
    documents = df.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    meetings = written(_meetings(documents, min_words - SHINGLE + 1), "passage-meetings")
    nodes = written(meetings.select(F.explode(F.array("_key", "other")).alias("_key")).distinct(), "passage-documents")
    texts = written(joined(documents, nodes, "_key").dropDuplicates(["_key"]), "passage-texts")
    near = written(_confirmed(meetings.where("_key != other"), texts, min_words, similarity), "passages")
    others = _other_meetings(meetings, near, texts, min_words)
    confirmed = near.union(_confirmed(others, texts, min_words, similarity))
    values = F.struct("other", "other_start", "other_n", "similarity")
    found = confirmed.groupBy("_key", "start", "n").agg(F.min(values).alias("first")).select("_key", "start", "n", "first.*")
    names = [key, "start_word", "n_words", f"first_{key}", "first_start_word", "first_n_words", "similarity"]
    return found.toDF(*names)


def window_anchors(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Keys of the equal runs at which windows meet: key, row, first word, and the window's reach to both sides.

    Windows of ``width`` tokens or more are found by sliding minima: the stretches with the
    same least token begin at neighbouring places, and together they are the window.
    """
    tokens, firsts = shingle_hashes(words, bounds, SHINGLE)
    n = len(tokens)
    if n < width:
        return (np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(4)))
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(firsts))
    begins = np.flatnonzero(row[: n - width + 1] == row[width - 1 :])
    size = -(-n // width) * width
    out = []
    runs = np.zeros(max(len(words) - RUN + 1, 0), np.uint64)
    for k in range(RUN if len(runs) else 0):
        runs = runs * _FACTORS[0] + words[k : k + len(runs)]
    for factor in _FACTORS:
        ranked = np.full(size, np.iinfo(np.uint64).max, np.uint64)
        ranked[:n] = (mixed(tokens * factor) & ~_PLACE) | (np.arange(n, dtype=np.uint64) & _PLACE)
        parts = ranked.reshape(-1, width)
        from_start = np.minimum.accumulate(parts, axis=1).ravel()
        to_end = np.minimum.accumulate(parts[:, ::-1], axis=1)[:, ::-1].ravel()
        least = np.minimum(to_end[begins], from_start[begins + width - 1])
        change = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]])) if len(least) else begins
        last = np.append(change[1:], len(least)) - 1
        low, high = begins[change], begins[last] + width - 1
        # The place holds 24 bits; what is above them follows from where the window is.
        center = low + ((least[change] - low.astype(np.uint64)) & _PLACE).astype(np.int64)
        for side, back in enumerate((0, RUN - SHINGLE)):
            owner = row[center]
            word = center - firsts[owner] - back
            inside = (word >= 0) & (word + RUN <= np.diff(bounds)[owner])
            at = center[inside] - back
            keys = mixed(runs[bounds[owner[inside]] + word[inside]] + np.uint64(side))
            out.append((keys, owner[inside], word[inside], at - low[inside], high[inside] - at))
    return tuple(np.concatenate(x) for x in zip(*out))


def _meetings(documents: DataFrame, width: int) -> DataFrame:
    """Places of two documents where windows with equal keys meet: ``_key``, ``start``, ``other``, ``other_start``.

    A place that met no other document but may meet one elsewhere is named with its own document.
    """
    kind = documents.schema["_key"].dataType
    anchor = StructType(
        [StructField("_key", kind), *StructType.fromDDL("run long, start int, left int, right int").fields, StructField("other", kind)]
        + StructType.fromDDL("other_start int").fields
    )
    meeting = StructType([anchor["_key"], anchor["start"], anchor["other"], anchor["other_start"]])
    arrow_kind = to_arrow_schema(anchor).field("_key").type

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "_text"):
                words, bounds, _, _ = word_hashes(*text_bytes(part.column("_text")))
                run, row, start, left, right = window_anchors(words, bounds, width)
                # A run that is common within the slice is paired here; only its place in the earliest document goes on.
                keys = part.column("_key")
                rank = np.argsort(pc.sort_indices(keys).to_numpy())
                order = np.lexsort((start, rank[row], run))
                run, row, start, left, right = (x[order] for x in (run, row, start, left, right))
                new = np.concatenate([[True], run[1:] != run[:-1]]) if len(run) else np.zeros(0, bool)
                first = np.maximum.accumulate(np.where(new, np.arange(len(run)), 0))
                # Where the earliest one has only a part of the passage, the one before may have it all.
                before = np.maximum(np.arange(len(run)) - 1, 0)
                first = np.where(_meet(left, right, left[first], right[first], width), first, before)
                again = ~new & _meet(left, right, left[first], right[first], width)
                first = np.where(again, first, np.arange(len(run)))
                # Places that met none in another document are still some that others may meet.
                alone = np.flatnonzero(~new & (row[first] == row))
                keep = np.sort(np.concatenate([np.flatnonzero(new | (row[first] != row)), alone[_spread(run[alone], row[alone], start[alone], width)]]))
                run = np.where(new, run, mixed(run + np.arange(len(run), dtype=np.uint64)))[keep]
                columns = [keys.take(pa.array(row[keep])), pa.array(run.view(np.int64))]
                columns += [pa.array(x[keep].astype(np.int32)) for x in (start, left, right)]
                columns += [keys.take(pa.array(row[first][keep], mask=new[keep])), pa.array(start[first][keep].astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, names=anchor.names)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the first and the last place of the run that the last batch ended in
        for batch in batches:
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            rows = table.to_batches()[0]
            run, left, right = (rows.column(c).to_numpy() for c in ("run", "left", "right"))
            at = np.arange(len(run))
            fresh = at >= (0 if held is None else held.num_rows)
            paired = rows.column("other").is_valid().to_numpy(zero_copy_only=False)
            new = np.concatenate([[True], run[1:] != run[:-1]])
            first = np.maximum.accumulate(np.where(new, at, 0))
            before = np.maximum(at - 1, 0)
            # Each place is compared with the first one, and with the one before, as the first may have only a part of the passage.
            take, origin = [np.flatnonzero(fresh & paired)], [np.flatnonzero(fresh & paired)]
            alone = fresh & ~new & ~paired
            for to in (first, before):
                met = fresh & ~new & ~paired & _meet(left, right, left[to], right[to], width)
                met &= (to is first) | (to != first)
                take.append(np.flatnonzero(met))
                origin.append(to[met])
                alone &= ~met
            # Places that met neither, and the first of several, are named with themselves.
            alone[:-1] |= new[:-1] & ~new[1:]
            take.append(np.flatnonzero(alone))
            origin.append(np.flatnonzero(alone))
            mine, theirs = pa.array(np.concatenate(take)), pa.array(np.concatenate(origin))
            here = rows.column("other").take(mine).is_valid()
            names, start = rows.column("_key"), rows.column("start")
            other = pc.if_else(here, rows.column("other").take(mine), names.take(theirs))
            other_start = pc.if_else(here, rows.column("other_start").take(mine), start.take(theirs))
            yield pa.RecordBatch.from_arrays([names.take(mine), start.take(mine), other.cast(arrow_kind), other_start], names=meeting.names)
            held = rows.take(pa.array(np.unique([first[-1], len(run) - 1])))

    dealt = documents.mapInArrow(anchors, anchor).repartition("run").sortWithinPartitions("run", "_key", "start")
    return dealt.mapInArrow(meet, meeting)


def _other_meetings(meetings: DataFrame, found: DataFrame, texts: DataFrame, min_words: int) -> DataFrame:
    """Meetings with all other earlier places of a run, for places that are in no passage found so far.

    In ``min_words`` words with one edit, the run has equal words at its left or right, or there are some
    behind the edit. So only places that share such a block too are compared. Places with equal surroundings
    count as one, the earliest.
    """
    kind = texts.schema["_key"].dataType
    reach = max(min_words - RUN, 0) + _EDIT + 1
    schema = StructType([StructField("_key", kind), *StructType.fromDDL(
        "start int, run long, around long, open boolean, blocks array<long>, sought array<long>, context binary").fields])
    slim = StructType([schema[name] for name in ("_key", "start", "run", "open")])

    def runs_at(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "_text"):
                words, bounds, _, _ = word_hashes(*text_bytes(part.column("_text")))
                row, start = _entries(part.column("places"))
                keep = _spread(stretch_hashes(words, bounds[row] + start, bounds[row] + start + RUN), row, start, min_words)
                row, start = row[keep], start[keep]
                at = bounds[row] + start
                told, passage = _entries(part.column("told"))
                begin, n = passage[0::2] + bounds[told[0::2]], passage[1::2]
                edges = np.bincount(begin, minlength=len(words) + 1) - np.bincount(begin + n, minlength=len(words) + 1)
                free = np.concatenate([[0], np.cumsum(np.cumsum(edges) == 0)])
                run = stretch_hashes(words, at, at + RUN).view(np.int64)
                columns = [pa.array(start.astype(np.int32)), pa.array(run), pa.array(free[at + RUN] > free[at])]
                yield pa.RecordBatch.from_arrays([part.column("_key").take(pa.array(row)), *columns], names=slim.names)

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "_text"):
                words, bounds, _, _ = word_hashes(*text_bytes(part.column("_text")))
                row, start = _entries(part.column("places"))
                at = bounds[row] + start
                unfound = pc.list_flatten(part.column("open")).to_numpy(zero_copy_only=False)
                run, around, blocks, sought = surrounding_blocks(words, bounds[row], bounds[row + 1], at, min_words)
                sought[~unfound] = 0
                context = _context(words, bounds[row], bounds[row + 1], at, reach)
                context = pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * reach), len(at), [None, pa.py_buffer(context)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("_key").take(pa.array(row)), pa.array(start.astype(np.int32)), pa.array(run.view(np.int64)),
                     pa.array(around.view(np.int64)), pa.array(unfound), _lists(blocks), _lists(sought), context.cast(pa.binary())],
                    names=schema.names,
                )

    def like(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, 2 * reach) for c in ("context", "other_context"))
            yield batch.filter(pa.array(one_edit_apart(a, b, min_words))).select(["_key", "starts", "other", "other_start"])

    places = meetings.select("_key", "start").union(meetings.where("_key != other").select("other", "other_start"))
    places = places.groupBy("_key").agg(F.collect_set("start").alias("places"))
    told = found.groupBy("_key").agg(F.flatten(F.collect_list(F.array("start", "n"))).alias("told"))
    rows = texts.join(places, "_key").join(told, "_key", "left").select("_key", "_text", "places", "told")
    rows = written(rows.mapInArrow(runs_at, slim), "passage-runs")
    # Only runs of several documents with an open place that is not in the first of them.
    runs = rows.groupBy("run").agg(F.min("_key").alias("least"), F.max(F.when(F.col("open"), F.col("_key"))).alias("last"))
    rows = joined(rows, written(runs.where("last > least").select("run"), "passage-runs"), "run")
    places = rows.groupBy("_key").agg(F.collect_list(F.struct("start", "open")).alias("at"))
    places = written(places.select("_key", F.col("at.start").alias("places"), F.col("at.open").alias("open")), "passage-places")
    rows = joined(texts, places.select("_key"), "_key").join(places, "_key")
    rows = written(rows.select("_key", "_text", "places", "open").mapInArrow(surroundings, schema), "passage-surroundings")
    earliest = rows.groupBy("run", "around").agg(F.min(F.struct("_key", "start", "blocks", "context")).alias("e"))
    earliest = earliest.select("run", "around", F.col("e._key").alias("other"), F.col("e.start").alias("other_start"), "e.blocks", F.col("e.context").alias("other_context"))
    open_places = rows.where("open").groupBy("_key", "run", "around").agg(
        F.sort_array(F.collect_set("start")).alias("starts"), F.first("sought").alias("sought"), F.first("context").alias("context")
    )
    open_places = written(open_places.join(earliest.drop("blocks", "other_context"), ["run", "around"]), "passage-open")
    copies = open_places.where("other < _key").select("_key", "starts", "other", "other_start")
    seekers = open_places.where("other = _key").withColumn("start", F.col("starts")[0])
    seeking = seekers.select("_key", "start", F.explode("sought").alias("block"))
    partners = earliest.select("other", "other_start", F.explode("blocks").alias("block"))
    # Two places meet at several blocks. Contexts are long, so they are added once for each pair.
    met = seeking.join(partners, "block").where("other < _key").drop("block").distinct()
    met = met.join(seekers.select("_key", "start", "starts", "context"), ["_key", "start"])
    met = met.join(earliest.select("other", "other_start", "other_context"), ["other", "other_start"])
    met = met.select("_key", "starts", "context", "other", "other_start", "other_context").mapInArrow(like, copies.schema)
    met = copies.union(met).select("_key", F.explode("starts").alias("start"), "other", "other_start")
    return met.join(meetings, met.columns, "left_anti")


def surrounding_blocks(
    words: np.ndarray, low: np.ndarray, high: np.ndarray, at: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the runs at ``at``, of their surroundings, and of the run with each block near it.

    Blocks are a third of what a passage has beside the run and an edit. The last array has those that another
    place's blocks may equal: the ones behind an edit may be moved by some words. 0 stands for no block.
    """
    size = max(-(-(min_words - RUN - _EDIT) // 3), 0)
    run = stretch_hashes(words, at, at + RUN)
    around = stretch_hashes(words, np.maximum(at - min_words, low), np.minimum(at + RUN + min_words, high))

    def block(side: int, offset: int) -> np.ndarray:
        begin = at + offset
        inside = (begin >= low) & (begin + size <= high)
        hashes = stretch_hashes(words, np.where(inside, begin, at), np.where(inside, begin + size, at))
        return np.where(inside, mixed(run + hashes * np.uint64(2 * side + 1)), np.uint64(0))

    beside = [block(0, -size), block(1, RUN)]
    behind = [(2, -2 * size - _EDIT + 1), (3, RUN + size - 1 + _EDIT)]
    blocks = np.stack(beside + [block(*b) for b in behind], axis=1)
    moved = [block(side, offset + k) for side, offset in behind for k in range(-_EDIT, _EDIT + 1)]
    return run, around, blocks, np.stack(beside + moved, axis=1)


def _spread(run: np.ndarray, row: np.ndarray, start: np.ndarray, min_words: int) -> np.ndarray:
    """Places to look at: where a run overlaps itself, as in one word said over and over, its ends and one in ``min_words``."""
    order = np.lexsort((start, run, row))
    run, row, start = run[order], row[order], start[order]
    begins = np.ones(len(order) + 1, bool)
    begins[1:-1] = (run[1:] != run[:-1]) | (row[1:] != row[:-1]) | (start[1:] > start[:-1] + RUN)
    part = (start - start[np.maximum.accumulate(np.where(begins[:-1], np.arange(len(order)), 0))]) // min_words
    return order[begins[:-1] | begins[1:] | (part != np.concatenate([part[:1], part[:-1]]))]


def _context(words: np.ndarray, low: np.ndarray, high: np.ndarray, at: np.ndarray, reach: int) -> np.ndarray:
    """A byte for each of the words before a run, nearest first, and behind it; 0 is outside the text."""
    steps = np.arange(reach)
    where = np.concatenate([at[:, None] - 1 - steps, at[:, None] + RUN + steps], axis=1)
    inside = (where >= low[:, None]) & (where < high[:, None])
    return np.where(inside, words[np.where(inside, where, 0)] % np.uint64(255) + np.uint64(1), np.uint64(0)).astype(np.uint8)


def one_edit_apart(a: np.ndarray, b: np.ndarray, min_words: int) -> np.ndarray:
    """Whether two places' contexts, with the run, may have ``min_words`` words alike but for one edit."""
    reach = a.shape[1] // 2
    sides = [(a[:, :reach], b[:, :reach]), (a[:, reach:], b[:, reach:])]
    equal, beyond = [], []
    for x, y in sides:
        x, y = (np.pad(z, ((0, 0), (0, reach + _EDIT + 1))) for z in (x, y))
        n = _equal_words(x[:, :reach], y[:, :reach])
        most = n
        for i, j in _STEPS:
            u, v = (np.take_along_axis(z, n[:, None] + k + np.arange(reach), axis=1) for z, k in ((x, i), (y, j)))
            most = np.maximum(most, n + max(i, j) + _equal_words(u, v))
        equal.append(n)
        beyond.append(most)
    return RUN + np.maximum(equal[0] + beyond[1], beyond[0] + equal[1]) >= min_words


def _equal_words(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Number of equal words at the start of each row."""
    differ = np.ones((len(x), x.shape[1] + 1), bool)
    differ[:, :-1] = (x != y) | (x == 0)
    return differ.argmax(axis=1)


def _entries(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and value of every entry of a column of lists."""
    return pc.list_parent_indices(lists).to_numpy().astype(np.int64), pc.list_flatten(lists).to_numpy().astype(np.int64)


def _lists(values: np.ndarray) -> pa.Array:
    """Each row's values but 0 as a list."""
    some = values != 0
    offsets = np.concatenate([[0], np.cumsum(some.sum(axis=1))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[some].view(np.int64)))


def _meet(left: np.ndarray, right: np.ndarray, other_left: np.ndarray, other_right: np.ndarray, width: int) -> np.ndarray:
    """Whether two windows, laid over each other at the common run, overlap in enough tokens."""
    return np.minimum(left, other_left) + np.minimum(right, other_right) + 1 >= width


def _follow(a: np.ndarray, b: np.ndarray, steps: list[tuple[int, int]]) -> tuple[int, int, int]:
    """How far two word sequences go on alike, stepping over a few differing words at a time, and how far without a step."""
    i = j = 0
    straight = None
    while True:
        n = min(len(a) - i, len(b) - j)
        differ = a[i : i + n] != b[j : j + n]
        equal = int(differ.argmax()) if n else 0
        if n and not differ[equal]:
            equal = n
        i, j = i + equal, j + equal
        straight = i if straight is None else straight
        x, y = (z[k : k + _EDIT + _FOLLOW].tolist() for z, k in ((a, i), (b, j)))
        for di, dj in steps:
            ahead = x[di : di + _FOLLOW]
            if len(ahead) == _FOLLOW and ahead == y[dj : dj + _FOLLOW]:
                i, j = i + di, j + dj
                break
        else:
            return i, j, straight


def common_passages(
    a: np.ndarray, b: np.ndarray, anchors: list[tuple[int, int]], min_words: int, similarity: float
) -> Iterator[tuple[int, int, int, int, float]]:
    """Start and length in both word sequences, and similarity, of the passages around the anchors (start, shift).

    If edits are too many for the whole stretch, the equal words around the anchor may still be a passage.
    """
    done = failed = 0
    tried: dict[int, int] = {}  # by shift, where the equal words around an anchor end that led to no passage
    for start, shift in anchors:
        if start < done or start < tried.get(shift, 0):
            continue  # within the passage before, or in equal words that were tried
        other = start - shift
        whole = start >= failed
        for steps in (_STEPS, []) if whole else ([],):
            i, j, straight = _follow(a[start:], b[other:], steps)
            back_i, back_j, _ = _follow(a[:start][::-1], b[:other][::-1], steps)
            n, m, begin, begin_other = i + back_i, j + back_j, start - back_i, other - back_j
            if whole:
                tried[shift] = start + straight
            if min(n, m) < min_words:
                break
            alike = _similarity(a[begin : begin + n], b[begin_other : begin_other + m])
            if alike >= similarity:
                done = begin + n
                yield begin, n, begin_other, m, alike
                break
            failed = begin + n


def _similarity(a: np.ndarray, b: np.ndarray) -> float:
    if np.array_equal(a, b):
        return 1.0
    x, y = (np.unique(shingle_hashes(w, np.array([0, len(w)]), SHINGLE)[0]) for w in (a, b))
    common = len(np.intersect1d(x, y, assume_unique=True))
    return common / (len(x) + len(y) - common)


def _confirmed(meetings: DataFrame, texts: DataFrame, min_words: int, similarity: float) -> DataFrame:
    """The passages of documents that meet, compared word by word."""
    anchor = F.struct("start", (F.col("start") - F.col("other_start")).alias("shift"))
    pairs = written(meetings.groupBy("_key", "other").agg(F.sort_array(F.collect_set(anchor)).alias("anchors")), "passage-pairs")
    # Texts are long: only those of a pair's own side are dealt out for it.
    mine = joined(texts, pairs.select("_key").distinct(), "_key")
    others = joined(texts.select(F.col("_key").alias("other"), F.col("_text").alias("other_text")), pairs.select("other").distinct(), "other")
    pairs = pairs.join(mine, "_key").join(others, "other")
    kind = pairs.schema["_key"].dataType
    schema = StructType(
        [StructField("_key", kind), *StructType.fromDDL("start int, n int").fields, StructField("other", kind)]
        + StructType.fromDDL("other_start int, other_n int, similarity double").fields
    )

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for begin in range(0, batch.num_rows, _PAIRS):
                part = batch.slice(begin, _PAIRS)
                x, x_at, _, _ = word_hashes(*text_bytes(part.column("_text")))
                y, y_at, _, _ = word_hashes(*text_bytes(part.column("other_text")))
                lists = part.column("anchors")
                start, shift = (pc.struct_field(pc.list_flatten(lists), name).to_pylist() for name in ("start", "shift"))
                ends = np.cumsum(pc.list_value_length(lists).to_numpy()).tolist()
                for i, (low, high) in enumerate(zip([0, *ends], ends)):
                    a, b = x[x_at[i] : x_at[i + 1]], y[y_at[i] : y_at[i + 1]]
                    for passage in common_passages(a, b, list(zip(start[low:high], shift[low:high])), min_words, similarity):
                        rows.append(begin + i)
                        found.append(passage)
            start, n, other_start, other_n, alike = zip(*found) if found else [()] * 5
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("_key").take(at), pa.array(start, pa.int32()), pa.array(n, pa.int32()),
                    batch.column("other").take(at), pa.array(other_start, pa.int32()), pa.array(other_n, pa.int32()),
                    pa.array(alike, pa.float64()),
                ],
                names=schema.names,
            )

    return pairs.select("_key", "other", "anchors", "_text", "other_text").mapInArrow(confirm, schema)
