"""Near-duplicate documents: MinHash signatures, an LSH forest, and exact confirmation.

1. Documents with the same set of shingles form a class, which one signature stands for.
2. The forest sorts all signatures in several orders, each starting at another
   part of the signature. Similar sets share long prefixes and so stand together in
   some order. Where few share a prefix, all of them are compared; a crowded
   region is cut by longer prefixes, and its members also meet its most typical ones.
3. Links are confirmed on full shingle sets. First every class meets its likeliest
   partner; after that, only pairs that would connect different groups are left to confirm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from patronage.llm.arrow_columns import with_computed_columns
from patronage.llm.components import connected_components
from patronage.llm.steps import joined
from patronage.llm.text_arrays import mixed, shingle_hashes, text_bytes, word_hashes
from patronage.plans.workspace import written

#: Sorted orders of the forest, and hash values that an order sorts by.
TREES, DEPTH = 8, 8
HASHES = TREES * DEPTH
#: Members up to which a region is compared in full; typical members that a larger one is compared with; sorted neighbours.
LEAF, TYPICAL, NEIGHBOURS = 24, 12, 4
#: Sorted rows that are looked at together.
WINDOW_ROWS = 1 << 15
_FACTORS = np.random.default_rng(11).integers(1, 1 << 62, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def near_duplicate_groups(
    df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Shingles are runs of ``words`` words (cut at white space, A-Z as a-z); a text with
    fewer words is one shingle. Two documents are linked if their shingle sets have a
    Jaccard similarity of ``percent`` or more. ``component_id`` is the smallest key a
    document is connected with, and ``kept`` says that it is the document itself. A null
    or blank text has no shingles and no links. Rows with a null key have no component
    and are kept; rows with the same key count as one document.
    """
    documents = df.select(F.col(key).alias("_key"), F.col(text).alias("_text"))

    def sign(rows: pa.RecordBatch) -> list[pa.Array]:
        return _signatures(*_shingle_sets(rows.column("_text"), words))

    signed = with_computed_columns(documents, "_text", "n long, a long, b long, signature binary", sign, keep=["_key"])
    signed = written(signed, "signatures")
    classes = signed.where("n > 0 and _key is not null").groupBy("a", "b").agg(
        F.min("_key").alias("first"), F.any_value("signature").alias("signature")
    )
    classes = written(classes, "shingle-sets")
    candidates = written(_forest_pairs(classes, percent / 100), "candidates")
    groups = _confirmed_groups(candidates, documents, words, percent)

    firsts = written(classes.select("a", "b", "first").join(groups.withColumnRenamed("node", "first"), "first", "left"), "firsts")
    out = joined(signed.drop("signature"), firsts, ["a", "b"], "left")
    component = F.when(F.col("n") > 0, F.coalesce("component", "first")).otherwise(F.col("_key"))
    out = out.select("_key", "n", F.when(F.col("_key").isNotNull(), component).alias("component_id"))
    return out.select(
        F.col("_key").alias(key),
        F.col("n").alias("n_shingles"),
        "component_id",
        F.coalesce(F.col("_key") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def _shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingle hashes in ascending order, end to end, and the rows' bounds."""
    hashes, bounds, _, _ = word_hashes(*text_bytes(texts))
    shingles, firsts = shingle_hashes(hashes, bounds, words)
    for i, j in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        shingles[i:j].sort()
    new = np.ones(len(shingles), bool)
    new[1:] = shingles[1:] != shingles[:-1]
    new[firsts[:-1][firsts[:-1] < len(shingles)]] = True
    return shingles[new], np.concatenate([[0], np.cumsum(new)])[firsts]


def _signatures(shingles: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
    """Set size, two-part identity and MinHash signature (16 bits a value) of each row."""
    sizes = np.diff(bounds)
    full = np.flatnonzero(sizes)
    starts = bounds[:-1][full]
    identity = np.zeros((2, len(sizes)), np.uint64)
    values = np.zeros((len(sizes), HASHES), ">u2")
    if len(full):
        scrambled = mixed(shingles)
        identity[0, full] = np.add.reduceat(scrambled, starts)
        identity[1, full] = np.add.reduceat(mixed(scrambled), starts)
        for k, factor in enumerate(_FACTORS):
            values[full, k] = mixed(np.minimum.reduceat(shingles * factor, starts)) >> np.uint64(48)
    ends = pa.py_buffer(np.arange(len(sizes) + 1, dtype=np.int32) * np.int32(2 * HASHES))
    signature = pa.Array.from_buffers(pa.binary(), len(sizes), [None, ends, pa.py_buffer(values.tobytes())])
    return [pa.array(sizes), *(pa.array(x.view(np.int64)) for x in identity), signature]


def _forest_pairs(classes: DataFrame, similarity: float) -> DataFrame:
    """Pairs of classes that stand together in some order and look similar enough: ``x`` < ``y`` and ``agree``."""
    # Values that agree by chance stay within 3.5 standard errors in all but a few of ten thousand pairs.
    least = int(np.ceil(HASHES * similarity - 3.5 * np.sqrt(HASHES * similarity * (1 - similarity))))
    rolled = F.transform(
        F.sequence(F.lit(0), F.lit(TREES - 1)),
        lambda t: F.struct(
            t.alias("tree"),
            F.concat(
                F.substring("signature", t * (2 * DEPTH) + 1, F.lit(2 * HASHES)),
                F.substring("signature", F.lit(1), t * (2 * DEPTH)),
            ).alias("label"),
        ),
    )
    entries = classes.select(F.col("first").alias("node"), F.explode(rolled).alias("e")).select("e.tree", "e.label", "node")
    kind = classes.schema["first"].dataType
    schema = StructType([StructField("x", kind), StructField("y", kind), *StructType.fromDDL("agree int").fields])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if waiting is None else [*waiting.to_batches(), batch])
            while table.num_rows >= WINDOW_ROWS:
                yield found(table.slice(0, WINDOW_ROWS))
                table = table.slice(WINDOW_ROWS - LEAF)  # so that a cut doesn't part neighbours
            waiting = table
        if waiting is not None:
            yield found(waiting)

    def found(table: pa.Table) -> pa.RecordBatch:
        rows = table.combine_chunks().to_batches()
        if not rows:
            return pa.RecordBatch.from_pylist([], schema=pa.schema([("x", table.schema.field("node").type), ("y", table.schema.field("node").type), ("agree", pa.int32())]))
        data, _ = text_bytes(rows[0].column("label"))
        i, j, agree = region_pairs(data.view(">u2").reshape(-1, HASHES).astype(np.uint16), rows[0].column("tree").to_numpy(), least)
        nodes = rows[0].column("node")
        return pa.RecordBatch.from_arrays([nodes.take(pa.array(i)), nodes.take(pa.array(j)), pa.array(agree, pa.int32())], names=["x", "y", "agree"])

    order = ["tree", "label", "node"]
    pairs_found = entries.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pairs, schema)
    return (
        pairs_found.select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"), "agree")
        .where("x < y")
        .groupBy("x", "y")
        .agg(F.max("agree").alias("agree"))
    )


def region_pairs(values: np.ndarray, tree: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of sorted signatures to compare, as row numbers, with the number of equal values (``least`` at least)."""
    same = values[1:, :DEPTH] == values[:-1, :DEPTH]
    common = np.where(tree[1:] == tree[:-1], np.logical_and.accumulate(same, axis=1).sum(1), 0)
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def compare(left: np.ndarray, right: np.ndarray) -> None:
        agree = (values[left] == values[right]).sum(1)
        close = (agree >= least) & (left != right)
        out.append((left[close], right[close], agree[close]))

    regions = [(0, len(values), 0)]
    while regions:
        start, stop, depth = regions.pop()
        size = stop - start
        if depth and size <= LEAF:
            left, right = np.triu_indices(size, 1)
            compare(start + left, start + right)
            continue
        members = np.arange(start, stop)
        if depth:
            for k in range(1, NEIGHBOURS + 1):
                compare(members[:-k], members[k:])
            likeness = np.zeros(size)
            for column in values[start:stop].T:
                _, where, counts = np.unique(column, return_inverse=True, return_counts=True)
                likeness += counts[where]
            for typical in np.argsort(-likeness, kind="stable")[:TYPICAL]:
                compare(np.full(size, start + typical), members)
        if depth < DEPTH:
            cuts = np.flatnonzero(common[start : stop - 1] <= depth) + 1
            edges = np.concatenate([[0], cuts, [size]]) + start
            regions += [(a, b, depth + 1) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()) if b - a > 1]
    if not out:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    left, right, agree = (np.concatenate(x) for x in zip(*out))
    # Typical members stay the same through several depths.
    _, once = np.unique(np.minimum(left, right) * len(values) + np.maximum(left, right), return_index=True)
    return left[once], right[once], agree[once]


def _confirmed_groups(candidates: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """``node`` and ``component`` of every class that a confirmed link connects with another."""
    nodes = written(candidates.select(F.explode(F.array("x", "y")).alias("_key")).distinct(), "candidate-nodes")
    texts = written(joined(documents, nodes, "_key").dropDuplicates(["_key"]), "candidate-texts")
    sides = candidates.union(candidates.select("y", "x", "agree"))
    likeliest = sides.groupBy("x").agg(F.max(F.struct("agree", F.negative(F.hash("y")).alias("_"), "y")).alias("best"))
    first = likeliest.select(F.least("x", "best.y").alias("x"), F.greatest("x", "best.y").alias("y")).distinct()
    links = written(_confirm(first, texts, words, percent), "links")
    groups = written(connected_components(links, "x", "y"), "groups")
    group_of = lambda side: groups.select(F.col("node").alias(side), F.col("component").alias(f"{side}_group"))
    apart = joined(joined(candidates.select("x", "y"), group_of("x"), "x", "left"), group_of("y"), "y", "left")
    apart = apart.where(F.coalesce("x_group", "x") != F.coalesce("y_group", "y")).select("x", "y")
    more = written(_confirm(written(apart.join(first, ["x", "y"], "left_anti"), "pairs-apart"), texts, words, percent), "links")
    return connected_components(links.union(more), "x", "y")


def _confirm(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    side = lambda name: texts.select(F.col("_key").alias(name), F.col("_text").alias(f"{name}_text"))
    schema = pairs.schema

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                x, x_at = _shingle_sets(part.column("x_text"), words)
                y, y_at = _shingle_sets(part.column("y_text"), words)
                for i in range(part.num_rows):
                    a, b = x[x_at[i] : x_at[i + 1]], y[y_at[i] : y_at[i + 1]]
                    both = np.concatenate([a, b])
                    both.sort()
                    common = int((both[1:] == both[:-1]).sum())
                    keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["x", "y"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(side("x"), "x").join(side("y"), "y").select("x", "y", "x_text", "y_text").mapInArrow(similar, schema)
