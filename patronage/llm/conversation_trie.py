"""Openings that conversations share, as a trie of turns.

A node stands for a sequence of turns with which at least one conversation starts.
Identical conversations are first collapsed into one sequence with a weight and a
list of the conversations that end there, so only one conversation of each kind
spreads its openings. Sequences that aren't the beginning of another one are the leaves. Two
aggregations over the weighted openings then give all counts, however deep the trie is.

An opening is known by a sum over its turns of a number of 28 digits drawn from each turn's
position, role and text, so openings of any length are told apart without comparing texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.running import in_ranges, running_totals
from patronage.llm.steps import joined
from patronage.plans.workspace import written

_WORD = "[^\\x20\\x09-\\x0D]+"
_HALF = 10**14
#: Conversation ids of one list cover so many numbers.
LIST_IDS = 4096


def openings(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``conversation``, ``depth``, ``opening``, ``parent``, ``tokens`` and ``before`` for every turn.

    ``depth`` counts the turns up to this one, in the order of ``turn`` (null first; equal ones by role, then by a
    digest). ``tokens`` are the words of its text and ``before`` those of the turns before it.
    """
    said = F.concat_ws(":", F.octet_length(F.coalesce(role, F.lit(""))), F.coalesce(role, F.lit("")), F.coalesce(text, F.lit("")))
    rows = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("conversation"),
        F.col(turn).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"),
        F.sha2(said.cast("binary"), 256).alias("said"),
        F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long").alias("tokens"),
    )
    order = ["turn", "role", "said"]
    placed = running_totals(in_ranges(rows, "conversation", "turn", "role"), "conversation", order, {"depth": F.lit(1)})
    draw = [F.pmod(F.xxhash64("depth", "said", F.lit(k)), F.lit(_HALF)).cast("decimal(14,0)") for k in (0, 1)]
    drawn = (draw[0] * F.lit(_HALF).cast("decimal(15,0)") + draw[1]).cast("decimal(28,0)")
    numbered = written(placed.withColumn("drawn", drawn), "openings")
    summed = running_totals(numbered, "conversation", order, {"opening": F.col("drawn"), "so_far": F.col("tokens")})
    number = "decimal(38,0)"
    return summed.select(
        "conversation",
        F.col("depth").cast("long").alias("depth"),
        F.col("opening").cast(number).alias("opening"),
        (F.col("opening") - F.col("drawn")).cast(number).alias("parent"),
        "tokens",
        (F.col("so_far") - F.col("tokens")).alias("before"),
    )


def opening_tree(
    turns: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id", **columns: str
) -> tuple[DataFrame, DataFrame]:
    """All nodes of the trie, and the lists of conversations that end at each.

    The nodes have ``opening`` (their key), ``depth``, ``conversation`` (the smallest that starts so),
    ``parent_conversation`` (that of the node above, null for the root), ``n_conversations``,
    ``n_children``, ``n_leaves`` (nodes without children at or below it) and ``saved_tokens``: words that
    need not be read again at or below it if each node is read once instead of once a conversation. The
    root has depth 0 and no text.

    The lists have ``opening``, ``block`` and ``ends``, ascending ids; one list has
    at most 4096, and a node's lists follow each other by ``block``.

    Conversations are integers; rows without one are left out. ``conversations`` may name more,
    which count as conversations without turns. A null role or text counts as empty. ``columns``
    names ``turn``, ``role`` and ``text`` if they are called otherwise. Without any conversation both are empty.
    """
    found = written(openings(turns, conversation, **columns), "openings")
    root = F.lit(0).cast("decimal(38,0)")
    last = found.groupBy("conversation").agg(
        F.max("depth").alias("length"), F.max("opening").alias("opening"), F.max(F.col("before") + F.col("tokens")).alias("total")
    )
    if conversations is not None:
        named = conversations.select(F.col(conversation).alias("conversation")).where("conversation IS NOT NULL")
        silent = named.select("conversation", F.lit(0).cast("long"), root, F.lit(0).cast("long"))
        last = last.union(silent).groupBy("conversation").agg(*[F.max(c).alias(c) for c in ("length", "opening", "total")])
    last = written(last, "conversation-ends")
    sequences = written(
        last.groupBy("opening").agg(
            F.count("*").alias("weight"), F.min("conversation").alias("conversation"), F.max("length").alias("length"), F.max("total").alias("total")
        ),
        "sequences",
    )

    of_sequences = joined(found, sequences.select("conversation", "weight", "length"), "conversation")
    paths = of_sequences.select("conversation", "weight", "length", "depth", "opening", "parent", "tokens", "before").union(
        sequences.select("conversation", "weight", "length", F.lit(0), root, F.lit(None), F.lit(0), F.lit(0))
    )
    paths = written(paths, "weighted-openings")
    nodes = written(
        paths.groupBy("opening").agg(
            F.max("depth").alias("depth"),
            F.max("parent").alias("parent"),
            F.sum("weight").alias("n_conversations"),
            F.min("conversation").alias("conversation"),
            F.max("before").alias("before"),
        ),
        "opening-nodes",
    )
    begun = written(paths.where("depth < length").select("opening").distinct(), "longer-openings")
    leaves = joined(sequences, begun, "opening", "left_anti").select("conversation", F.lit(1).alias("leaf"))
    # Each node is counted once, with the smallest conversation through it; from that node on, it is the smallest all the way.
    owned = nodes.groupBy("conversation").agg(F.min("before").alias("owned_from"))
    marked = written(
        joined(sequences.join(owned, "conversation", "left"), written(leaves, "leaves"), "conversation", "left").select(
            "conversation", "total", F.coalesce("owned_from", "total").alias("owned_from"), F.coalesce("leaf", F.lit(0)).alias("leaf")
        ),
        "sequences",
    )
    read = F.col("weight") * (F.col("total") - F.col("before"))
    needed = F.col("total") - F.greatest("before", "owned_from")
    below = joined(paths, marked, "conversation").groupBy("opening").agg(
        F.sum("leaf").alias("n_leaves"), F.sum(read - needed).alias("saved_tokens")
    )
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("opening")).agg(F.count("*").alias("n_children"))
    above = nodes.select(F.col("opening").alias("parent"), F.col("conversation").alias("parent_conversation"))
    counted = nodes.join(below, "opening").join(children, "opening", "left")
    tree = joined(counted, above, "parent", "left").select(
        "opening",
        "depth",
        "conversation",
        "parent_conversation",
        "n_conversations",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        "n_leaves",
        "saved_tokens",
    )
    block = F.floor(F.col("conversation") / LIST_IDS).alias("block")
    return tree, last.groupBy("opening", block).agg(F.sort_array(F.collect_list("conversation")).alias("ends"))


def end_digests(lists: DataFrame) -> DataFrame:
    """``opening`` and ``ends_sha256``, the digest of all its conversations in ascending order, joined by commas."""
    joined_ids = F.array_join(F.col("ends").cast("array<string>"), ",").alias("ids")
    schema = "opening string, ends_sha256 string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opening, digest = None, None
        for batch in batches:
            done = []
            for key, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if key == opening:
                    digest.update(b"," + ids.encode())
                else:
                    if digest is not None:
                        done.append((opening, digest.hexdigest()))
                    opening, digest = key, hashlib.sha256(ids.encode())
            yield table(done)
        if digest is not None:
            yield table([(opening, digest.hexdigest())])

    def table(rows: list[tuple[str, str]]) -> pa.RecordBatch:
        columns = [pa.array([row[k] for row in rows], pa.string()) for k in (0, 1)]
        return pa.RecordBatch.from_arrays(columns, names=["opening", "ends_sha256"])

    texts = lists.select(F.col("opening").cast("string").alias("opening"), "block", joined_ids)
    hashed = texts.repartition("opening").sortWithinPartitions("opening", "block").drop("block").mapInArrow(run, schema)
    return hashed.select(F.col("opening").cast("decimal(38,0)").alias("opening"), "ends_sha256")
