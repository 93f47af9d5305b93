"""Exact and approximate percentiles of numeric columns.

Exact percentiles are interpolated linearly between order statistics at
position ``q * (n - 1)``, the rule the value segments and outlier limits use.

Spark's ``percentile`` aggregate merges every distinct value of a column into
one buffer in one task, which does not hold for a column with a value per
customer at scale. ``exact_quantiles`` instead finds each needed order
statistic by narrowing a value bracket: ``percentile_approx`` proposes a
bracket around the wanted rank, one counting pass checks it, and once a
bracket holds few enough distinct values its (value, count) pairs are brought
to the driver and the rank is read off. Each pass is an ordinary distributed
aggregation, and the driver never holds more than ``collect_limit`` pairs per
wanted rank, whatever the size of the table.

``group_quantiles`` finds those of any number of groups at once: it sorts the counted values
of all groups over the cluster and reads off each group's ranks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import nan_to_null
from patronage.functions.running import in_ranges, running_totals


# Half-width of the first bracket around a wanted probability, in units of
# the sketch's relative rank error (1 / accuracy).
SEED_WIDTH = 4.0


@dataclass
class _Target:
    column: int
    rank: int
    lo: float | None = None  # inclusive lower bound of the bracket, None = unbounded
    hi: float | None = None  # inclusive upper bound, None = unbounded
    below: int = 0  # values strictly below lo
    inside: int = 0  # values within [lo, hi]
    value: float | None = None
    widen: float = 3.0


def _in_bracket(v, t: _Target):
    cond = v.isNotNull()
    if t.lo is not None:
        cond = cond & (v >= F.lit(t.lo))
    if t.hi is not None:
        cond = cond & (v <= F.lit(t.hi))
    return cond


def _values_frame(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(
        [nan_to_null(F.col(c).cast("double")).alias(f"v{i}") for i, c in enumerate(columns)]
    )


def _resolve_by_collect(values: DataFrame, targets: list[_Target]) -> None:
    """Read the wanted ranks off the (value, count) pairs inside the brackets."""
    by_column: dict[int, list[_Target]] = {}
    for t in targets:
        by_column.setdefault(t.column, []).append(t)
    pieces = []
    for col_idx, ts in by_column.items():
        v = F.col(f"v{col_idx}")
        cond = None
        for t in ts:
            c = _in_bracket(v, t)
            cond = c if cond is None else (cond | c)
        pieces.append(
            values.where(cond).groupBy(v.alias("value")).count().withColumn("col", F.lit(col_idx))
        )
    union = pieces[0]
    for p in pieces[1:]:
        union = union.unionByName(p)
    pairs: dict[int, list[tuple[float, int]]] = {}
    for row in union.collect():
        pairs.setdefault(row["col"], []).append((row["value"], row["count"]))
    for col_idx, ts in by_column.items():
        ordered = sorted(pairs.get(col_idx, []))
        for t in ts:
            seen = t.below
            for value, count in ordered:
                if t.lo is not None and value < t.lo:
                    continue
                if t.hi is not None and value > t.hi:
                    break
                if seen + count > t.rank:
                    t.value = value
                    break
                seen += count
            if t.value is None:
                raise RuntimeError("percentile bracket lost its rank; input changed between passes")


def _count_brackets(values: DataFrame, targets: list[_Target]) -> None:
    aggs = []
    for i, t in enumerate(targets):
        v = F.col(f"v{t.column}")
        below = v < F.lit(t.lo) if t.lo is not None else F.lit(False)
        aggs.append(F.count_if(v.isNotNull() & below).alias(f"b{i}"))
        aggs.append(F.count_if(_in_bracket(v, t)).alias(f"n{i}"))
    row = values.agg(*aggs).first()
    for i, t in enumerate(targets):
        t.below, t.inside = row[f"b{i}"], row[f"n{i}"]


def _split_ties(values: DataFrame, targets: list[_Target]) -> None:
    """Resolve brackets that stopped shrinking because of many equal values.

    The values equal to either bound are counted; the rank either falls on one
    of them or the bracket becomes the open interval between the bounds.
    """
    aggs = []
    for i, t in enumerate(targets):
        v = F.col(f"v{t.column}")
        aggs.append(F.count_if(v == F.lit(t.lo)).alias(f"l{i}"))
        aggs.append(F.count_if(v == F.lit(t.hi)).alias(f"h{i}"))
    row = values.agg(*aggs).first()
    for i, t in enumerate(targets):
        eq_lo, eq_hi = row[f"l{i}"], row[f"h{i}"]
        if t.rank < t.below + eq_lo:
            t.value = t.lo
        elif t.rank >= t.below + t.inside - eq_hi:
            t.value = t.hi
        else:
            t.below += eq_lo
            t.inside -= eq_lo + eq_hi
            t.lo = math.nextafter(t.lo, math.inf)
            t.hi = math.nextafter(t.hi, -math.inf)


def _sketch_brackets(values: DataFrame, targets: list[_Target], accuracy: int) -> None:
    """Propose a narrower bracket around each wanted rank from sketches.

    Targets of one column that share a bracket share one sketch, so a pass
    builds one sketch per distinct bracket rather than one per wanted rank.
    """
    groups: dict[tuple, list[_Target]] = {}
    for t in targets:
        groups.setdefault((t.column, t.lo, t.hi), []).append(t)
    aggs, wanted = [], []
    for g, members in enumerate(groups.values()):
        first = members[0]
        probs = []
        for t in members:
            rel = (t.rank - t.below) / t.inside
            eps = t.widen / accuracy
            probs += [max(rel - eps, 0.0), min(rel + eps, 1.0)]
        v = F.col(f"v{first.column}")
        aggs.append(F.percentile_approx(F.when(_in_bracket(v, first), v), probs, accuracy).alias(f"p{g}"))
        wanted.append(members)
    row = values.agg(*aggs).first()
    for g, members in enumerate(wanted):
        edges = row[f"p{g}"]
        for j, t in enumerate(members):
            t.lo, t.hi = edges[2 * j], edges[2 * j + 1]


def _check_brackets(targets: list[_Target], old: list[tuple]) -> list[_Target]:
    """Keep the brackets that hold their rank; return those that stopped shrinking."""
    stalled = []
    for t, (lo, hi, below, inside) in zip(targets, old):
        if not (t.below <= t.rank < t.below + t.inside):
            # The sketch missed its error bound: go back and widen.
            t.lo, t.hi, t.below, t.inside = lo, hi, below, inside
            t.widen *= 4
        elif t.lo == t.hi:
            t.value = t.lo
        elif (t.lo, t.hi) == (lo, hi):
            stalled.append(t)
    return stalled


def _select_ranks(
    values: DataFrame, targets: list[_Target], accuracy: int, collect_limit: int
) -> None:
    pending = [t for t in targets if t.value is None]
    while pending:
        small = [t for t in pending if t.inside <= collect_limit]
        large = [t for t in pending if t.inside > collect_limit]
        if small:
            _resolve_by_collect(values, small)
        if not large:
            break
        old = [(t.lo, t.hi, t.below, t.inside) for t in large]
        _sketch_brackets(values, large, accuracy)
        _count_brackets(values, large)
        stalled = _check_brackets(large, old)
        if stalled:
            _split_ties(values, stalled)
        pending = [t for t in large if t.value is None]


def exact_quantiles(
    df: DataFrame,
    columns: Mapping[str, Sequence[float]],
    *,
    accuracy: int = 10000,
    collect_limit: int = 5_000,
) -> dict[str, list[float | None]]:
    """Exact linearly interpolated percentiles for several columns at once.

    ``columns`` maps a column name to the wanted probabilities in [0, 1]. Nulls
    and NaN are ignored; a column without values gives ``None`` for every
    probability. Returns plain Python floats.
    """
    names = list(columns)
    if not names:
        return {}
    values = _values_frame(df, names).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # One pass counts each column and sketches it around every wanted
        # probability; the sketch seeds the first bracket of each rank.
        first_aggs = []
        for i, name in enumerate(names):
            first_aggs.append(F.count(f"v{i}").alias(f"c{i}"))
            probs = []
            for p in columns[name]:
                probs += [max(p - SEED_WIDTH / accuracy, 0.0), min(p + SEED_WIDTH / accuracy, 1.0)]
            first_aggs.append(F.percentile_approx(f"v{i}", probs, accuracy).alias(f"s{i}"))
        first = values.agg(*first_aggs).first()
        targets: dict[tuple[int, int], _Target] = {}
        plan: dict[str, list[tuple[int, int, float]]] = {}
        for i, name in enumerate(names):
            n = first[f"c{i}"]
            plan[name] = []
            if n == 0:
                continue
            seeds = first[f"s{i}"]
            for j, p in enumerate(columns[name]):
                pos = p * (n - 1)
                lo = min(max(int(math.floor(pos)), 0), n - 1)
                hi = min(lo + 1, n - 1)
                frac = pos - lo
                plan[name].append((lo, hi, frac))
                for k in (lo, hi):
                    if (i, k) not in targets:
                        targets[(i, k)] = _Target(column=i, rank=k, lo=seeds[2 * j], hi=seeds[2 * j + 1])
        seeded = list(targets.values())
        if seeded:
            _count_brackets(values, seeded)
            for t in seeded:
                if t.lo == t.hi and t.below <= t.rank < t.below + t.inside:
                    t.value = t.lo
                elif not (t.below <= t.rank < t.below + t.inside):
                    # The seed missed its rank: start from the whole column.
                    t.lo = t.hi = None
                    t.below, t.inside = 0, first[f"c{t.column}"]
        _select_ranks(values, seeded, accuracy, collect_limit)
    finally:
        values.unpersist()
    result: dict[str, list[float | None]] = {}
    for i, name in enumerate(names):
        if not plan[name]:
            result[name] = [None] * len(columns[name])
            continue
        out = []
        for lo, hi, frac in plan[name]:
            a = targets[(i, lo)].value
            b = targets[(i, hi)].value
            out.append(a if frac <= 0 or a == b else a + (b - a) * frac)
        result[name] = out
    return result


def approx_quantiles(
    df: DataFrame, columns: Mapping[str, Sequence[float]], *, accuracy: int = 10000
) -> dict[str, list[float | None]]:
    """Percentiles from Spark's streaming sketch in a single pass.

    Each result is a value of the column whose rank is within ``n / accuracy``
    of the wanted rank; use it when exact edges are not required.
    """
    names = list(columns)
    row = _values_frame(df, names).agg(
        *[
            F.percentile_approx(f"v{i}", list(columns[n]), accuracy).alias(f"p{i}")
            for i, n in enumerate(names)
        ]
    ).first()
    out = {}
    for i, n in enumerate(names):
        vals = row[f"p{i}"]
        out[n] = list(vals) if vals is not None else [None] * len(columns[n])
    return out


def group_quantiles(df: DataFrame, group: str, column: str, probabilities: Sequence[float]) -> DataFrame:
    """``group`` and ``edges``, the exact percentiles of ``column`` within each group, interpolated linearly.

    Nulls and NaN are ignored, as are rows without a group; a group without values has no row. Equal values are
    counted before they are sorted, and a group's values may lie on many tasks, so neither a
    frequent value nor a large group is a limit.
    """
    value = nan_to_null(F.col(column).cast("double")).alias("value")
    counted = df.select(group, value).where(F.col(group).isNotNull() & F.col("value").isNotNull())
    ranges = in_ranges(counted.groupBy(group, "value").agg(F.count("*").alias("n")), group, "value")
    ranked = running_totals(ranges, group, ["value"], {"upto": F.col("n")})
    sizes = ranges.groupBy(group).agg(F.sum("n").alias("size"))
    found, edges = [], []
    for k, p in enumerate(probabilities):
        place = F.lit(float(p)) * (F.col("size") - 1)
        lower = F.floor(place)
        for name, rank in ((f"a{k}", lower), (f"b{k}", F.least(lower + 1, F.col("size") - 1))):
            found.append(F.max(F.when((rank < F.col("upto")) & (rank >= F.col("upto") - F.col("n")), F.col("value"))).alias(name))
        found.append(F.max(place - lower).alias(f"share{k}"))
        a, b, share = F.col(f"a{k}"), F.col(f"b{k}"), F.col(f"share{k}")
        edges.append(F.when((share <= 0) | (a == b), a).otherwise(a + (b - a) * share))
    return ranked.join(sizes, group).groupBy(group).agg(*found).select(group, F.array(*edges).alias("edges"))
