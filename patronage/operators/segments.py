"""Quartile value segments D < C < B < A.

Edges are the 0, 25, 50, 75 and 100th percentiles of the non-null values,
interpolated linearly between order statistics. A value at or below the 25th
percentile is D, at or below the median C, at or below the 75th B, else A.
Equal values therefore share a label, a segment may be empty, a null value
gets a null label, and two equal edges are an error, as in the method's
definition of quantile bins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.quantiles import approx_quantiles, exact_quantiles, group_quantiles
from patronage.plans.workspace import written

QUARTILE_PROBS = [0.0, 0.25, 0.5, 0.75, 1.0]
LABELS = ["D", "C", "B", "A"]


class DuplicateEdgesError(ValueError):
    """Raised when two quartile edges are equal, so a segment cannot be cut."""


def quartile_edges(df: DataFrame, column: str, *, approximate: bool = False, accuracy=10000):
    fn = approx_quantiles if approximate else exact_quantiles
    return fn(df, {column: QUARTILE_PROBS}, accuracy=accuracy)[column]


def check_edges(edges) -> None:
    if any(e is None for e in edges):
        return
    if len(set(edges)) < len(edges):
        raise DuplicateEdgesError(f"quartile edges are not distinct: {edges}")


def label_by_edges(value: Column, edges) -> Column:
    """Segment label of a value given edges e0..e4 (only e1..e3 cut)."""
    if edges is None or any(e is None for e in edges):
        return F.lit(None).cast("string")
    e1, e2, e3 = (F.lit(float(e)) for e in edges[1:4])
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(value <= e1, "D")
        .when(value <= e2, "C")
        .when(value <= e3, "B")
        .otherwise("A")
    )


def quartile_segments(
    df: DataFrame,
    value_col: str,
    out_col: str = "segment",
    *,
    approximate: bool = False,
    accuracy: int = 10000,
    check: bool = True,
) -> DataFrame:
    """Add ``out_col`` with the quartile label of ``value_col``.

    With ``approximate=True`` the edges come from a single sketch pass
    (rank error ``n / accuracy``) and duplicate edges are tolerated.
    """
    edges = quartile_edges(df, value_col, approximate=approximate, accuracy=accuracy)
    if check and not approximate:
        check_edges(edges)
    return df.withColumn(out_col, label_by_edges(F.col(value_col), edges))


def group_quartile_segments(df: DataFrame, value_col: str, group: str, out_col: str = "segment", *, check: bool = False) -> DataFrame:
    """Add ``out_col`` with the quartile label of ``value_col`` among the rows of the same ``group``.

    All groups are cut in one search. With ``check``, two equal edges in any group are an error; else
    some labels don't occur there. ``df`` is read twice, so it should be a written table.
    """
    edges = group_quantiles(df, group, value_col, QUARTILE_PROBS)
    if check:
        edges = written(edges, "segment-edges")
        equal = edges.where(F.size(F.array_distinct("edges")) < len(QUARTILE_PROBS)).first()
        if equal is not None:
            raise DuplicateEdgesError(f"quartile edges of {group} {equal[0]} are not distinct: {equal[1]}")
    value, cut = F.col(value_col), [F.col("edges")[k] for k in (1, 2, 3)]
    label = F.when(value.isNotNull(), F.when(value <= cut[0], "D").when(value <= cut[1], "C").when(value <= cut[2], "B").otherwise("A"))
    return df.join(edges, group, "left").select(*df.columns, label.alias(out_col))
