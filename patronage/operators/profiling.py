"""Profiling reports: table shape, missing values, numeric summaries, column info.

Each report is one aggregation over the table, reshaped into rows with
``inline`` so the result stays a distributed DataFrame.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.functions.columns import is_missing, nan_to_null
from patronage.functions.quantiles import approx_quantiles, exact_quantiles


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and top-level column count of each named table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"),
            F.col("rows").cast("bigint"),
            F.lit(len(df.columns)).cast("int").alias("columns"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing values (null, or NaN in float columns) per table and column."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(*[F.count_if(is_missing(df, c)).alias(f"n{i}") for i, c in enumerate(df.columns)])
        entries = [
            F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("nulls"))
            for i, c in enumerate(df.columns)
        ]
        parts.append(
            counts.select(F.inline(F.array(*entries))).select(
                F.lit(name).alias("table_name"), "column_name", "nulls"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def describe_numeric(df: DataFrame, columns: list[str], *, approximate: bool = False) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each column.

    Quartiles are exact (linear interpolation) unless ``approximate`` is set,
    in which case they come from one sketch pass with rank error under 1%.
    """
    values = df.select([nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])
    aggs = []
    for i, c in enumerate(columns):
        aggs += [
            F.count(c).alias(f"count{i}"),
            F.avg(c).alias(f"mean{i}"),
            F.stddev_samp(c).alias(f"std{i}"),
            F.min(c).alias(f"min{i}"),
            F.max(c).alias(f"max{i}"),
        ]
    stats = values.agg(*aggs)
    probs = {c: [0.25, 0.5, 0.75] for c in columns}
    if approximate:
        quart = approx_quantiles(values, probs, accuracy=10000)
    else:
        quart = exact_quantiles(values, probs)
    entries = []
    for i, c in enumerate(columns):
        q = quart[c]
        entries.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"count{i}").cast("bigint").alias("count"),
                F.col(f"mean{i}").cast("double").alias("mean"),
                F.col(f"std{i}").cast("double").alias("std"),
                F.col(f"min{i}").cast("double").alias("min"),
                F.lit(q[0]).cast("double").alias("p25"),
                F.lit(q[1]).cast("double").alias("p50"),
                F.lit(q[2]).cast("double").alias("p75"),
                F.col(f"max{i}").cast("double").alias("max"),
            )
        )
    return stats.select(F.inline(F.array(*entries)))


def column_info(df: DataFrame) -> DataFrame:
    """Position, name, Spark type name and non-missing count of each column."""
    counts = df.agg(*[F.count_if(~is_missing(df, c)).alias(f"n{i}") for i, c in enumerate(df.columns)])
    entries = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString().lower()).alias("data_type"),
            F.col(f"n{i}").cast("bigint").alias("non_null"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return counts.select(F.inline(F.array(*entries)))


def preview(df: DataFrame, n: int = 5, order: list[str] | None = None) -> DataFrame:
    """First ``n`` rows in a fixed order (all columns ascending, nulls first).

    ``orderBy`` followed by ``limit`` plans as a top-k per partition and one
    small merge, never a full sort.
    """
    order = order or df.columns
    top = df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)
    return with_rank(top, [F.col(c).asc_nulls_first() for c in order], "position")


def with_rank(top: DataFrame, ordering, name: str = "rank") -> DataFrame:
    """Number the rows of an already limited top-k result 1..k.

    The window has no partition key, which is safe only because ``top`` holds
    at most k rows.
    """
    from pyspark.sql import Window

    w = Window.orderBy(*ordering)
    return top.select(F.row_number().over(w).cast("int").alias(name), *top.columns)


def top_k(df: DataFrame, by: str, key: str, k: int) -> DataFrame:
    """The k rows with the highest ``by`` (nulls last), ties by ``key`` ascending."""
    ordering = [F.col(by).desc_nulls_last(), F.col(key).asc_nulls_last()]
    return with_rank(df.orderBy(*ordering).limit(k), ordering)
