"""Running totals over the rows of a key, spread over many tasks even where one key has most rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.plans.workspace import written

PART = "_part"


def in_ranges(rows: DataFrame, key: str, *order: str) -> DataFrame:
    """A written table of ``rows`` in ranges of ``key`` and ``order``; column ``_part`` tells them apart.

    Rows that are equal in these columns share a range.
    """
    return written(rows.repartitionByRange(key, *order).withColumn(PART, F.spark_partition_id()), "ranges")


def running_totals(ranges: DataFrame, key: str, order: list[str], totals: dict[str, Column]) -> DataFrame:
    """What ``in_ranges`` returned, with the sum of each of ``totals`` over a row and those before it in its key.

    Each range is summed on its own. Where a key goes on in the next range, what its earlier
    ranges add up to is added; there are at most as many such keys as ranges, so they are broadcast.
    ``order`` starts with the columns that the ranges were made with. ``key`` has no nulls.
    """
    so_far = Window.partitionBy(PART, key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranges.withColumns({name: F.sum(value).over(so_far) for name, value in totals.items()})
    borders = ranges.groupBy(PART).agg(F.min(key).alias("a"), F.max(key).alias("b")).select(PART, F.explode(F.array_distinct(F.array("a", "b"))).alias(key))
    crossing = borders.groupBy(key).count().where("count > 1").select(key)
    parts = ranges.join(F.broadcast(crossing), key, "left_semi").groupBy(key, PART).agg(
        *[F.sum(value).alias(f"_{name}") for name, value in totals.items()]
    )
    earlier = Window.partitionBy(key).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select(key, PART, *[F.sum(f"_{name}").over(earlier).alias(f"_{name}") for name in totals])
    whole = summed.join(F.broadcast(before), [PART, key], "left")
    added = {name: F.col(name) + F.coalesce(f"_{name}", F.lit(0)) for name in totals}
    return whole.withColumns(added).select(*ranges.columns, *totals)
