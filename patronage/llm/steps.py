"""Joins that broadcast only what is small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Entries up to which ``joined`` sends one side to every executor: rows of a few numbers or short keys.
BROADCAST_ENTRIES = 1_000_000


def joined(
    df: DataFrame, other: DataFrame, on: str | list[str] | Column, how: str = "inner", entries: Column | None = None
) -> DataFrame:
    """Join with a written table of short rows: broadcast if it is small, else left to the optimiser.

    ``other`` must be cheap to read, as what ``written`` returns is. Where its rows hold
    lists, ``entries`` gives the size of a row.
    """
    size = other.agg(F.coalesce(F.sum(F.lit(1) if entries is None else entries), F.lit(0))).first()[0]
    return df.join(F.broadcast(other) if size <= BROADCAST_ENTRIES else other, on, how)
