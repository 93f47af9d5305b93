"""Small column expressions shared by the jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def is_missing(df: DataFrame, name: str) -> Column:
    """True when the value is null, or NaN in a floating-point column."""
    col = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def nan_to_null(col: Column) -> Column:
    """Treat NaN as a missing value, as the cleaning rules do."""
    return F.when(~F.isnan(col), col)


def iso_date(col: Column) -> Column:
    """Parse text written exactly ``YYYY-MM-DD`` as a real calendar date.

    Anything else, such as ``2021-02-30``, ``30.11.2020`` or ``unknown``, gives
    null instead of failing the job.
    """
    return F.when(col.rlike(ISO_DATE_PATTERN), F.try_to_date(col, "yyyy-MM-dd"))


def is_whole(col: Column) -> Column:
    return col == F.floor(col)
