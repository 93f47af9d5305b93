"""Add columns that NumPy or Python code computes from a text column, slice by slice."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from patronage.llm.text_arrays import SLICE_BYTES, text_slices


def with_computed_columns(
    df: DataFrame,
    column: str,
    added: str,
    compute: Callable[[pa.RecordBatch], list[pa.Array]],
    keep: list[str] | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """``df`` with the columns of the DDL string ``added``, which ``compute`` makes for each slice of rows.

    ``keep`` names the columns of ``df`` that stay (all by default); columns of
    ``df`` named like an added one (in any letter case) are replaced by it.
    The slices follow ``column``'s size in bytes.
    """
    new = StructType.fromDDL(added)
    taken = {name.lower() for name in new.names}
    kept = [f for f in df.schema.fields if f.name.lower() not in taken and (keep is None or f.name in keep)]
    names = [f.name for f in kept]
    schema = StructType(kept + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, column, slice_bytes):
                columns = [part.column(name) for name in names] + compute(part)
                yield pa.RecordBatch.from_arrays(columns, names=names + new.names)
        pa.default_memory_pool().release_unused()  # the worker lives on, and other stages need the memory

    needed = dict.fromkeys([*names, column])
    return df.select(*(f"`{name}`" for name in needed)).mapInArrow(run, schema)
