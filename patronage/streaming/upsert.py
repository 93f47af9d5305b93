"""Streaming sources and the exactly-once upsert sink shared by the stream jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from patronage.sinks.versioned import BucketedTable, VersionedTables


def read_table_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_pattern: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``folder`` whose names match ``file_pattern``.

    ``folder`` may be a glob pattern, see ``table_pattern``.
    The schema is declared, never inferred; new matching files are picked up
    as they land, at most ``max_files_per_trigger`` per micro-batch.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_pattern(tables_dir: str, name: str) -> str:
    """A glob that matches a table whether it is one Parquet file or a folder of part files.

    A stream can't be given the path of a single file, but it takes a pattern that only that file matches.
    """
    return f"{tables_dir}/{name}.parque[t]"


class KeyedUpsertSink:
    """``foreachBatch`` sink replacing rows by key in a versioned table.

    Batch ``n`` becomes version ``n`` of the table, built from the newest
    version before it; a batch replayed after a restart finds its version
    committed and is skipped, so no row is lost or counted twice. The table
    is bucketed by key, and a batch rewrites only the buckets it touches. An
    optional ``publish`` step derives a second table from every new version.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: list[str],
        schema: str,
        publish: Callable[[DataFrame], DataFrame] | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.keys = keys
        self.schema = schema
        self.state = VersionedTables(spark, f"{root}/table")
        self.rows = BucketedTable(self.state, "rows", keys, schema, buckets)
        self.published = VersionedTables(spark, f"{root}/published")
        self.publish = publish

    def current(self) -> DataFrame:
        latest = self.state.latest()
        if latest is None:
            return self.spark.createDataFrame([], self.schema)
        return self.rows.read(latest[1]["rows"])

    def before(self, batch_id: int) -> DataFrame:
        """The table as it was before a batch."""
        version = self.state.latest(before=batch_id)
        return self.rows.read([] if version is None else version[1]["rows"])

    def published_table(self) -> DataFrame | None:
        latest = self.published.latest()
        return None if latest is None else self.state.read(latest[1]["rows"])

    def _replace(self, old: DataFrame, changes: DataFrame) -> DataFrame:
        return old.join(changes.select(*self.keys), self.keys, "left_anti").unionByName(changes)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if not self.state.has_version(batch_id):
            batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                before = self.state.latest(before=batch_id)
                paths = [] if before is None else before[1]["rows"]
                new_paths = self.rows.upsert(paths, batch, self._replace)
                self.state.commit(batch_id, {"rows": new_paths})
            finally:
                batch.unpersist()
        if self.publish is not None and not self.published.has_version(batch_id):
            version = self.state.latest()
            path = self.published.write("rows", self.publish(self.rows.read(version[1]["rows"])))
            self.published.commit(batch_id, {"rows": [path]})


def run_to_completion(updates: DataFrame, sink: KeyedUpsertSink, checkpoint: str) -> None:
    """Process everything available now, then stop; resumable from ``checkpoint``."""
    query = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
