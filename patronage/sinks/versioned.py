"""A Parquet table updated by atomic versions, for upserts without a table format.

Each update writes its data to fresh files, then appends one small commit
record naming the version and the files that make up every table of that
version. Readers use the highest committed version, so a job stopped before
its commit leaves the table exactly as it was, and replaying a version that
is already committed does nothing. Old files are never rewritten or removed.
With Delta Lake or Iceberg available, ``MERGE INTO`` does the same job.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG_SCHEMA = "version long, tables string"


class VersionTaken(RuntimeError):
    """Another writer committed this version first; merge again on top of it."""


class VersionedTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> DataFrame:
        return self.spark.read.schema(_LOG_SCHEMA).json(f"{self.root}/log")

    def latest(self, before: int | None = None) -> tuple[int, dict[str, list[str]]] | None:
        """The newest committed version, optionally only among versions < ``before``."""
        try:
            log = self._log()
        except AnalysisException:  # nothing committed yet
            return None
        newest = log.where(F.lit(True) if before is None else F.col("version") < before).orderBy(F.desc("version")).first()
        return None if newest is None else (newest["version"], json.loads(newest["tables"]))

    def has_version(self, version: int) -> bool:
        try:
            return not self._log().where(F.col("version") == version).isEmpty()
        except AnalysisException:
            return False

    def new_path(self, name: str) -> str:
        return f"{self.root}/data/{name}/{uuid.uuid4().hex}"

    def write(self, name: str, df: DataFrame) -> str:
        path = self.new_path(name)
        df.write.parquet(path)
        return path

    def commit(self, version: int, tables: dict[str, list[str]]) -> None:
        """Make a version current, or raise ``VersionTaken`` if another writer was first.

        The record gets its final name by a rename that never replaces a file, so of
        two writers exactly one wins, and a stopped one leaves no half-written record.
        """
        context = self.spark.sparkContext
        hadoop = context._jvm.org.apache.hadoop.fs
        path = hadoop.Path(f"{self.root}/log/{version:012d}.json")
        draft = hadoop.Path(f"{self.root}/drafts/{uuid.uuid4().hex}")
        files = draft.getFileSystem(context._jsc.hadoopConfiguration())
        files.mkdirs(path.getParent())
        out = files.create(draft)
        out.write(bytearray(json.dumps({"version": version, "tables": json.dumps(tables)}).encode()))
        out.close()
        full = files.makeQualified(path)
        never_replace = context._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
        try:
            hadoop.FileContext.getFileContext(full.toUri(), context._jsc.hadoopConfiguration()).rename(
                files.makeQualified(draft), full, never_replace
            )
        except Py4JJavaError as error:
            if "FileAlreadyExists" in str(error.java_exception):
                raise VersionTaken(f"another writer committed version {version} of {self.root}") from None
            raise

    def read(self, paths: list[str], schema=None) -> DataFrame | None:
        if not paths:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)


class BucketedTable:
    """A versioned table split into hash buckets of its key.

    An upsert rewrites only the buckets its changed keys fall into, so the
    cost of a micro-batch grows with the batch, not with the whole table.
    The bucket count defaults to the session's shuffle partitions.
    The list of bucket folders of each version lives in the commit record.
    """

    def __init__(self, tables: VersionedTables, name: str, keys: list[str], schema: str, buckets: int | None = None):
        if buckets is None:
            buckets = int(tables.spark.conf.get("spark.sql.shuffle.partitions", "200"))
        self.tables, self.name, self.keys, self.schema, self.buckets = tables, name, keys, schema, buckets

    def bucket(self):
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets))

    @staticmethod
    def _bucket_of(path: str) -> int:
        return int(path.rstrip("/").rsplit("_bucket=", 1)[1])

    def read(self, paths: list[str], only: set[int] | None = None) -> DataFrame:
        chosen = [p for p in paths if only is None or self._bucket_of(p) in only]
        if not chosen:
            return self.tables.spark.createDataFrame([], self.schema)
        return self.tables.read(chosen, self.schema)

    def write_all(self, df: DataFrame) -> list[str]:
        return self._write(df, [])

    def upsert(self, paths: list[str], changes: DataFrame, merge) -> list[str]:
        """New bucket paths after ``merge(old_rows_of_touched_buckets, changes)``."""
        tagged = changes.withColumn("_bucket", self.bucket())
        touched = {r["_bucket"] for r in tagged.select("_bucket").distinct().collect()}
        if not touched:
            return paths
        old = self.read(paths, touched)
        merged = merge(old, tagged.drop("_bucket"))
        kept = [p for p in paths if self._bucket_of(p) not in touched]
        return self._write(merged, kept)

    def _write(self, df: DataFrame, kept: list[str]) -> list[str]:
        path = self.tables.new_path(self.name)
        df.withColumn("_bucket", self.bucket()).write.partitionBy("_bucket").parquet(path)
        written = self.tables.spark.read.parquet(path).select("_bucket").distinct().collect()
        return kept + [f"{path}/_bucket={r['_bucket']}" for r in written]
