"""Where jobs write their tables.

Jobs that persist results (quarantine tables, model parameters, upserted
summaries, streaming checkpoints) write under the shared folder the cluster
names in ``spark.checkpoint.dir``. Every run takes a fresh sub-folder, so a
job never overwrites or deletes anything it did not create in the same run.
Only a local session without that setting gets a private temporary folder.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def work_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="patronage-")
        spark.sparkContext.setCheckpointDir(root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work root."""
    return f"{work_root(spark)}/patronage/{job}/{uuid.uuid4().hex}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a table in the shared folder: computed once, and safe when executors are lost.

    Shuffle files of the write go as soon as it is done, so those of a job's steps don't pile up on disk.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    before = spark.conf.get(_DROP_SHUFFLES, "false")
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
