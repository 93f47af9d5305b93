"""What a job's written tables leave on disk."""

import time

from patronage.plans.workspace import written


def test_written_tables_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffles = lambda: {f for f in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, kept = shuffles(), spark.conf.get(setting)
    table = written(spark.range(1000).repartition(4, "id"), "shuffled")
    until = time.time() + 20
    while shuffles() - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffles() - before
    assert table.count() == 1000 and spark.conf.get(setting) == kept
