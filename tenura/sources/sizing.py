"""Partition sizing that keeps tasks within memory regardless of input size."""

import math

from pyspark.sql import SparkSession

# Export records take about 10x more space in a hash table or sort buffer than in Parquet.
TASK_BYTES = 16 << 20
SHUFFLE_TASKS = "spark.sql.shuffle.partitions"
READ_TASKS = "spark.sql.files.minPartitionNum"


def session_for_input_size(spark: SparkSession, input_bytes: int) -> SparkSession:
    """Return a session with at least one read and shuffle partition per `TASK_BYTES` of input on disk.

    Spark splits files by compressed size and uses a fixed shuffle partition count, so wide records
    would otherwise spill on both sides of every shuffle. The caller's session is not modified.
    """
    min_partitions = math.ceil(input_bytes / TASK_BYTES)
    current_counts = {
        SHUFFLE_TASKS: spark.conf.get(SHUFFLE_TASKS),
        READ_TASKS: spark.conf.get(READ_TASKS, None)
        or spark.sparkContext.defaultParallelism,
    }
    overrides = {
        key: min_partitions
        for key, count in current_counts.items()
        if int(count) < min_partitions
    }
    if not overrides:
        return spark
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in (spark.conf.getAll | overrides).items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session
