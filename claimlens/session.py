"""Where jobs keep their durable intermediate data.

Stage tables, stream checkpoints and restart markers live under the folder
named by ``spark.checkpoint.dir``: on a cluster that is a shared file system
every executor can reach. A local session without the setting gets a fresh
folder of its own; a cluster session without it is an error, because a
machine-local folder would not survive the loss of that machine.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _conf_get(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key, None)
    except Exception:
        return None


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's durable intermediate data."""
    root = _conf_get(spark, "spark.checkpoint.dir")
    if not root:
        sc = spark.sparkContext
        existing = sc.getCheckpointDir()
        if existing:
            return existing.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder (HDFS, S3, ...) "
                "for claimlens jobs on a cluster"
            )
        root = tempfile.mkdtemp(prefix="claimlens-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


# Bytes of code above which the JVM interprets a function and never compiles it.
COMPILED_BYTES = "8000"


@contextmanager
def small_functions(spark: SparkSession) -> Iterator[None]:
    """Have wide projections run as many small functions instead of a large one, for the plans that start within.

    Spark puts all 43 columns of a claim into a single function, which is then
    interpreted for every row. A limit that the session has set itself is kept.
    """
    key = "spark.sql.codegen.hugeMethodLimit"
    given = spark.conf.get(key, None)
    if given is None:
        spark.conf.set(key, COMPILED_BYTES)
    try:
        yield
    finally:
        if given is None:
            spark.conf.unset(key)


# The most partitions that a stream's state is dealt over.
STATE_PARTITIONS = 128


@contextmanager
def bounded_state(spark: SparkSession) -> Iterator[None]:
    """Deal the state of streams that start within over at most STATE_PARTITIONS partitions.

    Every task of a stream with state reports on all of its partitions, so what
    a micro-batch sends to the driver grows with the square of their number.
    """
    key = "spark.sql.shuffle.partitions"
    given = spark.conf.get(key)
    spark.conf.set(key, min(int(given), STATE_PARTITIONS))
    try:
        yield
    finally:
        spark.conf.set(key, given)
