"""Where jobs keep lineage cuts and intermediate tables.

Iterative and multi-pass jobs cut their lineage with ``DataFrame.checkpoint``
or by writing a table under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``). On a cluster that folder must be set by whoever
runs the session; only a local session (tests, a laptop) gets a scratch
folder made here.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, making one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lectern-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def fresh_work_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the checkpoint folder for an intermediate table."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/lectern-{label}-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size explicit repartitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
