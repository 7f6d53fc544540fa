"""Spark session defaults and the shared work folder.

Jobs that write tables (cleaned layers, marts, reports, stream sinks) keep
them under the folder the cluster names in ``spark.checkpoint.dir``, which
every executor can reach. The folder is read from the session; code that
builds its own session (tests, the command line) may set it when unset.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Session settings the jobs are tuned for: adaptive execution re-plans
#: joins and partition counts at run time, splits skewed join partitions,
#: and ANSI mode makes casts strict.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "chanlens",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the defaults above."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not work_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    return spark


def work_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none and ``required`` is true, a sub-folder of
    the session's table warehouse (``spark.sql.warehouse.dir``, the place
    the cluster keeps managed tables) is used and recorded as the session's
    checkpoint folder, so later jobs and ``checkpoint()`` agree on it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
        if root:
            # SparkContext appends a per-application sub-folder.
            root = os.path.dirname(root.rstrip("/"))
    if not root and required:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/chanlens-work"
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    return root or None


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the work root for one run of a job."""
    return f"{work_root(spark).rstrip('/')}/{job}/run-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the work root and read it back.

    What reads it twice computes it once, and a lost executor costs a re-read.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
