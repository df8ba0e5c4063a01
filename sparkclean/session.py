"""Session helpers: where jobs write their outputs.

Jobs that write tables put them under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a cluster). When the setting
is missing in a local session, one is derived from the warehouse folder and
recorded in the session so later jobs agree on it; on a cluster that is an error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables."""
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_sparkclean"
        spark.conf.set(_CHECKPOINT_KEY, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing is ever written there twice."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
