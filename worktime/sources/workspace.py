"""Where jobs keep intermediate and published output.

Everything a job writes goes under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), in a fresh sub-folder per run, so no job ever
touches a path it did not create.  A local session that sets no such folder uses
one beside its warehouse (``spark.sql.warehouse.dir``).  On a cluster that could be
the disk of one machine, so there the setting is required.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, also registered for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder name under the checkpoint root that no earlier run has used."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
