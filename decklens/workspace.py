"""Where jobs write their tables.

Jobs that must persist a result (quarantine tables, exported files, stream
checkpoints, archives) write under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only when a session has no such setting (a test or
a laptop) does this module create a private folder and register it; on a
cluster a missing setting is an error.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, registering one if unset."""
    sc = spark.sparkContext
    root = spark.conf.get(_CONF, None) or sc.getConf().get(_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="decklens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; never reused across runs."""
    return f"{shared_root(spark)}/decklens/{job}/{uuid.uuid4().hex}"
