"""Where jobs keep their working folders.

Jobs that write zones take explicit paths. Helpers here derive fresh folders
from the shared directory the cluster names in ``spark.checkpoint.dir``; a
local session without that setting gets a temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _checkpoint_dir(spark: SparkSession) -> str | None:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) only have the setting.
        return None


def work_root(spark: SparkSession) -> str:
    """The shared working directory: ``spark.checkpoint.dir``.

    On a local master without the setting a temporary folder is created and
    registered as the checkpoint directory; on a cluster the setting is required.
    """
    configured = _checkpoint_dir(spark)
    if configured:
        return configured.rstrip("/")
    if spark.conf.get("spark.master", "").startswith("local"):
        folder = tempfile.mkdtemp(prefix="promolake-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, never reused."""
    return f"{work_root(spark)}/promolake/{label}/{uuid.uuid4().hex[:16]}"
