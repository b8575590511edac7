"""Where jobs put what they write when the caller names no location.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir``, one fresh
sub-folder per run, so concurrent runs never collide and no executor-local disk is used.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, from the session's ``spark.checkpoint.dir`` setting.

    A local-mode session without the setting (a single machine, whose disk is the only one)
    gets a fresh temporary folder as its checkpoint folder for the rest of the session. On a
    cluster the setting is required: executors must all see the folder."""
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="martkit-")
        spark.sparkContext.setCheckpointDir(folder)
    if not folder:
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} is not set; name a shared folder for job output and checkpoints"
        )
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job_name: str) -> str:
    """A new, empty location for one run of a job under the shared folder."""
    return f"{shared_folder(spark)}/martkit-runs/{job_name}-{uuid.uuid4().hex[:12]}"
