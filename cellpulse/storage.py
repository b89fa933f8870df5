"""Where jobs write their tables and checkpoints.

Streaming checkpoints and written tables must live on storage every
executor and the driver share.  The folder is taken from the session's
``spark.checkpoint.dir`` setting.  Only a local-mode session (a laptop, a
test) may run without it; it then gets a private temporary folder.  Each run
gets a fresh sub-folder, so reruns never collide with earlier output.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_local_roots: dict[str, str] = {}


def storage_root(spark: SparkSession) -> str:
    """The shared folder for this session's tables and checkpoints."""
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if root:
        return root
    try:
        master = spark.sparkContext.master
    except Exception:  # a remote session: no local fallback is possible
        master = ""
    if not master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder shared by the whole cluster; "
            "streaming checkpoints and written tables go there."
        )
    app = spark.sparkContext.applicationId
    if app not in _local_roots:
        _local_roots[app] = tempfile.mkdtemp(prefix="cellpulse-")
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(_local_roots[app] + "/rdd-checkpoints")
    return _local_roots[app]


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder for one run of job ``name``."""
    return f"{storage_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
