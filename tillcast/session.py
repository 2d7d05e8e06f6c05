"""Session construction and shared work folders.

Jobs that write intermediate tables, models or streaming checkpoints put them
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), so every
executor and a restarted driver can reach them. Only a session on a local master
(a laptop or a test) may go without that setting; it gets a fresh local folder.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "tillcast", **conf: str) -> SparkSession:
    """A session with adaptive execution on and the UI off, for command-line runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder.

    It is the session's ``spark.checkpoint.dir``, or a folder set earlier on the
    context. With neither, a local master gets a fresh local folder; a cluster
    raises, since executors there could not reach a folder of one machine.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not context.getCheckpointDir():
            context.setCheckpointDir(root)
        return root
    if not context.getCheckpointDir():
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tillcast-checkpoints-"))
    return context.getCheckpointDir()


def _join(root: str, *parts: str) -> str:
    root = root.rstrip("/")
    return "/".join([root, *parts])


def _local_path(path: str) -> str | None:
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" not in path:
        return path
    return None


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint root; created when it is local."""
    path = _join(checkpoint_root(spark), "tillcast", *parts)
    local = _local_path(path)
    if local is not None:
        os.makedirs(local, exist_ok=True)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job``; never reused, never deleted."""
    return work_dir(spark, "runs", job, uuid.uuid4().hex)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder and read back, for jobs that use it more than once."""
    path = run_dir(df.sparkSession, job) + "/rows"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def source_tag(path: str) -> str:
    """A short stable tag for an input folder, used to key artefacts built from it."""
    absolute = path if re.match(r"[A-Za-z][\w+.-]*:", path) else os.path.abspath(path)
    return hashlib.sha1(absolute.encode()).hexdigest()[:12]

