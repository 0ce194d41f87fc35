"""Where jobs keep checkpoints, intermediate reports and output tables.

Nothing here is ever written over: each run writes into folders of its own
(named by :func:`run_id`), so no earlier output is removed.

Everything a job writes for itself goes under the session's checkpoint
folder (``spark.checkpoint.dir``), which on a cluster names a shared file
system every executor can reach. Only a local-mode session without that
setting gets a fresh folder of its own; a cluster session without it is
refused, because a machine-local folder would not survive a lost executor.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


# Version of the layout of state kept across sessions (stream checkpoints,
# the merged records table). A change of the stored state's shape takes a
# new version, so a new session never resumes from state it cannot read.
STATE_LAYOUT = "v1"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder for this library's checkpoints, tables and reports.

    That is ``spark.checkpoint.dir`` as configured for the session, so
    streaming checkpoints and tables keep their place across sessions. A
    local-mode session without the setting gets a fresh folder instead.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running log jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loglens-"))
    return sc.getCheckpointDir()


def state_path(spark: SparkSession, *parts: str) -> str:
    """A path for state that later sessions resume from, under the current layout version."""
    return work_path(spark, "state", STATE_LAYOUT, *parts)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the checkpoint folder, e.g. ``work_path(spark, "reports", "MR1")``."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return "/".join([root, *[p.strip("/") for p in parts]])


def run_id() -> str:
    """A new name that sorts by creation time, for folders and versions written once."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{stamp}{time.time_ns() % 1_000_000_000:09d}-{uuid.uuid4().hex[:8]}"


def input_key(*paths: str) -> str:
    """A short stable key for a set of input paths, to keep per-input state apart."""
    digest = hashlib.sha1("\n".join(paths).encode("utf-8")).hexdigest()
    return digest[:12]


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once into a parquet table under the checkpoint folder and read it back.

    Later steps read the written table instead of recomputing the plan,
    and a lost executor costs a re-read, not a rescan. Unlike an eager
    ``Dataset.checkpoint``, which evaluates the plan once to count it and
    again to save it, this runs the plan a single time.
    """
    spark = df.sparkSession
    path = work_path(spark, "materialized", f"{name}-{run_id()}")
    df.write.parquet(path)
    return spark.read.parquet(path)
