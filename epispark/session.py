"""Session settings and the shared work location."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI semantics with try_* functions for bad
# input, adaptive execution for partition coalescing and skewed joins, and UTC
# so that TIMESTAMP_NTZ arithmetic never depends on the host's zone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


_made: set[str] = set()


def qualified(spark: SparkSession, path: str) -> str:
    """The full name of a path, as file listings give it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(folder).toString()


def remember_made(spark: SparkSession, path: str) -> None:
    """Note a folder that this process is about to make. Only such folders
    and those in them may be removed again, see ``remove_made``."""
    _made.add(qualified(spark, path))


def made_here(spark: SparkSession, path: str) -> bool:
    name = qualified(spark, path)
    return any(name == made or name.startswith(f"{made}/") for made in _made)


def remove_made(spark: SparkSession, path: str) -> None:
    """Remove a folder that this process made, on any file system that Spark
    writes to. Refuses every other path."""
    if not made_here(spark, path):
        raise PermissionError(f"{path} was not made by this process")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def build_session(master: str | None = None, app_name: str = "epispark", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Read from ``spark.checkpoint.dir`` (or a directory already set on the
    context). Only a local-mode session may fall back to a fresh temporary
    folder; on a cluster the setting is required, because a machine-local
    folder would vanish with the executor that wrote it.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        root = tempfile.mkdtemp(prefix="epispark-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_location(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A folder for a job's persistent state under the shared checkpoint root.

    ``fresh=True`` gives a new, unique folder for a one-off run.
    """
    base = f"{checkpoint_root(spark)}/epispark/{name}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base


def location_for(spark: SparkSession, job: str, source: str) -> str:
    """A stable state folder for ``job`` reading ``source``: rerunning the
    job on the same source resumes from the same state."""
    import hashlib

    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return work_location(spark, f"{job}/{digest}")
