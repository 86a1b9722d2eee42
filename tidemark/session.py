"""Session construction and scratch locations."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str | None = None, app: str = "tidemark",
                shuffle_partitions: int | None = None,
                extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs assume.

    On a cluster pass ``master=None`` and let spark-submit decide; size
    ``shuffle_partitions`` to the data (about 128 MB of shuffle per task).
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that must write intermediate tables or checkpoints put them here, so
    that a lost executor never loses them.  When the session names none, a
    local session gets a temporary folder and a cluster session a folder in
    the user's home on the default Hadoop file system.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        folder = sc.getConf().get("spark.checkpoint.dir")
        if not folder and sc.master.startswith("local[") or sc.master == "local":
            folder = tempfile.mkdtemp(prefix="tidemark-")
        elif not folder:
            fs = sc._jvm.org.apache.hadoop.fs.FileSystem.get(sc._jsc.hadoopConfiguration())
            folder = f"{fs.getHomeDirectory().toString()}/tidemark-checkpoints"
            log.warning("spark.checkpoint.dir is unset; using %s", folder)
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def local_path(path: str) -> str:
    """A ``file:`` URI as a plain path (for Python code writing files in tasks)."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        raise ValueError(f"{path} is not a mounted path; Python tasks cannot write to it")
    return path


def new_run_dir(spark: SparkSession, name: str, base: str | None = None) -> str:
    """The unique path of a folder for one run of job ``name``; its first writer creates it."""
    root = base or shared_dir(spark)
    return f"{root.rstrip('/')}/tidemark/{name}-{uuid.uuid4().hex[:12]}"
