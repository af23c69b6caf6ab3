"""Spark session settings and the shared folder that jobs write to."""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading
import uuid

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

# Settings every claimlens job relies on.  Adaptive execution re-plans joins and
# coalesces shuffle partitions at run time; UTC keeps day boundaries stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove reliable checkpoint files once nothing references them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "claimlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write result tables, stream checkpoints and lineage cuts below it.  It must be
    a folder every executor can reach (HDFS, object store, shared mount).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        # Local mode runs every task on this machine, so a private folder is shared by
        # all of them.  Set it once so later jobs of the session find the same folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="claimlens-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def output_root(spark: SparkSession, data_dir: str) -> str:
    """Folder for the tables a job derives from ``data_dir``.

    Distinct inputs get distinct folders, so results of two data sets never mix.
    """
    key = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.sha1(key.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/claimlens/{tag}"


_shipping = threading.Lock()            # jobs may start from several threads


def ship_package(spark: SparkSession) -> None:
    """Make the claimlens package importable in Python workers (as ``--py-files`` does).

    Only the few operators that run Python inside tasks need it.  The package is zipped
    once per application and handed to ``SparkContext.addPyFile``, which copies it to
    every executor.
    """
    with _shipping:
        if not getattr(spark.sparkContext, "_claimlens_shipped", False):
            _ship(spark.sparkContext)


def _ship(sc: SparkContext) -> None:
    import zipfile
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="claimlens-py-"), "claimlens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    sc._claimlens_shipped = True


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext's checkpoint folder at the shared root (once) and return it,
    so ``DataFrame.checkpoint()`` writes to storage every executor can read."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = shared_root(spark)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a side table and read it back, so that later steps do not work it out again.

    The files are compressed, unlike those of a checkpoint.  Spark then knows its size in bytes and broadcasts it only when it is below
    ``spark.sql.autoBroadcastJoinThreshold``; above that it plans a shuffled join.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/claimlens/side/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
