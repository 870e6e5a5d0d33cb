"""Session settings the jobs rely on."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Report labels and calendar days are UTC; pin the session time zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Streaming state, stream outputs and lineage cuts live there so they
    survive the loss of any executor. On a cluster the setting is required.
    Only a ``local[...]`` session, where the machine's disk is the whole
    cluster's disk, falls back to a fresh temporary folder, which then is the
    session's checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for streaming state")
        root = tempfile.mkdtemp(prefix="delaywatch-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def cut_lineage(df):
    """Materialize a small intermediate table in the shared checkpoint folder.

    Later steps that use it several times read the written files instead of
    recomputing it from the source, and a lost executor does not send the
    job back to the scan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/delaywatch-runs/{job}-{uuid.uuid4().hex[:12]}"


def build_session(app_name: str = "delaywatch", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of a local session.

    Jobs that run pandas code on executors (grouped-map state functions)
    pickle references to this package. On a cluster it is installed on the
    executors or passed with ``--py-files``; in a ``local[...]`` session a
    zip of it is added once with ``addPyFile``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or not sc.master.startswith("local"):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="delaywatch-pyfiles-")
    archive = shutil.make_archive(os.path.join(staging, "delaywatch"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
