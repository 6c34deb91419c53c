"""Spark session settings and the shared folder for written intermediate tables.

Every job in this package is a DataFrame plan, so the session settings that
matter are the ones that shape the physical plan: adaptive query execution
(coalescing small shuffle partitions, splitting skewed join partitions and
turning small joins into broadcasts at run time), a UTC session time zone so
that calendar dates never shift, and ANSI mode left on so that bad casts are
explicit ``try_*`` calls rather than silent nulls.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings applied to every session this package builds.  They are plan
# settings, not resource settings: memory and executor counts belong to the
# cluster's own configuration.
PLAN_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Tables up to this size are broadcast: the star's dimensions, but no fact table.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "tillroll") -> SparkSession:
    """A single-machine session for development, tests and timing runs.

    On a cluster, build the session with the cluster's own launcher (shipping
    this package with ``--py-files``) and call :func:`apply_plan_settings`
    instead.  Here the package folder is put on the Python path that the
    local Python workers inherit, so pandas-backed steps can import it.
    """
    package_root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
    if package_root not in paths:
        os.environ["PYTHONPATH"] = os.pathsep.join([package_root] + paths)
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.driver.host", "127.0.0.1")
        .config("spark.driver.bindAddress", "127.0.0.1")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    )
    for key, value in PLAN_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_plan_settings(spark: SparkSession) -> SparkSession:
    """Apply the runtime-settable plan settings to an existing session."""
    for key, value in PLAN_SETTINGS.items():
        if key == "spark.ui.enabled":
            continue
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables and streaming checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  Only a
    single-machine (``local``) session without that setting gets a fresh
    temporary folder of its own; a cluster session without it is an error,
    since a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="tillroll-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return os.path.join(root.rstrip("/"), f"{purpose}-{uuid.uuid4().hex[:12]}")
