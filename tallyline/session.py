"""Session helpers: the shared working folder and a session for local runs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def working_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged intermediate tables.

    This is the cluster's ``spark.checkpoint.dir``.  Only when it is unset on
    a local-mode session (tests, a laptop) is a fresh temporary folder made
    and registered; on a cluster an unset folder is an error, since a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyline-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the working folder for one run's staged data."""
    return f"{working_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tallyline") -> SparkSession:
    """A local session configured as the jobs expect (tests, small runs)."""
    spark = (SparkSession.builder.master(f"local[{cores}]").appName(app)
             .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
             .config("spark.sql.adaptive.enabled", "true")
             .config("spark.sql.adaptive.skewJoin.enabled", "true")
             .config("spark.ui.enabled", "false")
             .config("spark.ui.showConsoleProgress", "false")
             .config("spark.sql.session.timeZone", "UTC")
             .config("spark.driver.memory", "8g")
             .getOrCreate())
    spark.sparkContext.setLogLevel("ERROR")
    return spark
