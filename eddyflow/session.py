"""Session settings and shared work folders.

Jobs that write intermediate or final files (stream sinks, checkpoints, table
versions) put them under the folder that the cluster names in
``spark.checkpoint.dir``.  That folder must be visible to every executor, so
the library never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Day boundaries, text renderings of instants and parsing of zone-less
    timestamps are all defined in UTC; everything else is left as the caller
    configured it (adaptive execution and skew-join splitting are on by
    default in Spark 4).
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach (for example an HDFS or object-store path)"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder path under the shared root for one run of one job."""
    return f"{shared_root(spark)}/eddyflow/{label}-{uuid.uuid4().hex[:12]}"
