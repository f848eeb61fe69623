"""Spark session helpers and the shared work folder.

Jobs that persist intermediate tables (quarantines, canonical tables, saved
models, stream progress) write them below the folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that folder must be shared storage
(HDFS, S3, ...).  Only a local session without that setting gets a fresh
folder of its own under the system temporary directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Coalesce small shuffles by size rather than keeping default parallelism:
    # iterative fits over a small materialized table then run few tasks.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "tessera",
                shuffle_partitions: int | None = None,
                extra_conf: dict | None = None) -> SparkSession:
    """Return a session configured for the library's jobs.

    ``master`` is only needed outside ``spark-submit`` (e.g. ``local[8]``).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session is local, a fresh local folder is created and registered; on a
    cluster an unset value is an error, since a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="tessera-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_path(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A path below the shared folder; unique per call unless ``unique`` is False."""
    root = checkpoint_root(spark).rstrip("/")
    pieces = ["tessera", *parts]
    if unique:
        pieces.append(uuid.uuid4().hex[:12])
    return root + "/" + "/".join(pieces)


def table_path(base_dir: str, name: str) -> str:
    """Path of one Parquet table inside a folder of tables."""
    return os.path.join(base_dir, f"{name}.parquet")
