"""Spark session settings and the shared work folder.

Every job in the library is a plain DataFrame plan; the session only pins the
settings the plans rely on:

* ``spark.sql.session.timeZone = UTC`` so rendered timestamps read as UTC
  (the plans themselves derive calendar parts from epoch seconds and do not
  depend on the zone);
* adaptive query execution with partition coalescing and skew-join splitting,
  so hot keys (one exchange address, one heavy parent) are split at run time;
* a shared folder for checkpoints and intermediate tables, read from
  ``spark.checkpoint.dir``.  Jobs never fall back to a machine-local folder:
  if the setting is missing they raise, and callers (tests, local runs) set
  it explicitly.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(
    master: str | None = None,
    app_name: str = "utxolake",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``checkpoint_dir`` is only applied when the cluster does not already name
    one in ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled"):
        spark.conf.set(key, conf[key])
    if checkpoint_dir and not shared_dir(spark, required=False):
        spark.conf.set(CHECKPOINT_DIR_KEY, checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession, required: bool = True) -> str | None:
    """The cluster's shared folder for checkpoints and intermediate tables."""
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not value and required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: the jobs keep checkpoints and "
            "intermediate tables in that shared folder"
        )
    return value


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` writes into the shared folder."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job inside the shared folder."""
    base = shared_dir(spark)
    return os.path.join(base.rstrip("/"), "utxolake", f"{purpose}-{uuid.uuid4().hex}")
