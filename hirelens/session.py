"""Spark session settings used by the jobs and the command line."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

#: Settings every job relies on: zoneless timestamps read in UTC, adaptive
#: execution for runtime join and partition choices, and skew-join splitting
#: for the few very hot postings and accounts.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "hirelens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or return a session with the package's base settings.

    On a cluster, leave ``master`` as None so that the launcher decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in BASE_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


#: Session key remembering the local folder picked when no checkpoint folder is set.
LOCAL_CHECKPOINT_KEY = "hirelens.local.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``; that value always wins.
    Only when it is unset in a local-mode session (a local run or a test) does
    this pick a fresh local folder and record it in the session, so later
    calls agree. A cluster session without the setting is an error, because
    a machine-local folder would not survive the loss of that machine.
    """
    configured = (spark.conf.get("spark.checkpoint.dir", None)
                  or spark.sparkContext.getCheckpointDir()
                  or spark.conf.get(LOCAL_CHECKPOINT_KEY, None))
    if configured:
        return configured
    if not is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for checkpoints "
                           "and streaming state")
    local = tempfile.mkdtemp(prefix="hirelens-ckpt-")
    spark.conf.set(LOCAL_CHECKPOINT_KEY, local)
    return local


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
