"""Session defaults and the shared folder that jobs write their tables into."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

#: Settings a job benefits from; applied by :func:`build_session` only.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "roadrisk", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the package defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and checkpoints.

    It is ``spark.checkpoint.dir`` when the cluster names one. Otherwise the
    warehouse folder, which is where the cluster keeps managed tables, gets a
    ``roadrisk`` sub-folder that then also serves as the checkpoint folder.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if not conf.get("spark.master", "local").startswith("local") and warehouse.startswith(("/", "file:")):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    root = f"{warehouse}/roadrisk"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    return root


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared root for one run of job ``name``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/runs/{name}/{stamp}-{uuid.uuid4().hex[:8]}"
