"""Session settings and shared-folder helpers.

Jobs never pick machine-local temporary folders: anything they persist
(published logs, quarantines, state tables, streaming checkpoints) goes under an
output root that the caller passes, or under the shared folder the cluster names
in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC session time (windows are epoch aligned and
#: dates are UTC dates), adaptive execution for runtime re-planning and skew
#: splitting, and Arrow for the few Pandas-backed operators.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "eventide", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Without the setting, a folder under the session's warehouse is used, which a
    cluster shares as well; it is remembered for the session.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
        spark.conf.set("spark.checkpoint.dir", configured)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def output_root(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A fresh folder for one run of ``job``.

    With ``root`` given the run writes there; otherwise it gets a unique folder
    under the shared checkpoint folder, so concurrent runs never collide.
    """
    if root:
        return root.rstrip("/")
    return f"{checkpoint_dir(spark)}/eventide/{job}/{uuid.uuid4().hex}"
