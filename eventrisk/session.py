"""Session settings and the shared work folder.

Jobs that store tables or cut lineage need a folder every executor can reach.
On a cluster that is the folder named by ``spark.checkpoint.dir``; the library
only reads it, and refuses to invent a machine-local one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings for sessions built by this library: adaptive execution re-plans
# joins and splits skewed partitions; Arrow speeds conversions. The jobs
# themselves do not depend on the session's time zone (timestamps are
# wall-clock values without zone), and they never change a caller's session.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "eventrisk",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for stored tables and checkpoints.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Raises when neither is set, rather than falling back to a local folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            value = None
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/eventrisk/{label}-{uuid.uuid4().hex[:12]}"
