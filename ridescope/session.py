"""Session settings and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock (extract times carry no zone),
# adaptive execution for skew and partition coalescing.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Constraint inference grows combinatorially on wide, deeply aliased
    # feature plans; it adds nothing these jobs need.
    "spark.sql.constraintPropagation.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ridescope", **conf: str) -> SparkSession:
    """Create or reuse a session with the package's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Extract times are zone-less wall clock; all arithmetic assumes UTC.
    Constraint inference is switched off (see ``DEFAULT_CONF``)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")


def shared_folder(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Staged tables, model folders and stream checkpoints live below it, so they
    survive the loss of any executor. The folder is read from the session and
    never invented here.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example with SparkContext.setCheckpointDir)"
        )
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, never-before-used folder below the shared folder."""
    return f"{shared_folder(spark)}/ridescope/{name}-{uuid.uuid4().hex[:12]}"
