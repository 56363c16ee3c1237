"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this package relies on: adaptive execution re-plans
# joins and coalesces small shuffles, skew-join splitting handles the hot
# goods and members, and Arrow moves batches to pandas UDFs.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "minecart", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder iterative jobs checkpoint to, from ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there so that a lost executor does not
    force a recomputation from the first iteration.  On a cluster the setting
    must name storage every executor can reach, and an unset value is an
    error.  Only a ``local`` master, where driver and executors share one
    machine, gets a fresh temporary folder when the setting is unset.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        path = tempfile.mkdtemp(prefix="minecart-checkpoints-")
    sc.setCheckpointDir(path)
    return path


def settled(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and keep it in the checkpoint folder.

    A checkpoint alone runs its plan twice, first to count and then to write.
    """
    checkpoint_dir(df.sparkSession)
    kept = df.persist()
    saved = kept.checkpoint()
    kept.unpersist()
    return saved
