"""A Spark session configured for the retail models, and its shared folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings the models rely on: ANSI casts fail on bad text, adaptive
# execution re-plans joins from runtime sizes and splits skewed partitions,
# and dates are read in UTC.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    app_name: str = "tillroll", master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` and ``conf`` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a new folder is
    created and set, so that checkpoints and tables have a home. On a cluster
    the setting must name storage every executor can reach.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="tillroll-")
    spark.conf.set(CHECKPOINT_DIR_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def stored_once(df: DataFrame) -> DataFrame:
    """``df`` computed now and written to the shared folder, with its lineage cut.

    For an intermediate result that a plan reads more than once: every reader
    takes the written copy instead of recomputing it from the sources, and a
    lost executor costs no recomputation either.
    """
    spark = df.sparkSession
    folder = shared_dir(spark)
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{folder}/checkpoints")
    return df.checkpoint(eager=True)
