"""Session settings the library is tuned for, and where it keeps derived data.

On a cluster the session comes from the platform; :func:`local_session` builds an
equivalent single-machine session for development and tests. Checkpoints and
published tables go to the locations the session names (``spark.checkpoint.dir``,
``spark.sql.warehouse.dir``), never to a machine-local folder chosen here.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "gavel",
                  extra: dict | None = None) -> SparkSession:
    """A ``local[cores]`` session with the recommended settings and the web UI off."""
    b = (SparkSession.builder.master(f"local[{cores}]").appName(app)
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
         .config("spark.driver.memory", "8g"))
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse location, without a trailing slash."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    If the session names none, a folder under the warehouse location is used and set,
    so checkpoints land on the same shared storage as the tables.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = (configured or f"{warehouse_dir(spark)}/_checkpoints").rstrip("/")
    spark.sparkContext.setCheckpointDir(target)
    return target
