"""Session helpers: a tuned local session and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on.  Times are epoch seconds handled with integer
# arithmetic, but the session zone is pinned to UTC so that any date rendering
# agrees with the stored day keys.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "spinlog") -> SparkSession:
    """A local session with the settings the jobs expect (tests, benchmarks)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in BASE_CONF.items():
        builder = builder.config(key, value)
    builder = (builder
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
               .config("spark.driver.memory", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs depend on for an existing session."""
    for key in ("spark.sql.session.timeZone", "spark.sql.sources.partitionOverwriteMode"):
        spark.conf.set(key, BASE_CONF[key])


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage.  A local-mode session
    without one gets a fresh scratch folder, since there the machine's disk is
    the only storage every task sees.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    folder = tempfile.mkdtemp(prefix="spinlog-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared working area for one job run."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/work/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a table in the shared folder and continue from that copy.

    Used where one intermediate result feeds several branches of a job: without
    it Spark would recompute the whole lineage for each branch.  The table lies
    under ``spark.checkpoint.dir``, so it survives the loss of an executor.
    """
    spark = df.sparkSession
    folder = work_folder(spark, "table")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
