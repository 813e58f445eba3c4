"""Session helpers: building a session, and the shared folders a job writes to.

Jobs never pick a machine-local temporary folder. Lineage is cut by writing
a Parquet table into the folder the cluster names in
``spark.checkpoint.dir``; output tables go under ``spark.presswork.output.dir``,
falling back to Spark's own warehouse folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_CONF = "spark.presswork.output.dir"


def build_session(master: str = "local[*]", app_name: str = "presswork", **conf: str) -> SparkSession:
    """A session with the settings the engine relies on.

    ANSI mode stays on; AQE re-plans joins at run time, splits skewed
    partitions and coalesces small ones to its advisory size rather than to
    the number of cores; the UI is off because nothing reads it. Arrow
    batches into the Python steps hold at most 1,000 rows (and Spark's byte
    limit per batch), because each row is a whole HTML page.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Root folder for tables that jobs write (rejects, quarantine, stores)."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/presswork"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting one under the output root only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or (output_root(spark) + "/_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and return a DataFrame over it.

    Used where a plan would otherwise grow with each round of an iterative
    algorithm, or where a result is read by several later steps. The plan
    runs once (an RDD checkpoint runs it twice unless it is cached first);
    the table is compressed, column-pruned on read and carries size
    statistics for the planner, and, being in the shared checkpoint folder,
    it survives the loss of an executor.
    """
    spark = df.sparkSession
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def cut_lineage_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """``cut_lineage`` that also returns the number of rows written.

    The count is observed while the table is written (Spark's
    ``Observation``), so it costs no second pass over the data.
    """
    spark = df.sparkSession
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder), int(seen.get["rows"])


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the output root for one run of a job."""
    return f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def ensure_python_path(spark: SparkSession) -> None:
    """Let Python workers import this package when it is run from a source checkout.

    Installed packages (or ``--py-files``) need nothing; otherwise the folder
    holding the package is added to the workers' ``PYTHONPATH``.
    """
    sc = spark.sparkContext
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    current = sc.environment.get("PYTHONPATH", "")
    if root not in current.split(os.pathsep):
        sc.environment["PYTHONPATH"] = os.pathsep.join(p for p in [root, current] if p)
