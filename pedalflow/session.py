"""Session helpers: table loading, the shared checkpoint folder and output locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that every job in this library relies on. Timestamps in the tables are UTC instants; all date and hour
# arithmetic below is done on epoch microseconds, so the session zone does not change results, but UTC keeps
# displayed values readable.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}

OUTPUT_DIR_KEY = "spark.pedalflow.output.dir"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint directory). Only a local-mode session without
    one gets a fresh temporary folder; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="pedalflow-ckpt-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")


def output_root(spark: SparkSession) -> str:
    """Root folder for tables the jobs write: ``spark.pedalflow.output.dir``, else a folder in the checkpoint dir."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/pedalflow-tables"


def new_output(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A fresh, never-used folder for one write of table ``name``.

    Writes never delete: each write goes to its own folder and readers take the folder they were handed.
    """
    base = (root or output_root(spark)).rstrip("/")
    return f"{base}/{name}/run-{uuid.uuid4().hex}"


def published(spark: SparkSession, name: str) -> str:
    """The folder of the published table ``name``: one per table and Spark application, below the output root."""
    return f"{output_root(spark)}/{spark.sparkContext.applicationId}/{name}"


def publish(df: DataFrame, name: str, **csv_options: str) -> str:
    """Write ``df`` as table ``name`` and return its folder; what this application published there before is replaced.

    The table is Parquet, or CSV when ``csv_options`` are given. Folders are never shared between applications, so nothing
    but the application's own earlier output is ever removed. A DataFrame that still reads that output fails afterwards."""
    path = published(df.sparkSession, name)
    writer = df.write.mode("overwrite").options(**csv_options)
    writer.csv(path) if csv_options else writer.parquet(path)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a DataFrame reading it.

    The checkpoint job is planned without adaptive execution: an adaptively planned checkpoint forgets how its rows
    are partitioned, while a statically planned one keeps its hash partitioning, so later windows, aggregations and
    joins on the same keys (ride and chunk) read the checkpoint without another exchange. Skew is handled by the
    chunking of long rides, not by adaptive re-planning.

    Long expressions over many columns can make generated methods of more than 8,000 bytes, which HotSpot never compiles but
    interprets, several times slower. For this job Spark splits them instead. Both settings are restored afterwards.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.codegen.hugeMethodLimit": "8000"}
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return df.checkpoint(eager=True)
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
