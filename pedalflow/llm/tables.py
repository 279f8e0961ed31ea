"""Tables shared by the corpus operators: inputs, and intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pedalflow.session import checkpoint_dir, new_output


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries made and run inside leave no shuffle files: Spark removes them when the query ends.

    Otherwise they stay until the JVM happens to collect the query's objects, and steps that follow each other add up on disk.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a fresh Parquet table in the shared checkpoint folder and return a DataFrame reading it.

    Later steps read the table instead of computing ``df`` again, also after an executor is lost.
    """
    spark = df.sparkSession
    path = new_output(spark, name, root=checkpoint_dir(spark))
    with brief_shuffles(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
