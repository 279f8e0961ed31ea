"""Published tables and exports hold one result, however often they are written."""

from pyspark.sql import functions as F

from pedalflow import jobs
from pedalflow.session import publish, published
from tests.compare import assert_frames_match


def test_a_second_export_replaces_the_first(spark, sf0001):
    ledger = jobs.energy_ledger(spark, sf0001).toPandas()
    for _ in range(2):
        exported = jobs.ledger_export(spark, sf0001)
    assert spark.read.csv(published(spark, "energy_ledger_csv"), header=True).count() == len(ledger)
    assert_frames_match(exported.toPandas(), ledger, ["ride_id", "seq"])
    lines = spark.read.text(published(spark, "energy_ledger_csv")).withColumn("file", F.input_file_name())
    headers = lines.filter(F.col("value").startswith("ride_id,seq,")).groupBy("file").count().collect()
    assert headers and all(r["count"] == 1 for r in headers)


def test_a_published_table_is_the_latest_one(spark):
    publish(spark.range(3), "publish_test")
    second = publish(spark.range(5).withColumn("x", F.lit(1)), "publish_test")
    assert published(spark, "publish_test") == second
    assert spark.read.parquet(second).columns == ["id", "x"] and spark.read.parquet(second).count() == 5
