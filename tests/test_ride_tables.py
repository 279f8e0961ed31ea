"""Results per ride survive a writer that dies."""

import os
import tempfile

import pytest

from pedalflow.streaming.results import RideResults


@pytest.fixture
def table(spark):
    root = tempfile.mkdtemp(prefix="pedalflow-table-")
    return RideResults(spark, os.path.join(root, "t"), "ride_id long, seq long, v double")


def rows(spark, *values):
    return spark.createDataFrame([*values], "ride_id long, seq long, v double")


def ids(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "ride_id long")


def content(table):
    return sorted(map(tuple, table.read().collect()))


def test_rows_count_only_once_all_are_written(spark, table, monkeypatch):
    table.replace(ids(spark, 1, 2), rows(spark, (1, 0, 1.0), (1, 70_000, 1.5), (2, 0, 2.0)))
    before = content(table)
    assert before == [(1, 0, 1.0), (1, 70_000, 1.5), (2, 0, 2.0)]
    append = table._append

    def dies(written, version, marker):
        if marker:
            raise OSError("the writer dies here")
        append(written, version, marker)

    with monkeypatch.context() as broken:
        broken.setattr(table, "_append", dies)
        with pytest.raises(OSError):
            table.replace(ids(spark, 1), rows(spark, (1, 0, 9.0)))
    assert content(table) == before
    table.replace(ids(spark, 1), rows(spark, (1, 0, 9.0)))  # and repeats its work
    assert content(table) == [(1, 0, 9.0), (2, 0, 2.0)]


def test_ride_replaced_by_no_rows_is_gone(spark, table):
    table.replace(ids(spark, 1, 2), rows(spark, (1, 0, 1.0), (1, 1, 1.0), (2, 0, 2.0)))
    table.replace(ids(spark, 1), rows(spark).limit(0))
    assert content(table) == [(2, 0, 2.0)]


def test_reopened_table_keeps_its_rows(spark, table):
    table.replace(ids(spark, 1), rows(spark, (1, 0, 1.0)))
    again = RideResults(spark, table.path, "ride_id long, seq long, v double")
    assert content(again) == [(1, 0, 1.0)]
