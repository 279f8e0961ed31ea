"""Uploaded ride files that arrive line by line, against reading them at once."""

from collections import Counter

from pedalflow.session import new_output
from pedalflow.sources.csv_files import track_file_rows
from pedalflow.streaming.files import LINE_SCHEMA, FileTables, line_feed

# Made-up uploads: two good files, one that turns bad in its last line, and one without a longitude column.
FILES = {
    "up/ride_1.csv": ["time,lat,lon,ele", *(f"2024-05-01T10:00:0{i}Z,50.{i},8.{i},10{i}" for i in range(6))],
    "up/ride_2.csv": ["lon;lat;timestamp", "8.1;50.1;2024-05-01 10:00:00", "", "8.2;50.2;2024-05-01 10:00:05"],
    "up/ride_3.csv": ["timestamp,lat,lon", "2024-05-01T10:00:00Z,50,8", "2024-05-01T10:00:01Z,50,8", "noon,50,8"],
    "up/ride_4.csv": ["timestamp,lat", "2024-05-01T10:00:00Z,50"],
}


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_lines_in_any_order_end_equal_to_one_read(spark):
    lines = [(path, i + 1, line) for path, own in FILES.items() for i, line in enumerate(own)]
    late = [x for x in lines if x[1] == 1 and "ride_1" in x[0] or x[2].startswith("noon")]
    first = [x for x in lines[::-1] if x not in late and x[1] % 3]
    rest = [x for x in lines if x not in late and x not in first]
    root = new_output(spark, "file_stream_test")
    tables = FileTables(spark, root, buckets=2)

    def arrive(part):
        spark.createDataFrame(part, LINE_SCHEMA).write.mode("append").parquet(f"{root}/landing")
        tables.run_available(line_feed(spark, f"{root}/landing"))

    arrive(first)
    assert {r.ride_id for r in tables.read_tracks().collect()} == {2, 3}  # the header of ride 1 is still to come
    arrive(rest + late)
    tables.merge(spark.createDataFrame(rest, LINE_SCHEMA))  # a repeated batch
    tracks, rejects = track_file_rows(spark.createDataFrame(lines, LINE_SCHEMA))
    assert rows(tables.read_tracks()) == rows(tracks)
    assert rows(tables.read_rejects()) == rows(rejects)
    assert {r.file_path for r in tables.read_rejects().collect()} == {"up/ride_3.csv", "up/ride_4.csv"}
    assert {r.ride_id for r in tables.read_tracks().collect()} == {1, 2}
