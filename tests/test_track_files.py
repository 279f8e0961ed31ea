"""Ride CSV files: mixed separators, padded and mixed-case headers, synonyms and column orders are read by name;
files that cannot be read are listed instead of failing the load; files on disk read the same as their lines."""

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from pedalflow.sources.csv_files import read_track_files, track_file_rows
from tests.compare import assert_frames_match

# Made-up ride files.
FILES = {
    "bike=1/2024-05-01/ride_11.csv": "lat,lon,ele,timestamp\n47.0,11.0,600,2024-05-01T10:00:00Z\n"
                                     "47.0001,11.0,601,2024-05-01T10:00:02Z\n",
    "bike=1/2024-05-01/ride_12.csv": " LON ;Lat;Altitude;Time\n11.0;47.0;600;2024-05-01 10:00:00\n\n"
                                     "11.0002; 47.0001 ;;2024-05-01 12:00:03\n",
    "bike=2/2024-05-02/ride_13.csv": "Time,timestamp,lat,lon,extra\nnoon,2024-05-02T12:00:00.250+02:00,46.5,10.5,x\n"
                                     "later,,46.5001,10.5,y\n",
    "bike=2/2024-05-02/ride_14.csv": "lon,ele,timestamp\n11.0,600,2024-05-01T10:00:00Z\n",
    "bike=2/2024-05-02/ride_15.csv": "lat,lon,timestamp\n47.0,11.0,2024-05-01T10:00:00Z\n47.0,11.0, 01/05/2024 \n"
                                     "47.0,11.0,yesterday\n",
}


def write_files(root):
    for name, text in FILES.items():
        p = os.path.join(root, name)
        os.makedirs(os.path.dirname(p), exist_ok=True)
        with open(p, "w") as f:
            f.write(text)


def test_files_are_read_by_name(spark):
    root = tempfile.mkdtemp(prefix="pedalflow-files-")
    write_files(root)
    tracks, rejects = read_track_files(spark, root + "/*/*/*.csv")
    t = tracks.orderBy("ride_id", "seq").toPandas()
    assert sorted(set(t.ride_id)) == [11, 12, 13]
    r12 = t[t.ride_id == 12].reset_index(drop=True)
    assert list(r12.seq) == [0, 1]
    assert list(r12.lat) == [47.0, 47.0001] and list(r12.lon) == [11.0, 11.0002]
    assert r12.ele[0] == 600.0 and pd.isna(r12.ele[1])
    assert str(r12.timestamp[1]) == "2024-05-01 12:00:03"
    r13 = t[t.ride_id == 13].reset_index(drop=True)
    assert str(r13.timestamp[0]) == "2024-05-02 10:00:00.250000" and pd.isna(r13.timestamp[1])
    assert r13.ele.isna().all()
    rej = {r["file_path"].split("/")[-1]: r for r in rejects.collect()}
    assert set(rej) == {"ride_14.csv", "ride_15.csv"}
    assert (rej["ride_14.csv"]["reason"], rej["ride_14.csv"]["line_no"]) == ("missing_column", 1)
    assert (rej["ride_15.csv"]["reason"], rej["ride_15.csv"]["line_no"], rej["ride_15.csv"]["value"]) == \
        ("bad_timestamp", 3, "01/05/2024")


# The same made-up ride as plain text and as other programs save it.
SAME_RIDE = {
    21: "lat,lon,ele,timestamp,note\n47.0,11.0,600.5,2024-05-01T10:00:00Z,a\n47.1,11.1,,2024-05-01T10:00:02Z,b\n",
    22: "lat,lon,ele,timestamp,note\r\n47.0,11.0,600.5,2024-05-01T10:00:00Z,a\r\n47.1,11.1,,2024-05-01T10:00:02Z,b\r\n\r\n",
    23: "\ufeffLat;Lon;Ele;Timestamp;Note\r\n47.0;11.0;600.5;2024-05-01T10:00:00Z;a\r\n47.1;11.1;;2024-05-01T10:00:02Z;b",
    24: '"note, long","lat","lon" ,\t"ele","timestamp"\n"a, ""b"", c",47.0,"11.0","600.5","2024-05-01T10:00:00Z"\n'
        '"x,y",47.1,11.1,"",2024-05-01T10:00:02Z\n',
    25: "timestamp\t,\tlat,lon ,ele\n2024-05-01T10:00:00Z,47.0\t,11.0,600.5\n2024-05-01T10:00:02Z,47.1,11.1,\u00a0\n",
}


def test_windows_spreadsheet_and_quoted_files_read_like_plain_ones(spark):
    lines = [(f"ride_9/ride_{ride}.csv", number, line) for ride, text in SAME_RIDE.items()
             for number, line in enumerate(text.split("\n"), 1)]
    tracks, rejects = track_file_rows(spark.createDataFrame(lines, "file_path string, line_no long, line string"))
    assert rejects.collect() == []
    found = {}
    for row in tracks.orderBy("ride_id", "seq").collect():
        found.setdefault(row["ride_id"], []).append(tuple(row)[1:])
    assert set(found) == set(SAME_RIDE) and len(found[21]) == 2
    assert all(rows == found[21] for rows in found.values())


def test_files_on_disk_read_like_their_lines(spark, odd):
    lines = spark.read.parquet(os.path.join(odd, "track_csv_lines.parquet"))
    root = tempfile.mkdtemp(prefix="pedalflow-files-")
    pdf = lines.toPandas().sort_values(["file_path", "line_no"])
    for path, g in pdf.groupby("file_path"):
        p = os.path.join(root, path)
        os.makedirs(os.path.dirname(p), exist_ok=True)
        with open(p, "w") as f:
            f.write("\n".join(g.line.tolist()))
    from_files, _ = read_track_files(spark, root + "/uploads/*/*/*.csv")
    from_lines, _ = track_file_rows(lines)
    assert_frames_match(from_files.toPandas(), from_lines.toPandas(), ["ride_id", "seq"])
    assert from_files.filter(F.col("ride_id").isNull()).count() == 0


def test_uploaded_rides_are_analysed(spark, sf0001):
    from pedalflow import jobs

    summary = jobs.file_ride_analysis(spark, sf0001).toPandas().set_index("ride_id")
    tracks = jobs.track_file_ingest(spark, sf0001).toPandas()
    assert summary.point_count.to_dict() == tracks.groupby("ride_id").size().to_dict()
    lines = spark.read.parquet(f"{sf0001}/track_csv_lines.parquet").filter("line_no = 1").toPandas()
    for path, header in zip(lines.file_path, lines.line):
        ride = int(path.rsplit("ride_", 1)[1].split(".")[0])
        names = {n.strip().lower() for n in header.replace(";", ",").split(",")}
        if ride in summary.index and not names & {"ele", "altitude"}:
            assert summary.loc[ride, ["min_ele", "max_ele", "ascent", "descent"]].tolist() == [0, 0, 0, 0]
