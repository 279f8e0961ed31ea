"""Uploaded ride files, stored as one row per text line (file_path, line_no, line), parsed into track rows.

Every file has its own header: ',' separates fields unless the header splits into at most one field on ',', then
';' does. Fields may be quoted, as spreadsheets write them: separators inside quotes belong to the field, and doubled
quotes stand for one. A byte-order mark, carriage returns and other white space around names and values are dropped.
Header names are lower-cased; ``time`` stands for ``timestamp`` and ``altitude`` for ``ele``
when those names are absent. Fields are matched by name, never by position, so files with different column orders
never swap latitude and longitude. The header of each file is reduced to one small row (separator and field
positions) and joined to the file's lines; the lines themselves are parsed in parallel with built-in functions.

Files that lack lat, lon or a time column, or hold a timestamp in none of the accepted forms, are rejected as a
whole and listed with the first offending line instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.operators.ordered import scan

# Accepted timestamp text: ISO 8601 with an optional fraction (cut to microseconds) and 'Z' or a +-hh:mm offset, or
# 'yyyy-MM-dd HH:mm:ss' meaning UTC.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"
PLAIN_UTC_TIMESTAMP = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

TRACK_FILE_COLUMNS = ["ride_id", "seq", "timestamp", "lat", "lon", "ele"]
REJECT_COLUMNS = ["file_path", "line_no", "value", "reason"]


def file_ride_id(path: Column) -> Column:
    """The ride that an uploaded file is named after; folders may be named alike."""
    return F.regexp_extract(path, r"ride_(\d+)[^/]*$", 1).cast("long")


def parse_timestamp(text: Column) -> Column:
    """Timestamp from trimmed text in one of the accepted forms; null for anything else."""
    iso = (F.when(text.rlike(PLAIN_UTC_TIMESTAMP), F.concat(F.regexp_replace(text, " ", "T"), F.lit("Z")))
           .when(text.rlike(ISO_TIMESTAMP), F.regexp_replace(text, r"(\.\d{6})\d+", "$1")))
    return F.try_to_timestamp(iso, F.lit(ISO_PATTERN))


def _bare(text: Column) -> Column:
    """Text without white space and byte-order marks around it."""
    return F.btrim(text, F.lit(" \t\r\n\x0b\x0c\u00a0\ufeff"))


def _split(line: Column, sep: Column) -> Column:
    """The fields of a line, bare and without their quotes."""
    def fields(mark: str) -> Column:
        outside_quotes = mark + r'(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'
        return F.when(F.contains(line, F.lit('"')), F.split(line, outside_quotes, -1)).otherwise(F.split(line, mark, -1))

    def unquoted(field: Column) -> Column:
        inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
        return F.when(field.rlike('(?s)^".*"$'), _bare(inner)).otherwise(field)

    return F.transform(F.when(sep == ",", fields(",")).otherwise(fields(";")), lambda f: unquoted(_bare(f)))


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: separator, positions (1-based, 0 if absent) of lat, lon, timestamp and ele, and the raw
    header line."""
    h = lines.filter(F.col("line_no") == 1).select("file_path", F.col("line").alias("header"))
    sep = F.when(F.size(_split(F.col("header"), F.lit(","))) <= 1, F.lit(";")).otherwise(F.lit(","))
    h = h.withColumn("sep", sep)
    h = h.withColumn("names", F.transform(_split(F.col("header"), F.col("sep")), F.lower))

    def pos(name: str) -> Column:
        return F.array_position(F.col("names"), name)

    return h.select(
        "file_path", "header", "sep",
        *[c.cast("int").alias(n) for n, c in [
            ("lat_i", pos("lat")), ("lon_i", pos("lon")),
            ("ts_i", F.when(pos("timestamp") > 0, pos("timestamp")).otherwise(pos("time"))),
            ("ele_i", F.when(pos("ele") > 0, pos("ele")).otherwise(pos("altitude")))]],
    )


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Data lines of every file with their fields picked by name and a 0-based ``seq`` over non-blank lines."""
    headers = file_headers(lines)
    data = lines.filter((F.col("line_no") > 1) & (_bare(F.col("line")) != ""))
    d = data.join(headers, "file_path")
    fields = _split(F.col("line"), F.col("sep"))

    def field(i: Column) -> Column:
        v = F.try_element_at(fields, F.when(i > 0, i))
        return F.when(v != "", v)

    d = d.select("file_path", "line_no", "header", "lat_i", "lon_i", "ts_i",
                 field(F.col("ts_i")).alias("ts_text"),
                 field(F.col("lat_i")).try_cast("double").alias("lat"),
                 field(F.col("lon_i")).try_cast("double").alias("lon"),
                 field(F.col("ele_i")).try_cast("double").alias("ele"))
    d = d.withColumn("timestamp", parse_timestamp(F.col("ts_text")))
    # Number the data lines of each file in line order; long files are numbered in parallel chunks.
    numbered = scan(d.withColumnRenamed("line_no", "seq"), ["file_path"], sums={"_n": F.lit(1.0)})
    return numbered.withColumnRenamed("seq", "line_no").withColumn("seq", (F.col("_n") - 1).cast("long"))


def rejected_files(lines: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Files that cannot be read: missing lat, lon or time column (line 1, the raw header), else the first line
    whose timestamp text fits no accepted form (that text, trimmed)."""
    headers = file_headers(lines)
    missing = headers.filter((F.col("lat_i") == 0) | (F.col("lon_i") == 0) | (F.col("ts_i") == 0)).select(
        "file_path", F.lit(1).cast("long").alias("line_no"), F.col("header").alias("value"),
        F.lit("missing_column").alias("reason"))
    p = parsed if parsed is not None else parsed_lines(lines)
    bad = (p.filter(F.col("ts_text").isNotNull() & F.col("timestamp").isNull())
           .join(missing.select("file_path"), "file_path", "left_anti")
           .groupBy("file_path").agg(F.min_by(F.struct("line_no", "ts_text"), F.col("line_no")).alias("_b"))
           .select("file_path", F.col("_b.line_no").cast("long").alias("line_no"), F.col("_b.ts_text").alias("value"),
                   F.lit("bad_timestamp").alias("reason")))
    return missing.unionByName(bad)


def track_file_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(tracks, rejects): normalised track rows of every readable file, and the rejected files."""
    parsed = parsed_lines(lines)
    rejects = rejected_files(lines, parsed)
    tracks = parsed.join(rejects.select("file_path"), "file_path", "left_anti").select(
        file_ride_id(F.col("file_path")).alias("ride_id"),
        "seq", "timestamp", "lat", "lon", "ele")
    return tracks, rejects


def file_lines(spark, path: str) -> DataFrame:
    """Every line of the text files under ``path`` as (file_path, line_no, line), line_no from 1.

    Each file is read whole by one task (a file holds one ride), so its lines keep their order without any global
    numbering; the files themselves are read in parallel."""
    files = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("file_path"), "value")
    return (files.select("file_path", F.posexplode(F.split("value", r"\r?\n")).alias("pos", "line"))
            .select("file_path", (F.col("pos") + 1).cast("long").alias("line_no"), "line"))


def read_track_files(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """(tracks, rejects) of the ride CSV files under ``path``, named ``ride_<ride_id>.csv``; as ``track_file_rows``."""
    return track_file_rows(file_lines(spark, path))
