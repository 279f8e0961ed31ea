"""A lasting per-ride summary table that later runs update in place.

Each run reduces its input points to clean tracks and takes a fingerprint of every ride: its current batch, its
number of clean points and the XOR of a hash of every clean row (rows are unique per ride and seq, so equal sets of
rows give equal fingerprints). Rides whose fingerprint is new or differs from the stored one are summarised again
and replace their row; all other rows stay as they are and no row is deleted. A repeated run on the same input finds
no changed ride and writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.functions.params import checked_broadcast
from pedalflow.plans.rides import ride_summaries
from pedalflow.plans.summaries import SUMMARY_COLUMNS
from pedalflow.session import cut_lineage
from pedalflow.sources.points import RIDE_LIST_LIMIT, clean_tracks, stored_tracks
from pedalflow.streaming.results import RideResults

FINGERPRINT = ["fp_batch", "fp_points", "fp_hash"]
SUMMARY_SCHEMA = ", ".join(
    ["ride_id long", "point_count long"]
    + [f"{c} double" for c in SUMMARY_COLUMNS if c not in ("ride_id", "point_count")]
    + ["fp_batch long", "fp_points long", "fp_hash long"])


def ride_fingerprints(clean: DataFrame) -> DataFrame:
    """One row per ride of clean tracks (with batch_id): current batch, points and the XOR of row hashes."""
    row_hash = F.xxhash64("seq", "bike_id", "batch_id", "timestamp", "lat", "lon", "ele")
    return clean.groupBy("ride_id").agg(
        F.max("batch_id").alias("fp_batch"), F.count(F.lit(1)).alias("fp_points"),
        F.bit_xor(row_hash).alias("fp_hash"))


class SummaryTarget:
    """The summary table at ``path``: ride_summary columns plus the fingerprint of the points each row describes."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = RideResults(spark, path, SUMMARY_SCHEMA)

    def merge(self, points: DataFrame, weather: DataFrame, packs: DataFrame, curves: DataFrame) -> int:
        """Merge the summaries of new or changed rides of ``points`` (track_points rows); returns how many rides
        were written."""
        incoming = ride_fingerprints(clean_tracks(points, keep_batch=True))
        stored = self.table.read().select("ride_id", *[F.col(c).alias(f"_old_{c}") for c in FINGERPRINT])
        same = F.lit(True)
        for c in FINGERPRINT:
            same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
        changed = (incoming.join(stored, "ride_id", "left").filter(~same)
                   .select("ride_id", *FINGERPRINT))
        changed = cut_lineage(changed)
        count = changed.count()
        if count:
            # Only the points of these rides are stored; those of all others are dropped as they are read.
            listed = checked_broadcast(changed.select("ride_id"), RIDE_LIST_LIMIT)
            tracks = stored_tracks(points.join(listed, "ride_id", "left_semi"))
            rows = ride_summaries(tracks, weather, packs, curves).join(changed, "ride_id")
            self.table.replace(changed, rows)
        return count

    def read(self) -> DataFrame:
        """The summary rows, without fingerprints."""
        return self.table.read().select(*SUMMARY_COLUMNS)
