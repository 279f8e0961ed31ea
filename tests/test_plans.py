"""Plan shape: the default path runs no Python, every window is partitioned by ride, and the trajectory reads the
checkpointed clean tracks without shuffling point rows again."""

import re

from pedalflow.jobs import Tables
from pedalflow.operators.trajectory import trajectory
from pedalflow.plans.rides import standard_ledger


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def windows_without_ride_key(plan):
    bad = []
    for line in plan.splitlines():
        if "Window [" in line and "windowspecdefinition(" in line:
            for spec in re.findall(r"windowspecdefinition\(([^)]*)", line):
                if "ride_id" not in spec:
                    bad.append(line.strip()[:160])
    return bad


def test_no_python_and_ride_partitioned_windows(spark, odd):
    t = Tables(spark, odd)
    tracks = t.tracks()
    for df in [trajectory(tracks, materialise=False),
               standard_ledger(tracks, t.weather_hourly, t.packs, t.ocv_curves)]:
        plan = plan_text(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
        assert windows_without_ride_key(plan) == []


def test_trajectory_does_not_reshuffle_points(spark, odd):
    tracks = Tables(spark, odd).tracks()
    plan = plan_text(trajectory(tracks, materialise=False))
    # Only the small per-chunk summaries are exchanged; no exchange sits directly on the checkpointed point rows.
    lines = [ln.strip() for ln in plan.splitlines()]
    for i, ln in enumerate(lines[:-1]):
        if ln.lstrip("+-: ").startswith("Exchange"):
            assert "Scan ExistingRDD" not in lines[i + 1], lines[i:i + 2]
