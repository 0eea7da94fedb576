"""Streaming jobs over a landing area that fills in steps, with stops and restarts."""

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from montelake.plans.estimates import run_estimates
from montelake.sources.tables import Table

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 2, 10, 12, 0, tzinfo=UTC)

SCHEMA = pa.schema([
    ("trial_id", pa.int64()), ("run_id", pa.int64()), ("seq", pa.int64()), ("partition_id", pa.int32()),
    ("x", pa.float64()), ("y", pa.float64()), ("drawn_at", pa.timestamp("us", tz="UTC")),
    ("arrived_at", pa.timestamp("us", tz="UTC")), ("worker", pa.string()),
])


def _trial(i, run, x, y, late_minutes=0.0):
    drawn = T0 + dt.timedelta(seconds=i)
    arrived = drawn + dt.timedelta(seconds=1, minutes=late_minutes)
    return (i, run, i, i % 2, x, y, drawn, arrived, " Node-A/exec-1 " if i % 3 else "node-a/exec-1")


def _chunks():
    # made-up trials: valid and invalid points, one late arrival, and repeated deliveries
    a = [_trial(i, 1, 0.1 * (i % 10), 0.05 * (i % 20)) for i in range(0, 40)]
    b = [_trial(i, 2, 0.5, 0.5) for i in range(40, 60)] + [_trial(60, 2, None, 0.5), _trial(61, 2, float("nan"), 0.1)]
    c = [_trial(62, 1, 1.0, 0.2, late_minutes=30)] + a[:5] + [_trial(63, 99, 0.2, 0.2)]
    d = b[:3] + [_trial(64, 2, 0.9, 0.9)]
    return [a, b, c, d]


def _write(landing, k, rows):
    cols = list(zip(*rows))
    table = pa.table({f.name: pa.array(col, type=f.type) for f, col in zip(SCHEMA, cols)}, schema=SCHEMA)
    path = os.path.join(landing, f"chunk-{k:03d}.parquet")
    pq.write_table(table, path)
    # files are picked up in modification order: space them a second apart
    stamp = time.time() + k
    os.utime(path, (stamp, stamp))


@pytest.fixture()
def landing(tmp_path):
    path = tmp_path / "landing"
    path.mkdir()
    return str(path)


def _all_rows():
    return [r for chunk in _chunks() for r in chunk]


def test_bootstrap_interval_matches_resampling(spark):
    import numpy as np

    from montelake.plans.keyed import bootstrap_intervals

    est = spark.createDataFrame([(1, 400, 310, 4.0, 3.1), (2, 2000, 1570, 4.0, 3.14)],
                                "run_id long, n_trials long, n_hits long, scale double, pi_estimate double")
    got = {r.run_id: (r.ci_low, r.ci_high) for r in bootstrap_intervals(est, resamples=4000).collect()}
    rng = np.random.default_rng(5)
    for run_id, n, h in ((1, 400, 310), (2, 2000, 1570)):
        hits = np.array([1] * h + [0] * (n - h))
        reps = 4.0 * rng.choice(hits, size=(4000, n), replace=True).mean(axis=1)
        lo, hi = np.quantile(reps, [0.025, 0.975])
        se = 4.0 * np.sqrt((h / n) * (1 - h / n) / n)
        assert abs(got[run_id][0] - lo) < 0.25 * se and abs(got[run_id][1] - hi) < 0.25 * se
