"""Queries without a single fixed answer, checked against brute force or their laws."""

import hashlib
import json
import math
import random

import duckdb
import pytest

from montelake.plans import keyed, refresh_jobs, secrets


def _keyed_hits(n: int) -> int:
    hits = 0
    for k in range(n):
        x = int(hashlib.md5(f"42:x:{k}".encode()).hexdigest()[:13], 16) / 2 ** 52
        y = int(hashlib.md5(f"42:y:{k}".encode()).hexdigest()[:13], 16) / 2 ** 52
        hits += x * x + y * y < 1
    return hits


def test_keyed_rule_known_hits(spark):
    trials = spark.range(0, 100_000).withColumnRenamed("id", "trial_id")
    rows = keyed.keyed_draw_partition_invariance(trials, (1, 7, 200)).collect()
    assert {(r.n_trials, r.n_hits) for r in rows} == {(100_000, 78_330)}
    assert _keyed_hits(2000) == keyed.keyed_draw_partition_invariance(
        spark.range(0, 2000).withColumnRenamed("id", "trial_id"), (3,)).first().n_hits


def test_iterative_precision_stops_at_the_target(spark):
    trials = spark.range(0, 250_000).withColumnRenamed("id", "trial_id")
    rows = keyed.iterative_precision_estimate(trials, batch=100_000, target=0.004).orderBy("iteration").collect()
    assert [r.iteration for r in rows] == [1, 2]
    assert rows[0].se > 0.004 >= rows[1].se and rows[0].n_hits == 78_330
    assert len(keyed.iterative_precision_estimate(trials, batch=100_000, target=1e-9).collect()) == 3


def test_bootstrap_interval_brackets_the_estimate(spark, sf001):
    rows = keyed.bootstrap_run_ci_query(spark, sf001).collect()
    assert len(rows) == 25
    for r in rows:
        assert r.ci_low <= r.pi_estimate <= r.ci_high
        se = 4 * math.sqrt((r.pi_estimate / 4) * (1 - r.pi_estimate / 4) / r.n_trials)
        assert (r.ci_high - r.ci_low) < 6 * se * 4


def test_pi_simulation_is_within_five_standard_errors(spark, tmp_path):
    reqs = spark.createDataFrame([(1, 100_000, None, None, None), (2, 0, None, None, None), (3, 50_000, 0.5, None, 7)],
                                 "run_id long, requested_trials long, radius double, scale double, seed long")
    from montelake.sources.tables import Table

    out = refresh_jobs.bronze_pi_simulation(spark, reqs, 1, Table(str(tmp_path / "b"))).collect()
    assert len(out) == 1 and abs(out[0].pi_estimate - math.pi) <= 0.026
    again = refresh_jobs.bronze_pi_simulation(spark, reqs, 1, Table(str(tmp_path / "b")))
    assert again.count() == 1
    with pytest.raises(ValueError):
        refresh_jobs.bronze_pi_simulation(spark, reqs, 2, Table(str(tmp_path / "zero")))
    assert not (tmp_path / "zero").exists()
    seeded = [refresh_jobs.simulate_pi(reqs, 3).first().pi_estimate for _ in range(2)]
    assert seeded[0] == seeded[1] and abs(seeded[0] - math.pi) <= refresh_jobs.pi_tolerance(50_000, 0.5)


def test_redaction_matches_brute_force(spark, sf001):
    conns = spark.read.parquet(f"{sf001}/conn_settings.parquet").collect()
    found = set()
    for c in conns:
        if c.password:
            found.add(c.password)
        if c.extra:
            key = json.loads(c.extra).get("s3a.secret.key")
            if key:
                found.add(key)
    ordered = sorted(found, key=lambda s: (-len(s), s))
    logs = spark.read.parquet(f"{sf001}/task_attempts.parquet").select("attempt_id", "log_excerpt").collect()
    got = {r.attempt_id: r.log_excerpt for r in secrets.redact_task_logs_query(spark, sf001).collect()}
    changed = 0
    for r in logs:
        want = r.log_excerpt
        if want is not None:
            for s in ordered:
                want = want.replace(s, "******")
        assert got[r.attempt_id] == want
        changed += want != r.log_excerpt
        assert want is None or not any(s in want for s in ordered)
    assert changed > 0


def test_redaction_prefers_the_longer_secret(spark):
    # made-up connection records and log text for the test
    conns = spark.createDataFrame(
        [("a", "abc", None), ("b", "abcdef", None), ("c", None, '{"s3a.secret.key": "xyz"}')],
        "conn_id string, password string, extra string")
    logs = spark.createDataFrame([(1, "k=abcdef; j=abc; xyzxyz"), (2, None), (3, "plain ünïcode \t text")],
                                 "attempt_id long, log_excerpt string")
    got = {r.attempt_id: r.log_excerpt for r in secrets.redact_task_logs(logs, conns).collect()}
    assert got == {1: "k=******; j=******; ************", 2: None, 3: "plain ünïcode \t text"}
    leaks = secrets.secret_leaks(logs, conns, "task_attempts", "attempt_id", "log_excerpt").collect()
    assert sorted((r.conn_id, r.n_occurrences) for r in leaks) == [("a", 2), ("b", 1), ("c", 2)]
