"""Data-quality reports across the landing, the workers and the lake.

These complement the per-run diagnostics: how many trials of each run were
quarantined and why, whether an executor's hit share drifts from the pool on
a given day, and how long a run's draws waited before bronze held them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from montelake.functions.dates import seconds_between, utc_date
from montelake.functions.geometry import invalid_reason
from montelake.functions.text import trimmed_lower
from montelake.plans.estimates import VALID_TRIALS_SQL, distinct_trials, load, run_counts


def quarantine_summary(trials: DataFrame) -> DataFrame:
    """Per run and quarantine reason: distinct trials quarantined and their share of the run."""
    d = distinct_trials(trials, ["trial_id", "run_id", "x", "y"]).select(
        "run_id", invalid_reason("x", "y").alias("reason"))
    per = d.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_run"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in ("null_coordinate", "nan_coordinate", "out_of_range")],
    )
    rows = per.select("run_id", "n_run", F.explode(F.array(*[
        F.struct(F.lit(r).alias("reason"), F.col(r).alias("n"))
        for r in ("null_coordinate", "nan_coordinate", "out_of_range")])).alias("q"))
    return rows.where(F.col("q.n") > 0).select(
        "run_id", F.col("q.reason").alias("reason"), F.col("q.n").alias("n_quarantined"),
        (F.col("q.n") / F.col("n_run")).alias("share"))


def quarantine_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine_summary(load(spark, data_dir, "trials"))


QUARANTINE_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT trial_id, run_id, x, y FROM trials),
r AS (SELECT run_id, CASE WHEN x IS NULL OR y IS NULL THEN 'null_coordinate'
                          WHEN isnan(x) OR isnan(y) THEN 'nan_coordinate'
                          WHEN x < 0 OR x >= 1 OR y < 0 OR y >= 1 THEN 'out_of_range' END AS reason FROM d),
t AS (SELECT run_id, count(*) AS n_run FROM r GROUP BY run_id)
SELECT r.run_id, r.reason, count(*) AS n_quarantined, count(*) / any_value(t.n_run) AS share
FROM r JOIN t ON r.run_id = t.run_id WHERE r.reason IS NOT NULL GROUP BY r.run_id, r.reason
"""


def worker_daily_drift(trials: DataFrame, runs: DataFrame) -> DataFrame:
    """Per executor and UTC draw day: hit share against the pooled share of that day.

    Shares are compared on unit-radius runs only, where every trial has the
    same hit probability; ``z`` is the executor's share minus the day's share
    of all other executors, in standard errors of the difference.
    """
    keys = [trimmed_lower("worker").alias("worker_key"), utc_date("drawn_at").alias("day")]
    per_run = run_counts(trials, runs, keys, extra=["worker", "drawn_at"]).where(F.col("radius") == 1.0)
    per = per_run.groupBy("worker_key", "day").agg(
        F.sum("n_trials").cast("long").alias("n_trials"), F.sum("n_hits").cast("long").alias("n_hits"))
    day = per.groupBy("day").agg(F.sum("n_trials").alias("day_n"), F.sum("n_hits").alias("day_h"))
    joined = per.join(day, "day")
    rest_n = F.col("day_n") - F.col("n_trials")
    rest_p = F.try_divide(F.col("day_h") - F.col("n_hits"), rest_n)
    share = F.col("n_hits") / F.col("n_trials")
    pooled = F.col("day_h") / F.col("day_n")
    se = F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.lit(1.0) / F.col("n_trials") + F.try_divide(F.lit(1.0), rest_n)))
    return joined.select("worker_key", "day", "n_trials", "n_hits", share.alias("share"),
                         rest_p.alias("others_share"), F.try_divide(share - rest_p, se).alias("z"))


def worker_daily_drift_query(spark: SparkSession, data_dir: str) -> DataFrame:
    trials, runs = load(spark, data_dir, "trials", "sim_runs")
    return worker_daily_drift(trials, runs)


WORKER_DAILY_DRIFT_SQL = f"""
WITH v AS ({VALID_TRIALS_SQL}),
u AS (SELECT run_id FROM sim_runs WHERE radius IS NULL OR radius = 1.0),
t AS (SELECT DISTINCT v.trial_id, lower(trim(v.worker)) AS worker_key, CAST(tr.drawn_at AS DATE) AS day,
             v.x * v.x + v.y * v.y < 1 AS hit
      FROM v JOIN trials tr ON tr.trial_id = v.trial_id WHERE v.run_id IN (SELECT run_id FROM u)),
p AS (SELECT worker_key, day, count(*) AS n_trials, count(*) FILTER (WHERE hit) AS n_hits FROM t GROUP BY 1, 2),
d AS (SELECT day, sum(n_trials) AS day_n, sum(n_hits) AS day_h FROM p GROUP BY day)
SELECT worker_key, p.day, n_trials, n_hits, n_hits / n_trials AS share,
       CASE WHEN day_n > n_trials THEN (day_h - n_hits) / (day_n - n_trials) END AS others_share,
       CASE WHEN day_n > n_trials AND day_h > 0 AND day_h < day_n
            THEN (n_hits / n_trials - (day_h - n_hits) / (day_n - n_trials))
                 / sqrt((day_h / day_n) * (1 - day_h / day_n) * (1.0 / n_trials + 1.0 / (day_n - n_trials))) END AS z
FROM p JOIN d ON p.day = d.day
"""


def bronze_landing_lag(trials: DataFrame, commits: DataFrame) -> DataFrame:
    """Per run with a committed bronze write: seconds from its last landed draw to that write.

    Uses the run's latest committed bronze commit and its last ``arrived_at``;
    a negative lag means bronze was written before all draws had landed.
    """
    landed = trials.groupBy("run_id").agg(F.max("arrived_at").alias("last_arrived_at"))
    bronze = (commits.where((F.col("status") == "committed") & (trimmed_lower("layer") == "bronze"))
              .groupBy("run_id").agg(F.max(F.struct("committed_at", "commit_id")).alias("b")))
    return landed.join(bronze, "run_id").select(
        "run_id", "last_arrived_at", F.col("b.commit_id").alias("bronze_commit_id"),
        F.col("b.committed_at").alias("bronze_committed_at"),
        seconds_between("last_arrived_at", F.col("b.committed_at")).alias("lag_seconds"))


def bronze_landing_lag_query(spark: SparkSession, data_dir: str) -> DataFrame:
    trials, commits = load(spark, data_dir, "trials", "table_commits")
    return bronze_landing_lag(trials, commits)


BRONZE_LANDING_LAG_SQL = """
WITH l AS (SELECT run_id, max(arrived_at) AS last_arrived_at FROM trials GROUP BY run_id),
b AS (SELECT run_id, arg_max(commit_id, (committed_at, commit_id)) AS bronze_commit_id,
             max(committed_at) AS bronze_committed_at
      FROM table_commits WHERE status = 'committed' AND lower(trim(layer)) = 'bronze' GROUP BY run_id)
SELECT l.run_id, l.last_arrived_at, b.bronze_commit_id, b.bronze_committed_at,
       (epoch_us(b.bronze_committed_at) - epoch_us(l.last_arrived_at)) / 1e6 AS lag_seconds
FROM l JOIN b ON l.run_id = b.run_id
"""
