"""History of the estimates committed per run, and published runs that were restated since."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from montelake.functions.dates import utc_date
from montelake.operators.joins import join_lookup
from montelake.plans.estimates import load


def estimate_history(versions: DataFrame) -> DataFrame:
    """Every committed estimate of a run with its place in the run's history and its change.

    Versions are ordered within one run and commit day; one row per run and day carries the
    count, the first commit and the last estimate over to the neighbouring days. So the
    history of a run with very many versions is never sorted in one task.
    """
    done = (versions.where(F.col("status") == "committed")
            .select("version_id", "run_id", "committed_at", "n_trials", "pi_estimate",
                    utc_date("committed_at").alias("day")))
    order = F.struct("committed_at", "version_id")
    run = Window.partitionBy("run_id").orderBy("day")
    days = (done.groupBy("run_id", "day")
            .agg(F.count("*").alias("n"), F.min("committed_at").alias("first_at"),
                 F.max_by(F.struct("pi_estimate"), order).alias("last"))
            .select("run_id", "day", (F.sum("n").over(run) - F.col("n")).alias("n_before"),
                    F.lag("last").over(run).alias("last_before"), F.lead("first_at").over(run).alias("next_day_at")))
    within = Window.partitionBy("run_id", "day").orderBy("committed_at", "version_id")
    placed = done.select("*", F.row_number().over(within).alias("place"),
                         F.lag(F.struct("pi_estimate")).over(within).alias("before"),
                         F.lead("committed_at").over(within).alias("next_at")).join(days, ["run_id", "day"])
    before = F.coalesce("before", "last_before")
    return placed.select(
        "version_id", "run_id", (F.col("n_before") + F.col("place")).alias("version_no"), "committed_at",
        F.coalesce("next_at", "next_day_at").alias("replaced_at"), "n_trials", "pi_estimate",
        (F.col("pi_estimate") - before["pi_estimate"]).alias("change"),
        (before.isNotNull() & ~F.col("pi_estimate").eqNullSafe(before["pi_estimate"])).alias("restated"))


def estimate_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimate_history(load(spark, data_dir, "estimate_versions"))


ESTIMATE_HISTORY_SQL = """
SELECT version_id, run_id, row_number() OVER w AS version_no, committed_at, lead(committed_at) OVER w AS replaced_at,
       n_trials, pi_estimate, pi_estimate - lag(pi_estimate) OVER w AS change,
       row_number() OVER w > 1 AND pi_estimate IS DISTINCT FROM lag(pi_estimate) OVER w AS restated
FROM estimate_versions WHERE status = 'committed' WINDOW w AS (PARTITION BY run_id ORDER BY committed_at, version_id)
"""


def republish_candidates(attempts: DataFrame, runs: DataFrame, versions: DataFrame) -> DataFrame:
    """Runs whose estimate differs from the one that their last successful publish served."""
    published = (attempts.where("task_id = 'publish_serving' AND state = 'success' AND start_date IS NOT NULL")
                 .groupBy("dag_run_id").agg(F.max("start_date").alias("served_at")))
    served = (runs.select("run_id", "dag_run_id").join(published, "dag_run_id")
              .groupBy("run_id").agg(F.max("served_at").alias("served_at")))
    done = versions.where(F.col("status") == "committed").select("run_id", "committed_at", "version_id", "pi_estimate")
    version = F.struct("committed_at", "version_id", "pi_estimate")
    return (join_lookup(done, served, "run_id", "inner").groupBy("run_id")
            .agg(F.max("served_at").alias("served_at"), F.max(version).alias("now"),
                 F.max(F.when(F.col("committed_at") <= F.col("served_at"), version)).alias("then"))
            .where(~F.col("now.pi_estimate").eqNullSafe(F.col("then.pi_estimate")))
            .select("run_id", "served_at", F.col("then.version_id").alias("served_version_id"),
                    F.col("then.pi_estimate").alias("served_estimate"), F.col("now.version_id").alias("current_version_id"),
                    F.col("now.pi_estimate").alias("current_estimate")))


def republish_candidates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return republish_candidates(*load(spark, data_dir, "task_attempts", "sim_runs", "estimate_versions"))


REPUBLISH_CANDIDATES_SQL = """
WITH p AS (SELECT r.run_id, a.start_date AS served_at FROM task_attempts a JOIN sim_runs r USING (dag_run_id)
           WHERE a.task_id = 'publish_serving' AND a.state = 'success' AND a.start_date IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY r.run_id ORDER BY a.start_date DESC, a.attempt_id DESC) = 1),
v AS (SELECT * FROM estimate_versions WHERE status = 'committed'),
c AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY committed_at DESC, version_id DESC) = 1),
s AS (SELECT v.* FROM v JOIN p USING (run_id) WHERE v.committed_at <= p.served_at
      QUALIFY row_number() OVER (PARTITION BY v.run_id ORDER BY v.committed_at DESC, v.version_id DESC) = 1)
SELECT p.run_id, p.served_at, s.version_id AS served_version_id, s.pi_estimate AS served_estimate,
       c.version_id AS current_version_id, c.pi_estimate AS current_estimate
FROM p JOIN c USING (run_id) LEFT JOIN s USING (run_id) WHERE c.pi_estimate IS DISTINCT FROM s.pi_estimate
"""
