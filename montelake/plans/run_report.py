"""The gold table: everything a reader asks about a requested run, in one row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from montelake.functions.text import normalized_key
from montelake.plans import diagnostics, estimates, orchestration
from montelake.plans.refresh_jobs import scratch_lake
from montelake.sources.tables import overwrite_table, read_table


def gold_run_report(runs: DataFrame, trials: DataFrame, attempts: DataFrame) -> DataFrame:
    """One row per run request: request, landed data, estimate, outcome and publish time.

    Trials are counted per run before they meet the requests. Orchestrator runs are matched by
    their name alone, since a try does not always know its run.
    """
    landed = diagnostics.run_completeness(trials, runs).select("run_id", "landed", "complete")
    estimated = estimates.run_estimates(trials, runs).select("run_id", "n_trials", "pi_estimate")
    outcomes = orchestration.dag_run_outcome(attempts).select("dag_run_id", "outcome")
    published = (attempts.where("task_id = 'publish_serving' AND state = 'success'")
                 .groupBy("dag_run_id").agg(F.max("end_date").alias("published_at")))
    return (runs.join(landed, "run_id", "left").join(estimated, "run_id", "left")
            .join(outcomes, "dag_run_id", "left").join(published, "dag_run_id", "left")
            .select("run_id", "logical_date", normalized_key("owner").alias("owner_key"), "requested_trials", "landed",
                    "complete", F.coalesce("n_trials", F.lit(0)).alias("n_trials"), "pi_estimate", "outcome", "published_at"))


def gold_run_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report stored as a gold table and read back."""
    table = scratch_lake(spark, "run-report").table("gold", "run_report")
    overwrite_table(gold_run_report(*estimates.load(spark, data_dir, "sim_runs", "trials", "task_attempts")), table)
    return read_table(spark, table)


GOLD_RUN_REPORT_SQL = f"""
SELECT r.run_id, r.logical_date, nullif(lower(trim(r.owner)), '') AS owner_key, r.requested_trials, c.landed, c.complete,
       coalesce(e.n_trials, 0) AS n_trials, e.pi_estimate, o.outcome,
       (SELECT max(end_date) FROM task_attempts a WHERE a.dag_run_id = r.dag_run_id
        AND a.task_id = 'publish_serving' AND a.state = 'success') AS published_at
FROM sim_runs r LEFT JOIN ({diagnostics.RUN_COMPLETENESS_SQL}) c ON c.run_id = r.run_id
LEFT JOIN ({estimates.RUN_ESTIMATES_SQL}) e ON e.run_id = r.run_id
LEFT JOIN ({orchestration.DAG_RUN_OUTCOME_SQL}) o ON o.dag_run_id = r.dag_run_id
"""
