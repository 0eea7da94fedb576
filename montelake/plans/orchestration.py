"""Audits of the orchestrator's task attempts.

Each refresh (a *dag run*) runs three stages in order, each tried at most
twice. These jobs reconstruct each dag run's outcome, check retries and stage
ordering, and measure durations and core time. Per-stage facts are folded
into one row per dag run with conditional aggregates, so a job needs one
exchange keyed by ``dag_run_id`` rather than self-joins per stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from montelake.functions.dates import seconds_between, utc_date
from montelake.functions.text import normalized_key, trimmed_lower
from montelake.operators.joins import join_lookup
from montelake.operators.quantiles import nearest_rank_quantiles
from montelake.plans.estimates import load
from montelake.sources.schemas import STAGES

RETRY_DELAY_SECONDS = 300.0
_SHORT = {"land_bronze": "bronze", "refine_silver": "silver", "publish_serving": "publish"}


def final_stage_states(attempts: DataFrame) -> DataFrame:
    """One row per dag run: run_id and the final state of each stage (null when absent).

    A stage's final state is that of its row with the largest try_number, the latest attempt among equals.
    """
    per_task = attempts.groupBy("dag_run_id", "task_id").agg(
        F.max_by("state", F.struct("try_number", "attempt_id")).alias("final_state"),
        F.max("run_id").alias("run_id"),
    )
    return per_task.groupBy("dag_run_id").agg(
        F.max("run_id").alias("run_id"),
        *[F.max(F.when(F.col("task_id") == s, F.col("final_state"))).alias(f"{_SHORT[s]}_state")
          for s in STAGES],
    )


def _first_stage(pred) -> Column:
    expr = F.lit(None).cast("string")
    for s in reversed(STAGES):
        expr = F.when(pred(F.col(f"{_SHORT[s]}_state")), F.lit(s)).otherwise(expr)
    return expr


def dag_run_outcome(attempts: DataFrame) -> DataFrame:
    """Each dag run's stage states, overall outcome and first failed stage."""
    states = final_stage_states(attempts)
    cols = [F.col(f"{_SHORT[s]}_state") for s in STAGES]
    all_ok = F.lit(True)
    any_running = F.lit(False)
    for c in cols:
        all_ok = all_ok & F.coalesce(c == "success", F.lit(False))
        any_running = any_running | F.coalesce(c == "running", F.lit(False))
    outcome = F.when(all_ok, "success").when(any_running, "running").otherwise("failed")
    failed = _first_stage(lambda c: c.isin("failed", "upstream_failed"))
    return states.select("dag_run_id", "run_id", "bronze_state", "silver_state", "publish_state",
                         outcome.alias("outcome"), failed.alias("first_failed"))


def dag_run_outcome_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return dag_run_outcome(load(spark, data_dir, "task_attempts"))


_FINAL_STATES_SQL = """
WITH t AS (SELECT dag_run_id, task_id, arg_max(state, (try_number, attempt_id)) AS st, max(run_id) AS run_id
           FROM task_attempts GROUP BY dag_run_id, task_id),
d AS (SELECT dag_run_id, max(run_id) AS run_id,
             max(st) FILTER (WHERE task_id = 'land_bronze') AS bronze_state,
             max(st) FILTER (WHERE task_id = 'refine_silver') AS silver_state,
             max(st) FILTER (WHERE task_id = 'publish_serving') AS publish_state
      FROM t GROUP BY dag_run_id)
"""

DAG_RUN_OUTCOME_SQL = _FINAL_STATES_SQL + """
SELECT dag_run_id, run_id, bronze_state, silver_state, publish_state,
  CASE WHEN coalesce(bronze_state = 'success', false) AND coalesce(silver_state = 'success', false)
            AND coalesce(publish_state = 'success', false) THEN 'success'
       WHEN coalesce(bronze_state = 'running', false) OR coalesce(silver_state = 'running', false)
            OR coalesce(publish_state = 'running', false) THEN 'running'
       ELSE 'failed' END AS outcome,
  CASE WHEN bronze_state IN ('failed', 'upstream_failed') THEN 'land_bronze'
       WHEN silver_state IN ('failed', 'upstream_failed') THEN 'refine_silver'
       WHEN publish_state IN ('failed', 'upstream_failed') THEN 'publish_serving' END AS first_failed
FROM d
"""


def rerun_candidates(attempts: DataFrame, commits: DataFrame) -> DataFrame:
    """Failed dag runs, the stage a restart must begin from, and whether bronze is stored."""
    outcome = dag_run_outcome(attempts).where(F.col("outcome") == "failed")
    resume = _first_stage(lambda c: F.coalesce(c != "success", F.lit(True)))
    stored = (commits.where((F.col("status") == "committed") & (trimmed_lower("layer") == "bronze"))
              .select("run_id").where(F.col("run_id").isNotNull()).distinct()
              .withColumn("bronze_stored", F.lit(True)))
    return (outcome.join(stored, "run_id", "left")
            .select("dag_run_id", "run_id", resume.alias("resume_stage"),
                    F.coalesce(F.col("bronze_stored"), F.lit(False)).alias("bronze_stored")))


def rerun_candidates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    attempts, commits = load(spark, data_dir, "task_attempts", "table_commits")
    return rerun_candidates(attempts, commits)


def _rerun_sql() -> str:
    return _FINAL_STATES_SQL + """,
o AS (SELECT *, CASE WHEN coalesce(bronze_state = 'success', false) AND coalesce(silver_state = 'success', false)
            AND coalesce(publish_state = 'success', false) THEN 'success'
       WHEN coalesce(bronze_state = 'running', false) OR coalesce(silver_state = 'running', false)
            OR coalesce(publish_state = 'running', false) THEN 'running'
       ELSE 'failed' END AS outcome FROM d)
SELECT dag_run_id, run_id,
  CASE WHEN coalesce(bronze_state <> 'success', true) THEN 'land_bronze'
       WHEN coalesce(silver_state <> 'success', true) THEN 'refine_silver'
       WHEN coalesce(publish_state <> 'success', true) THEN 'publish_serving' END AS resume_stage,
  run_id IS NOT NULL AND run_id IN (SELECT run_id FROM table_commits
        WHERE status = 'committed' AND lower(trim(layer)) = 'bronze' AND run_id IS NOT NULL) AS bronze_stored
FROM o WHERE outcome = 'failed'
"""


RERUN_CANDIDATES_SQL = _rerun_sql()


def task_retry_summary(attempts: DataFrame) -> DataFrame:
    """Per task: instances, tries, failures, retries, final successes and skips."""
    tried = F.col("try_number") >= 1
    per_instance = attempts.groupBy("dag_run_id", "task_id").agg(
        F.count_if(tried).alias("tries"),
        F.count_if(F.col("state") == "failed").alias("failed"),
        F.count_if(F.col("state") == "upstream_failed").alias("skipped"),
        F.max(F.when(tried, F.col("try_number"))).alias("top_try"),
        F.max_by(F.when(tried, F.col("state")), F.when(tried, F.col("try_number"))).alias("top_state"),
        F.count_if(F.col("try_number") == 2).alias("second"),
    )
    is_instance = F.col("tries") > 0
    agg = per_instance.groupBy("task_id").agg(
        F.count_if(is_instance).alias("n_instances"),
        F.sum("tries").cast("long").alias("n_tries"),
        F.sum("failed").cast("long").alias("n_failed_tries"),
        F.count_if(is_instance & (F.col("second") > 0)).alias("n_retried"),
        F.count_if(is_instance & (F.col("top_state") == "success")).alias("n_succeeded"),
        F.sum("skipped").cast("long").alias("n_skipped"),
    )
    return agg.select("task_id", "n_instances", "n_tries", "n_failed_tries", "n_retried", "n_succeeded",
                      F.try_divide(F.col("n_succeeded"), F.col("n_instances")).cast("double").alias("success_rate"),
                      "n_skipped")


def task_retry_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return task_retry_summary(load(spark, data_dir, "task_attempts"))


TASK_RETRY_SUMMARY_SQL = """
WITH i AS (SELECT dag_run_id, task_id,
                  count(*) FILTER (WHERE try_number >= 1) AS tries,
                  count(*) FILTER (WHERE state = 'failed') AS failed,
                  count(*) FILTER (WHERE state = 'upstream_failed') AS skipped,
                  arg_max(state, try_number) FILTER (WHERE try_number >= 1) AS top_state,
                  count(*) FILTER (WHERE try_number = 2) AS second
           FROM task_attempts GROUP BY dag_run_id, task_id)
SELECT task_id, count(*) FILTER (WHERE tries > 0) AS n_instances, sum(tries)::BIGINT AS n_tries,
       sum(failed)::BIGINT AS n_failed_tries,
       count(*) FILTER (WHERE tries > 0 AND second > 0) AS n_retried,
       count(*) FILTER (WHERE tries > 0 AND top_state = 'success') AS n_succeeded,
       (count(*) FILTER (WHERE tries > 0 AND top_state = 'success'))::DOUBLE
         / nullif(count(*) FILTER (WHERE tries > 0), 0) AS success_rate,
       sum(skipped)::BIGINT AS n_skipped
FROM i GROUP BY task_id
"""


def task_duration_percentiles(attempts: DataFrame) -> DataFrame:
    """Median and 95th percentile (nearest rank) and maximum duration of successful tries."""
    ok = attempts.where((F.col("state") == "success") & F.col("start_date").isNotNull()
                        & F.col("end_date").isNotNull())
    dur = ok.select("task_id", seconds_between("start_date", "end_date").alias("d"))
    q = nearest_rank_quantiles(dur, ["task_id"], "d", {"p50_seconds": 0.5, "p95_seconds": 0.95})
    mx = dur.groupBy("task_id").agg(F.max("d").alias("max_seconds"))
    return q.join(mx, "task_id").select("task_id", "n", "p50_seconds", "p95_seconds", "max_seconds")


def task_duration_percentiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return task_duration_percentiles(load(spark, data_dir, "task_attempts"))


TASK_DURATION_PERCENTILES_SQL = """
WITH d AS (SELECT task_id, (epoch_us(end_date) - epoch_us(start_date)) / 1e6 AS d FROM task_attempts
           WHERE state = 'success' AND start_date IS NOT NULL AND end_date IS NOT NULL),
r AS (SELECT task_id, d, row_number() OVER (PARTITION BY task_id ORDER BY d) AS rn,
             count(*) OVER (PARTITION BY task_id) AS n FROM d)
SELECT task_id, any_value(n) AS n,
       max(d) FILTER (WHERE rn = ceil(0.5 * n)) AS p50_seconds,
       max(d) FILTER (WHERE rn = (n * 95 + 99) // 100) AS p95_seconds,
       max(d) AS max_seconds
FROM r GROUP BY task_id
"""


def stage_order_violations(attempts: DataFrame) -> DataFrame:
    """Dag runs where a stage started before its upstream stage had succeeded."""
    per_dag = attempts.groupBy("dag_run_id").agg(*[
        agg for s in STAGES for agg in (
            F.min(F.when((F.col("task_id") == s) & F.col("start_date").isNotNull(),
                         F.col("start_date"))).alias(f"{s}__start"),
            F.count_if((F.col("task_id") == s) & (F.col("state") == "success")).alias(f"{s}__ok"),
            F.min(F.when((F.col("task_id") == s) & (F.col("state") == "success"),
                         F.col("end_date"))).alias(f"{s}__end"),
        )
    ])
    found = []
    for up, stage in zip(STAGES, STAGES[1:]):
        started = F.col(f"{stage}__start").isNotNull()
        found.append(F.when(started & (F.col(f"{up}__ok") == 0),
                            F.struct(F.lit(stage).alias("stage"), F.lit("no_upstream_success").alias("reason"))))
        found.append(F.when(started & (F.col(f"{stage}__start") < F.col(f"{up}__end")),
                            F.struct(F.lit(stage).alias("stage"), F.lit("early_start").alias("reason"))))
    return (per_dag.select("dag_run_id", F.explode(F.array(*found)).alias("v"))
            .where(F.col("v").isNotNull())
            .select("dag_run_id", "v.stage", "v.reason"))


def stage_order_violations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_order_violations(load(spark, data_dir, "task_attempts"))


STAGE_ORDER_VIOLATIONS_SQL = """
WITH s AS (SELECT * FROM (VALUES ('refine_silver', 'land_bronze'), ('publish_serving', 'refine_silver')) v(stage, up)),
st AS (SELECT dag_run_id, task_id, min(start_date) AS first_start FROM task_attempts
       WHERE start_date IS NOT NULL GROUP BY dag_run_id, task_id),
ok AS (SELECT dag_run_id, task_id, min(end_date) AS ok_end FROM task_attempts
       WHERE state = 'success' GROUP BY dag_run_id, task_id),
c AS (SELECT st.dag_run_id, s.stage, st.first_start, ok.dag_run_id IS NOT NULL AS has_ok, ok.ok_end
      FROM st JOIN s ON st.task_id = s.stage
      LEFT JOIN ok ON ok.dag_run_id = st.dag_run_id AND ok.task_id = s.up)
SELECT dag_run_id, stage, 'no_upstream_success' AS reason FROM c WHERE NOT has_ok
UNION ALL
SELECT dag_run_id, stage, 'early_start' AS reason FROM c WHERE first_start < ok_end
"""


def publish_latency(attempts: DataFrame, runs: DataFrame) -> DataFrame:
    """Seconds from run request to published serving table, per published run."""
    published = (attempts.where((F.col("task_id") == "publish_serving") & (F.col("state") == "success"))
                 .groupBy("dag_run_id").agg(F.min("end_date").alias("published_at")))
    joined = runs.select("run_id", "dag_run_id", "submitted_at").join(published, "dag_run_id")
    return joined.select("run_id", "submitted_at", "published_at",
                         seconds_between("submitted_at", "published_at").alias("seconds"))


def publish_latency_query(spark: SparkSession, data_dir: str) -> DataFrame:
    attempts, runs = load(spark, data_dir, "task_attempts", "sim_runs")
    return publish_latency(attempts, runs)


PUBLISH_LATENCY_SQL = """
WITH p AS (SELECT dag_run_id, min(end_date) AS published_at FROM task_attempts
           WHERE task_id = 'publish_serving' AND state = 'success' GROUP BY dag_run_id)
SELECT r.run_id, r.submitted_at, p.published_at,
       (epoch_us(p.published_at) - epoch_us(r.submitted_at)) / 1e6 AS seconds
FROM sim_runs r JOIN p ON r.dag_run_id = p.dag_run_id
"""


def core_seconds_per_day(attempts: DataFrame) -> DataFrame:
    """Cluster core time per UTC day and task, failed tries included."""
    done = attempts.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
    core = seconds_between("start_date", "end_date") * F.col("total_executor_cores")
    return done.groupBy(utc_date("start_date").alias("day"), "task_id").agg(
        F.count(F.lit(1)).alias("n_tries"), F.sum(core).alias("core_seconds"))


def core_seconds_per_day_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return core_seconds_per_day(load(spark, data_dir, "task_attempts"))


CORE_SECONDS_PER_DAY_SQL = """
SELECT CAST(start_date AS DATE) AS day, task_id, count(*) AS n_tries,
       sum((epoch_us(end_date) - epoch_us(start_date)) / 1e6 * total_executor_cores) AS core_seconds
FROM task_attempts WHERE start_date IS NOT NULL AND end_date IS NOT NULL
GROUP BY 1, 2
"""


def retry_delay_check(attempts: DataFrame, delay_seconds: float = RETRY_DELAY_SECONDS) -> DataFrame:
    """Gap between a failed first try's end and the second try's start, per retried task."""
    per = attempts.groupBy("dag_run_id", "task_id").agg(
        F.max(F.when(F.col("try_number") == 1, F.col("end_date"))).alias("end1"),
        F.min(F.when(F.col("try_number") == 2, F.col("start_date"))).alias("start2"),
    ).where(F.col("end1").isNotNull() & F.col("start2").isNotNull())
    gap = seconds_between("end1", "start2")
    return per.select("dag_run_id", "task_id", gap.alias("gap_seconds"),
                      (gap >= F.lit(delay_seconds)).alias("ok"))


def retry_delay_check_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return retry_delay_check(load(spark, data_dir, "task_attempts"))


RETRY_DELAY_CHECK_SQL = """
WITH p AS (SELECT dag_run_id, task_id, max(end_date) FILTER (WHERE try_number = 1) AS end1,
                  min(start_date) FILTER (WHERE try_number = 2) AS start2
           FROM task_attempts GROUP BY dag_run_id, task_id)
SELECT dag_run_id, task_id, (epoch_us(start2) - epoch_us(end1)) / 1e6 AS gap_seconds,
       (epoch_us(start2) - epoch_us(end1)) / 1e6 >= 300 AS ok
FROM p WHERE end1 IS NOT NULL AND start2 IS NOT NULL
"""


def owner_activity_summary(runs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per requesting team: runs, trials requested and runs published."""
    published = (attempts.where((F.col("task_id") == "publish_serving") & (F.col("state") == "success"))
                 .select("dag_run_id").distinct().withColumn("published", F.lit(True)))
    flagged = join_lookup(runs.select("dag_run_id", "owner", "requested_trials"), published,
                          "dag_run_id", "left")
    return flagged.groupBy(normalized_key("owner").alias("owner_key")).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.sum("requested_trials").cast("long").alias("requested"),
        F.count_if(F.coalesce(F.col("published"), F.lit(False))).alias("n_published"),
    )


def owner_activity_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    runs, attempts = load(spark, data_dir, "sim_runs", "task_attempts")
    return owner_activity_summary(runs, attempts)


OWNER_ACTIVITY_SUMMARY_SQL = """
WITH p AS (SELECT DISTINCT dag_run_id FROM task_attempts WHERE task_id = 'publish_serving' AND state = 'success')
SELECT nullif(lower(trim(owner)), '') AS owner_key, count(*) AS n_runs,
       sum(requested_trials)::BIGINT AS requested,
       count(*) FILTER (WHERE dag_run_id IN (SELECT dag_run_id FROM p)) AS n_published
FROM sim_runs GROUP BY 1
"""
