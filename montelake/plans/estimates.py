"""Per-run pi estimates from landed draws, and the statistics built on them.

Landed trials are dirty: a trial can be delivered twice (identical copies),
coordinates can be null, NaN or outside the unit square, and one calibration
run can hold a large share of all rows. Every estimate here therefore starts
from *valid distinct trials*: rows with both coordinates in [0, 1), one per
trial_id.

Plan shape, chosen for very large trial tables:

* the validity filter and the column pruning run inside the Parquet scan;
* deduplication shuffles on ``trial_id``, which spreads evenly whatever the
  run sizes are (a shuffle on ``run_id`` would put a hot run in one task);
* per-run counts are combined map-side before the only exchange keyed by
  ``run_id``, which then carries one row per run and task;
* the run table is joined to those per-run counts, not to the trials: only
  runs with a non-unit radius are needed per trial, and that small set is
  broadcast after a size check.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from montelake.functions.geometry import squared_norm, valid_unit_point
from montelake.operators.joins import join_lookup
from montelake.sources.tables import source_table

PI = math.pi


def load(spark: SparkSession, data_dir: str, *names: str):
    frames = tuple(source_table(spark, data_dir, n) for n in names)
    return frames[0] if len(frames) == 1 else frames


def distinct_trials(trials: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per trial_id.

    Rows sharing a trial_id are identical copies, so deduplicating the
    projected rows as a whole is the same as keeping one row per trial_id;
    it keeps the work in a hash aggregate (no first-value buffers, which fall
    back to a sort for string columns), and the shuffle still spreads by
    trial, whatever the size of the largest run.
    """
    cols = columns or trials.columns
    if "trial_id" not in cols:
        cols = ["trial_id", *cols]
    return trials.select(*cols).distinct()


def valid_distinct_trials(trials: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """trial_id, run_id, x, y (plus ``extra``) of trials with valid coordinates, once each."""
    cols = ["trial_id", "run_id", "x", "y", *(extra or [])]
    return distinct_trials(trials.select(*cols).where(valid_unit_point("x", "y")), cols)


def run_parameters(runs: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """run_id, radius and scale as applied: radius defaults to 1, scale to 4 / r^2."""
    r = F.coalesce(F.col("radius"), F.lit(1.0))
    return runs.select(
        "run_id",
        r.alias("radius"),
        F.coalesce(F.col("scale"), F.try_divide(F.lit(4.0), r * r)).alias("scale"),
        *(extra or []),
    )


def flagged_trials(trials: DataFrame, runs: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Valid distinct trials with their hit flag, before any join to the run table.

    Most runs use the unit circle, whose hit test needs nothing from the run
    record. Only runs with another radius are looked up per trial, and that
    set is small enough to broadcast (checked). Trials of runs without a
    record are kept here and dropped when per-run counts meet the run table.
    """
    other = run_parameters(runs).where(~(F.col("radius") == 1.0)).select("run_id", F.col("radius").alias("_r"))
    valid = valid_distinct_trials(trials, extra)
    r = F.coalesce(F.col("_r"), F.lit(1.0))
    return join_lookup(valid, other, "run_id", "left").withColumn("hit", squared_norm("x", "y") < r * r).drop("_r")


def run_counts(trials: DataFrame, runs: DataFrame, keys=(), extra: list[str] | None = None) -> DataFrame:
    """n_trials and n_hits per run (and ``keys``) for runs with a record, with radius and scale.

    Counts are combined map-side per run first; the run table then joins
    one row per run and key instead of every trial, so it may be as large as
    it likes without a trial-level shuffle join.
    """
    keys = list(keys)
    needed = list(dict.fromkeys([*(extra or []), *[k for k in keys if isinstance(k, str)]]))
    counts = flagged_trials(trials, runs, needed).groupBy(
        "run_id", *keys).agg(F.count(F.lit(1)).alias("n_trials"), F.count_if("hit").alias("n_hits"))
    return counts.join(run_parameters(runs), "run_id")


def run_estimates(trials: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per known run with at least one valid trial:
    run_id, n_trials, n_hits, radius, scale, pi_estimate = scale * n_hits / n_trials."""
    return run_counts(trials, runs).select(
        "run_id", "n_trials", "n_hits", "radius", "scale",
        (F.col("scale") * F.col("n_hits") / F.col("n_trials")).alias("pi_estimate"),
    )


def run_estimates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    trials, runs = load(spark, data_dir, "trials", "sim_runs")
    return run_estimates(trials, runs)


# Reference SQL over the same tables: valid distinct trials and applied run parameters.
VALID_TRIALS_SQL = """
SELECT DISTINCT trial_id, run_id, seq, partition_id, x, y, worker FROM trials
WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)
  AND x >= 0 AND x < 1 AND y >= 0 AND y < 1
"""

RUN_PARAMS_SQL = """
SELECT run_id, coalesce(radius, 1.0) AS radius,
       coalesce(scale, 4.0 / (coalesce(radius, 1.0) * coalesce(radius, 1.0))) AS scale,
       requested_trials
FROM sim_runs
"""

RUN_ESTIMATES_SQL = f"""
WITH v AS ({VALID_TRIALS_SQL}), p AS ({RUN_PARAMS_SQL}),
agg AS (
  SELECT v.run_id, count(*) AS n_trials,
         count(*) FILTER (WHERE x * x + y * y < p.radius * p.radius) AS n_hits,
         p.radius, p.scale
  FROM v JOIN p ON v.run_id = p.run_id GROUP BY v.run_id, p.radius, p.scale)
SELECT run_id, n_trials, n_hits, radius, scale, scale * n_hits / n_trials AS pi_estimate FROM agg
"""


# --- statistics over run estimates -------------------------------------------------


def standard_errors(estimates: DataFrame) -> DataFrame:
    """Standard error, 95% interval and distance from pi in standard errors per run."""
    n = F.col("n_trials")
    p = F.col("n_hits") / n
    se = F.col("scale") * F.sqrt(p * (F.lit(1.0) - p) / n)
    p0 = F.lit(PI) * F.col("radius") * F.col("radius") / F.lit(4.0)
    z = F.try_divide(F.col("pi_estimate") - F.col("scale") * p0,
                     F.col("scale") * F.sqrt(p0 * (F.lit(1.0) - p0) / n))
    return (estimates
            .withColumn("se", se)
            .withColumn("z", z)
            .select("run_id", "n_trials", "pi_estimate", "se",
                    (F.col("pi_estimate") - F.lit(1.96) * F.col("se")).alias("ci_low"),
                    (F.col("pi_estimate") + F.lit(1.96) * F.col("se")).alias("ci_high"),
                    "z", (F.abs(F.col("z")) > F.lit(5.0)).alias("outlier")))


def run_standard_error_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return standard_errors(run_estimates_query(spark, data_dir))


def pooled_estimate(trials: DataFrame, runs: DataFrame) -> DataFrame:
    """All unit-radius, scale-4 runs pooled into one estimate with its standard error."""
    unit = runs.where(
        (F.col("radius").isNull() | (F.col("radius") == 1.0))
        & (F.col("scale").isNull() | (F.col("scale") == 4.0))
    ).select("run_id")
    # all of these runs share the unit circle, so counts per run meet the run table, not trials
    per_run = valid_distinct_trials(trials).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(squared_norm("x", "y") < 1.0).alias("h"),
    ).join(unit, "run_id", "left_semi")
    agg = per_run.agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_trials"),
        F.coalesce(F.sum("h"), F.lit(0)).cast("long").alias("n_hits"),
    )
    p = F.try_divide(F.col("n_hits"), F.col("n_trials"))
    return agg.select(
        "n_runs", "n_trials", "n_hits",
        (F.lit(4.0) * p).alias("pi_estimate"),
        (F.lit(4.0) * F.sqrt(p * (F.lit(1.0) - p) / F.col("n_trials"))).alias("se"),
    )


def pooled_estimate_query(spark: SparkSession, data_dir: str) -> DataFrame:
    trials, runs = load(spark, data_dir, "trials", "sim_runs")
    return pooled_estimate(trials, runs)


def daily_run_summary(trials: DataFrame, runs: DataFrame) -> DataFrame:
    """Per logical date: runs requested, trials asked for, valid trials landed, mean estimate."""
    est = run_estimates(trials, runs).select("run_id", "n_trials", "pi_estimate")
    per_run = runs.select("run_id", "logical_date", "requested_trials").join(est, "run_id", "left")
    return per_run.groupBy("logical_date").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.sum("requested_trials").cast("long").alias("requested"),
        F.coalesce(F.sum("n_trials"), F.lit(0)).cast("long").alias("n_trials"),
        F.count("pi_estimate").alias("n_estimated"),
        F.avg("pi_estimate").alias("mean_estimate"),
    )


def daily_run_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    trials, runs = load(spark, data_dir, "trials", "sim_runs")
    return daily_run_summary(trials, runs)


def estimate_by_partition(trials: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run and task partition: valid trials, hits and the partition's own estimate."""
    agg = run_counts(trials, runs, ["partition_id"])
    return agg.select("run_id", "partition_id", "n_trials", "n_hits",
                      (F.col("scale") * F.col("n_hits") / F.col("n_trials")).alias("estimate"))


def estimate_by_partition_query(spark: SparkSession, data_dir: str) -> DataFrame:
    trials, runs = load(spark, data_dir, "trials", "sim_runs")
    return estimate_by_partition(trials, runs)


def partition_uniformity_chi2(trials: DataFrame, runs: DataFrame) -> DataFrame:
    """Chi-square statistic of hit shares across a run's task partitions."""
    parts = run_counts(trials, runs, ["partition_id"]).select(
        "run_id", "partition_id", F.col("n_trials").alias("n_i"), F.col("n_hits").alias("h_i"))
    totals = parts.groupBy("run_id").agg(
        F.sum("n_i").alias("n"), F.sum("h_i").alias("h"), F.count(F.lit(1)).alias("k"))
    totals = totals.where((F.col("k") >= 2) & (F.col("h") > 0) & (F.col("h") < F.col("n")))
    p = F.col("h") / F.col("n")
    term = (F.col("h_i") - F.col("n_i") * p) ** 2 / (F.col("n_i") * p * (F.lit(1.0) - p))
    return (parts.join(totals, "run_id")
            .groupBy("run_id").agg(F.sum(term).alias("chi2"), F.first("k").alias("k"))
            .select("run_id", "chi2", (F.col("k") - 1).cast("long").alias("df")))


def partition_uniformity_chi2_query(spark: SparkSession, data_dir: str) -> DataFrame:
    trials, runs = load(spark, data_dir, "trials", "sim_runs")
    return partition_uniformity_chi2(trials, runs)


def worker_estimate_summary(trials: DataFrame, runs: DataFrame) -> DataFrame:
    """Trials pooled by normalized executor name with a per-executor estimate
    (the average of scale * hit over the executor's trials)."""
    from montelake.functions.text import trimmed_lower

    per_run = run_counts(trials, runs, [trimmed_lower("worker").alias("worker_key")], extra=["worker"])
    return per_run.groupBy("worker_key").agg(
        F.sum("n_trials").cast("long").alias("n_trials"),
        F.sum("n_hits").cast("long").alias("n_hits"),
        (F.sum(F.col("scale") * F.col("n_hits")) / F.sum("n_trials")).alias("estimate"),
    )


def worker_estimate_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    trials, runs = load(spark, data_dir, "trials", "sim_runs")
    return worker_estimate_summary(trials, runs)


def convergence_checkpoints(trials: DataFrame, runs: DataFrame) -> DataFrame:
    """Estimate of each run over trials with seq below 10, 100, 1000, ... requested_trials.

    Each trial is counted once, at the smallest checkpoint that includes it;
    a running sum over the few checkpoints of each run then gives the
    cumulative counts. No window ever spans a run's trials.
    """
    # smallest power of ten strictly greater than seq, at least 10
    digits = F.length(F.greatest(F.col("seq"), F.lit(0)).cast("string"))
    first = F.pow(F.lit(10), F.greatest(digits, F.lit(1))).cast("long")
    per_bucket = run_counts(trials, runs, [first.alias("checkpoint")], extra=["seq"]).select(
        "run_id", "checkpoint", F.col("n_trials").alias("n"), F.col("n_hits").alias("h"))
    params = run_parameters(runs, extra=["requested_trials"]).where(F.col("requested_trials") >= 10)
    top = F.length(F.col("requested_trials").cast("string")) - 1
    grid = params.select(
        "run_id", "scale", "requested_trials",
        F.explode(F.sequence(F.lit(1), top)).alias("e"),
    ).select("run_id", "scale", F.pow(F.lit(10), F.col("e")).cast("long").alias("checkpoint"))
    joined = grid.join(per_bucket, ["run_id", "checkpoint"], "left").fillna(0, ["n", "h"])
    w = Window.partitionBy("run_id").orderBy("checkpoint").rowsBetween(Window.unboundedPreceding, 0)
    cum = joined.select(
        "run_id", "checkpoint", "scale",
        F.sum("n").over(w).cast("long").alias("n_trials"),
        F.sum("h").over(w).cast("long").alias("n_hits"),
    )
    est = F.try_divide(F.col("scale") * F.col("n_hits"), F.col("n_trials"))
    return cum.select("run_id", "checkpoint", "n_trials", "n_hits", est.alias("estimate"),
                      F.abs(est - F.lit(PI)).alias("abs_error"))


def convergence_checkpoints_query(spark: SparkSession, data_dir: str) -> DataFrame:
    trials, runs = load(spark, data_dir, "trials", "sim_runs")
    return convergence_checkpoints(trials, runs)


RUN_STANDARD_ERROR_SQL = f"""
WITH e AS ({RUN_ESTIMATES_SQL}),
s AS (SELECT *, n_hits / n_trials AS p, pi() * radius * radius / 4 AS p0 FROM e)
SELECT run_id, n_trials, pi_estimate,
       scale * sqrt(p * (1 - p) / n_trials) AS se,
       pi_estimate - 1.96 * scale * sqrt(p * (1 - p) / n_trials) AS ci_low,
       pi_estimate + 1.96 * scale * sqrt(p * (1 - p) / n_trials) AS ci_high,
       (pi_estimate - scale * p0) / (scale * sqrt(p0 * (1 - p0) / n_trials)) AS z,
       abs((pi_estimate - scale * p0) / (scale * sqrt(p0 * (1 - p0) / n_trials))) > 5 AS outlier
FROM s
"""

POOLED_ESTIMATE_SQL = f"""
WITH v AS ({VALID_TRIALS_SQL}),
u AS (SELECT run_id FROM sim_runs WHERE (radius IS NULL OR radius = 1.0) AND (scale IS NULL OR scale = 4.0)),
t AS (SELECT v.* FROM v WHERE run_id IN (SELECT run_id FROM u)),
a AS (SELECT count(DISTINCT run_id) AS n_runs, count(*) AS n_trials,
             count(*) FILTER (WHERE x * x + y * y < 1) AS n_hits FROM t)
SELECT n_runs, n_trials, n_hits,
       CASE WHEN n_trials > 0 THEN 4.0 * n_hits / n_trials END AS pi_estimate,
       CASE WHEN n_trials > 0 THEN 4.0 * sqrt((n_hits / n_trials) * (1 - n_hits / n_trials) / n_trials) END AS se
FROM a
"""

DAILY_RUN_SUMMARY_SQL = f"""
WITH e AS ({RUN_ESTIMATES_SQL})
SELECT r.logical_date, count(*) AS n_runs, sum(r.requested_trials)::BIGINT AS requested,
       coalesce(sum(e.n_trials), 0)::BIGINT AS n_trials, count(e.pi_estimate) AS n_estimated,
       avg(e.pi_estimate) AS mean_estimate
FROM sim_runs r LEFT JOIN e ON r.run_id = e.run_id GROUP BY r.logical_date
"""

ESTIMATE_BY_PARTITION_SQL = f"""
WITH v AS ({VALID_TRIALS_SQL}), p AS ({RUN_PARAMS_SQL})
SELECT v.run_id, v.partition_id, count(*) AS n_trials,
       count(*) FILTER (WHERE x * x + y * y < p.radius * p.radius) AS n_hits,
       any_value(p.scale) * count(*) FILTER (WHERE x * x + y * y < p.radius * p.radius) / count(*) AS estimate
FROM v JOIN p ON v.run_id = p.run_id GROUP BY v.run_id, v.partition_id
"""

PARTITION_UNIFORMITY_CHI2_SQL = f"""
WITH v AS ({VALID_TRIALS_SQL}), p AS ({RUN_PARAMS_SQL}),
parts AS (SELECT v.run_id, v.partition_id, count(*) AS n_i,
                 count(*) FILTER (WHERE x * x + y * y < p.radius * p.radius) AS h_i
          FROM v JOIN p ON v.run_id = p.run_id GROUP BY v.run_id, v.partition_id),
tot AS (SELECT run_id, sum(n_i) AS n, sum(h_i) AS h, count(*) AS k FROM parts GROUP BY run_id)
SELECT parts.run_id,
       sum((h_i - n_i * (h / n)) ^ 2 / (n_i * (h / n) * (1 - h / n))) AS chi2,
       any_value(k) - 1 AS df
FROM parts JOIN tot ON parts.run_id = tot.run_id
WHERE k >= 2 AND h > 0 AND h < n
GROUP BY parts.run_id
"""

WORKER_ESTIMATE_SUMMARY_SQL = f"""
WITH v AS ({VALID_TRIALS_SQL}), p AS ({RUN_PARAMS_SQL})
SELECT lower(trim(worker)) AS worker_key, count(*) AS n_trials,
       count(*) FILTER (WHERE x * x + y * y < p.radius * p.radius) AS n_hits,
       avg(p.scale * CASE WHEN x * x + y * y < p.radius * p.radius THEN 1.0 ELSE 0.0 END) AS estimate
FROM v JOIN p ON v.run_id = p.run_id GROUP BY lower(trim(worker))
"""

CONVERGENCE_CHECKPOINTS_SQL = f"""
WITH v AS ({VALID_TRIALS_SQL}), p AS ({RUN_PARAMS_SQL}),
c AS (SELECT p.run_id, p.scale, p.radius, (10::BIGINT ^ e)::BIGINT AS checkpoint
      FROM p, range(1, 19) t(e)
      WHERE p.requested_trials >= 10 AND (10::BIGINT ^ e) <= p.requested_trials),
a AS (SELECT c.run_id, c.checkpoint, c.scale,
             count(v.trial_id) AS n_trials,
             count(v.trial_id) FILTER (WHERE v.x * v.x + v.y * v.y < c.radius * c.radius) AS n_hits
      FROM c LEFT JOIN v ON v.run_id = c.run_id AND v.seq < c.checkpoint
      GROUP BY c.run_id, c.checkpoint, c.scale)
SELECT run_id, checkpoint, n_trials, n_hits,
       CASE WHEN n_trials > 0 THEN scale * n_hits / n_trials END AS estimate,
       abs(CASE WHEN n_trials > 0 THEN scale * n_hits / n_trials END - pi()) AS abs_error
FROM a
"""
