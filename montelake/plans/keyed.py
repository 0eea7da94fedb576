"""Keyed Monte Carlo simulations over the landed trial ids, and resampling.

The stand-in simulation gives every distinct trial_id a reproducible point
(keyed draws named ``x`` and ``y``, seed 42). Because a point depends only on
its key, results are identical at any partition count, and a prefix of the
ids in ascending order is a well-defined sample size. Prefixes are found with
global positions computed from range-partitioned, per-partition counts, never
with a window spanning the whole table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from montelake.functions.draws import keyed_uniform
from montelake.functions.geometry import squared_norm
from montelake.operators.ordering import running_totals, with_positions
from montelake.plans.estimates import PI, load, run_counts, run_estimates
from montelake.workspace import ship_package

SEED = 42


def keyed_points(trials: DataFrame, seed: int = SEED) -> DataFrame:
    """trial_id and hit for one keyed point per distinct trial_id (landed x, y ignored)."""
    ids = trials.select("trial_id").where(F.col("trial_id").isNotNull()).distinct()
    x, y = keyed_uniform("trial_id", "x", seed), keyed_uniform("trial_id", "y", seed)
    return ids.select("trial_id", (squared_norm(x, y) < 1.0).alias("hit"))


def _estimate_cols(n, h):
    p = h / n
    return [(F.lit(4.0) * h / n).alias("estimate"),
            (F.lit(4.0) * F.sqrt(p * (F.lit(1.0) - p) / n)).alias("se")]


def keyed_draw_partition_invariance(trials: DataFrame, partition_counts=(1, 7, 200)) -> DataFrame:
    """The keyed simulation run at several partition counts; every row agrees.

    The ids are physically repartitioned into each count, since the point is
    that the layout cannot change a keyed draw. The one-partition leg is one
    task by definition, so this check is meant for sample-sized inputs; the
    production jobs never narrow their parallelism.
    """
    # the distinct ids are read once per partition count: keep them instead of recomputing the dedup
    ids = (trials.select("trial_id").where(F.col("trial_id").isNotNull()).distinct()
           .persist(StorageLevel.MEMORY_AND_DISK))
    x, y = keyed_uniform("trial_id", "x", SEED), keyed_uniform("trial_id", "y", SEED)
    runs = []
    for p in partition_counts:
        laid = ids.repartition(int(p))
        agg = laid.agg(F.count(F.lit(1)).alias("n_trials"),
                       F.count_if(squared_norm(x, y) < 1.0).alias("n_hits"))
        runs.append(agg.select(F.lit(int(p)).alias("partitions"), "n_trials", "n_hits",
                               F.try_divide(F.lit(4.0) * F.col("n_hits"), F.col("n_trials")).alias("estimate")))
    out = runs[0]
    for r in runs[1:]:
        out = out.unionByName(r)
    return out


def keyed_draw_partition_invariance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed_draw_partition_invariance(load(spark, data_dir, "trials"))


def sample_size_sweep(trials: DataFrame, sizes=(1000, 10_000, 100_000, 1_000_000)) -> DataFrame:
    """Keyed estimate over the n smallest trial_ids for n = 1000, 10^4, ... below N, and N."""
    pts = with_positions(keyed_points(trials), ["trial_id"])
    aggs = [F.count(F.lit(1)).alias("N"), F.count_if("hit").alias("H")]
    for n in sizes:
        aggs.append(F.count_if(F.col("hit") & (F.col("position") < n)).alias(f"h{n}"))
    one = pts.agg(*aggs)
    rows = [F.struct(F.lit(n).cast("long").alias("n_trials"), F.col(f"h{n}").alias("n_hits"),
                     (F.lit(n) < F.col("N")).alias("keep")) for n in sizes]
    rows.append(F.struct(F.col("N").alias("n_trials"), F.col("H").alias("n_hits"),
                         (F.col("N") > 0).alias("keep")))
    flat = one.select(F.explode(F.array(*rows)).alias("r")).where("r.keep").select("r.n_trials", "r.n_hits")
    n, h = F.col("n_trials"), F.col("n_hits")
    est, se = _estimate_cols(n, h)
    return flat.select("n_trials", "n_hits", est, F.abs(F.lit(4.0) * h / n - F.lit(PI)).alias("abs_error"), se)


def sample_size_sweep_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_size_sweep(load(spark, data_dir, "trials"))


def iterative_precision_estimate(trials: DataFrame, batch: int = 100_000, target: float = 0.001) -> DataFrame:
    """Batches of keyed trials added in ascending trial_id order until the standard
    error reaches ``target``; one row per iteration performed."""
    pts = with_positions(keyed_points(trials), ["trial_id"])
    # one row per batch, read by several later steps: keep it rather than re-derive it from the trials
    per_batch = pts.groupBy((F.floor(F.col("position") / batch) + 1).cast("int").alias("iteration")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("hit").alias("h")).persist(StorageLevel.MEMORY_AND_DISK)
    cum = running_totals(per_batch, "iteration", ["n", "h"])
    n, h = F.col("cum_n"), F.col("cum_h")
    est, se = _estimate_cols(n, h)
    scored = cum.select("iteration", n.cast("long").alias("n_trials"), h.cast("long").alias("n_hits"), est, se)
    stop = scored.agg(F.coalesce(F.min(F.when(F.col("se") <= target, F.col("iteration"))),
                                 F.max("iteration")).alias("stop"))
    # ``stop`` is a global aggregate: exactly one row
    return scored.crossJoin(F.broadcast(stop)).where(F.col("iteration") <= F.col("stop")).drop("stop")


def iterative_precision_estimate_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return iterative_precision_estimate(load(spark, data_dir, "trials"))


def keyed_sample_estimate(trials: DataFrame, runs: DataFrame, fraction: float = 0.01) -> DataFrame:
    """Per run, the estimate from a reproducible keyed sample of its valid trials.

    The sample depends only on trial_id, so it is taken before deduplication
    and shrinks the shuffle by the sampling rate.
    """
    kept = trials.where(keyed_uniform("trial_id", "sample", SEED) < F.lit(fraction))
    agg = run_counts(kept, runs)
    return agg.select("run_id", F.col("n_trials").alias("n_sampled"), "n_hits",
                      (F.col("scale") * F.col("n_hits") / F.col("n_trials")).alias("estimate"))


def keyed_sample_estimate_query(spark: SparkSession, data_dir: str) -> DataFrame:
    trials, runs = load(spark, data_dir, "trials", "sim_runs")
    return keyed_sample_estimate(trials, runs)


def bootstrap_intervals(estimates: DataFrame, resamples: int = 2000, level: float = 0.95,
                        seed: int = SEED) -> DataFrame:
    """Percentile bootstrap interval of each run's estimate.

    A run's estimate depends on its trials only through (n_trials, n_hits):
    resampling its n trials with replacement gives a hit count distributed
    exactly as Binomial(n, n_hits / n). Each replicate is therefore drawn
    from that distribution per run, seeded by run id, which is the same
    bootstrap distribution without materializing ``resamples`` copies of the
    trials. The per-run table is processed partition by partition.
    """
    ship_package(estimates.sparkSession)
    lo_q, hi_q = (1.0 - level) / 2.0, 1.0 - (1.0 - level) / 2.0

    def intervals(batches):
        for pdf in batches:
            lows, highs = [], []
            for run_id, n, h, s in zip(pdf["run_id"], pdf["n_trials"], pdf["n_hits"], pdf["scale"]):
                rng = np.random.default_rng([seed, int(run_id) & 0xFFFFFFFF, int(run_id) >> 32 & 0xFFFFFFFF])
                draws = s * rng.binomial(int(n), h / n, size=resamples) / n
                lo, hi = np.quantile(draws, [lo_q, hi_q])
                lows.append(float(lo))
                highs.append(float(hi))
            yield pd.DataFrame({
                "run_id": pdf["run_id"], "n_trials": pdf["n_trials"], "pi_estimate": pdf["pi_estimate"],
                "ci_low": lows, "ci_high": highs, "n_resamples": resamples,
            })

    schema = ("run_id long, n_trials long, pi_estimate double, ci_low double, ci_high double, "
              "n_resamples int")
    return estimates.select("run_id", "n_trials", "n_hits", "scale", "pi_estimate").mapInPandas(
        intervals, schema)


def bootstrap_run_ci_query(spark: SparkSession, data_dir: str) -> DataFrame:
    trials, runs = load(spark, data_dir, "trials", "sim_runs")
    return bootstrap_intervals(run_estimates(trials, runs))


def _keyed_draw_sql(name: str, key: str) -> str:
    return f"(('0x' || substr(md5('42:{name}:' || CAST({key} AS VARCHAR)), 1, 13))::BIGINT / 4503599627370496.0)"


_KEYED_POINTS_SQL = f"""
SELECT trial_id, {_keyed_draw_sql('x', 'trial_id')} AS x, {_keyed_draw_sql('y', 'trial_id')} AS y
FROM (SELECT DISTINCT trial_id FROM trials WHERE trial_id IS NOT NULL)
"""

KEYED_DRAW_PARTITION_INVARIANCE_SQL = f"""
WITH p AS ({_KEYED_POINTS_SQL}),
a AS (SELECT count(*) AS n_trials, count(*) FILTER (WHERE x * x + y * y < 1) AS n_hits FROM p)
SELECT parts.partitions, n_trials, n_hits, CASE WHEN n_trials > 0 THEN 4.0 * n_hits / n_trials END AS estimate
FROM a, (VALUES (1), (7), (200)) parts(partitions)
"""

SAMPLE_SIZE_SWEEP_SQL = f"""
WITH p AS (SELECT *, row_number() OVER (ORDER BY trial_id) AS rn, x * x + y * y < 1 AS hit FROM ({_KEYED_POINTS_SQL})),
t AS (SELECT count(*) AS big_n FROM p),
sizes AS (SELECT s AS n FROM (VALUES (1000), (10000), (100000), (1000000)) v(s), t WHERE s < big_n
          UNION SELECT big_n FROM t WHERE big_n > 0),
h AS (SELECT sizes.n, count(*) FILTER (WHERE p.hit) AS n_hits FROM sizes JOIN p ON p.rn <= sizes.n GROUP BY sizes.n)
SELECT n::BIGINT AS n_trials, n_hits, 4.0 * n_hits / n AS estimate, abs(4.0 * n_hits / n - pi()) AS abs_error,
       4.0 * sqrt((n_hits / n) * (1 - n_hits / n) / n) AS se
FROM h
"""

ITERATIVE_PRECISION_ESTIMATE_SQL = f"""
WITH p AS (SELECT ((row_number() OVER (ORDER BY trial_id) - 1) // 100000 + 1)::INT AS iteration,
                  x * x + y * y < 1 AS hit FROM ({_KEYED_POINTS_SQL})),
b AS (SELECT iteration, count(*) AS n, count(*) FILTER (WHERE hit) AS h FROM p GROUP BY iteration),
c AS (SELECT iteration, sum(n) OVER (ORDER BY iteration) AS n_trials, sum(h) OVER (ORDER BY iteration) AS n_hits FROM b),
s AS (SELECT iteration, n_trials::BIGINT AS n_trials, n_hits::BIGINT AS n_hits, 4.0 * n_hits / n_trials AS estimate,
             4.0 * sqrt((n_hits / n_trials) * (1 - n_hits / n_trials) / n_trials) AS se FROM c),
stop AS (SELECT coalesce(min(iteration) FILTER (WHERE se <= 0.001), max(iteration)) AS stop FROM s)
SELECT s.* FROM s, stop WHERE s.iteration <= stop.stop
"""

KEYED_SAMPLE_ESTIMATE_SQL = """
WITH v AS (SELECT DISTINCT trial_id, run_id, x, y FROM trials
           WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)
             AND x >= 0 AND x < 1 AND y >= 0 AND y < 1
             AND (('0x' || substr(md5('42:sample:' || CAST(trial_id AS VARCHAR)), 1, 13))::BIGINT
                  / 4503599627370496.0) < 0.01),
p AS (SELECT run_id, coalesce(radius, 1.0) AS r,
             coalesce(scale, 4.0 / (coalesce(radius, 1.0) * coalesce(radius, 1.0))) AS s FROM sim_runs)
SELECT v.run_id, count(*) AS n_sampled, count(*) FILTER (WHERE x * x + y * y < r * r) AS n_hits,
       any_value(s) * count(*) FILTER (WHERE x * x + y * y < r * r) / count(*) AS estimate
FROM v JOIN p ON v.run_id = p.run_id GROUP BY v.run_id
"""
