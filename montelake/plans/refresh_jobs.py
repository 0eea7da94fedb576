"""End-to-end refresh jobs over the simulation and order tables.

Each job builds its lake under the cluster's shared scratch location (one
fresh root per call, kept after the call so the returned lazy DataFrames stay
readable) and publishes to the serving database named by the ``serving_db``
connection record. These jobs ask for an in-process stand-in where that database's
JDBC driver is missing; it is only given in local mode, since on a cluster every
executor would have a database of its own. Otherwise a missing driver is an error.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from montelake.functions.draws import keyed_uniform
from montelake.functions.geometry import squared_norm
from montelake.operators.aggregates import estimate_proportion
from montelake.plans.estimates import RUN_ESTIMATES_SQL, load, run_estimates
from montelake.plans.stages import (
    RefreshTargets, StageFailed, land, publish, refine, refresh, resume_refresh,
)
from montelake.sources.jdbc import JdbcTarget, derby_memory_target, postgres_url, read_jdbc
from montelake.sources.rows import expand_ranges, from_rows
from montelake.sources.schemas import PI_ESTIMATE_SCHEMA
from montelake.sources.tables import Lake, read_table
from montelake.workspace import scratch_path

ESTIMATES_AS_OF = "2026-03-05"
RETURN_SHARE_AS_OF = "2025-06-01"
SERVING_TABLE = "serving.run_estimates"


def scratch_lake(spark: SparkSession, label: str, fmt: str = "parquet") -> Lake:
    root = scratch_path(spark, label)
    return Lake({layer: f"{root}/{layer}" for layer in ("bronze", "silver", "gold")}, fmt)


def _driver_available(spark: SparkSession, driver: str) -> bool:
    try:
        spark.sparkContext._jvm.java.lang.Class.forName(driver)
        return True
    except Exception:  # py4j raises when the class is not on the classpath
        return False


def serving_target(spark: SparkSession, conns: DataFrame, table: str = SERVING_TABLE,
                   conn_id: str = "serving_db", stand_in: bool = False) -> JdbcTarget:
    """The serving database target described by the connection record ``conn_id``.

    Only this one small record is read on the driver. A missing JDBC driver raises, unless
    ``stand_in`` asks for an in-process database and Spark runs in local mode.
    """
    rec = conns.where(F.col("conn_id") == conn_id).select(
        "host", "port", "db_name", "login", "password").first()
    if rec is None:
        raise KeyError(f"no connection record {conn_id!r}")
    driver = "org.postgresql.Driver"
    if _driver_available(spark, driver):
        return JdbcTarget(url=postgres_url(rec["host"].strip().lower(), rec["port"], rec["db_name"]),
                          table=table, driver=driver, user=rec["login"], password=rec["password"])
    if not stand_in:
        raise RuntimeError(f"the JDBC driver {driver} is not installed")
    local = local_target(spark, table)
    return JdbcTarget(url=local.url, table=table, driver=local.driver, user=rec["login"], password=rec["password"])


def local_target(spark: SparkSession, table: str) -> JdbcTarget:
    """A fresh in-process database, for local mode alone."""
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("an in-process serving database needs local mode; install the JDBC driver")
    return derby_memory_target(f"serving_{uuid.uuid4().hex[:10]}", table)


def _estimate_targets(spark: SparkSession, data_dir: str, label: str, serve: bool = True) -> tuple[RefreshTargets, Callable]:
    """``serve``: whether the job publishes, which is all that needs connection settings."""
    trials, runs = load(spark, data_dir, "trials", "sim_runs")
    serving = serving_target(spark, load(spark, data_dir, "conn_settings"), stand_in=True) if serve else None
    lake = scratch_lake(spark, label)
    targets = RefreshTargets(lake.table("bronze", "run_estimates"), lake.table("silver", "run_estimates"), serving)
    return targets, (lambda: run_estimates(trials, runs))


def run_estimates_bronze_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run's estimate from its landed draws, stored as the bronze table and read back."""
    targets, compute = _estimate_targets(spark, data_dir, "run-estimates", serve=False)
    land(compute(), targets.bronze)
    return read_table(spark, targets.bronze)


def silver_refine_estimates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze run estimates stamped with the processing date in silver, read back."""
    targets, compute = _estimate_targets(spark, data_dir, "silver-estimates", serve=False)
    land(compute(), targets.bronze)
    refine(spark, targets.bronze, targets.silver, as_of=ESTIMATES_AS_OF)
    return read_table(spark, targets.silver)


def publish_serving_jdbc_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored silver estimates copied into the serving table, read back from the database."""
    targets, compute = _estimate_targets(spark, data_dir, "publish-estimates")
    land(compute(), targets.bronze)
    refine(spark, targets.bronze, targets.silver, as_of=ESTIMATES_AS_OF)
    publish(spark, targets.silver, targets.serving)
    return read_jdbc(spark, targets.serving)


def full_refresh_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run estimates carried through bronze, silver and serving, served rows read back."""
    targets, compute = _estimate_targets(spark, data_dir, "full-refresh")
    return refresh(spark, compute, targets, as_of=ESTIMATES_AS_OF)


def refresh_resume_after_failure_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """A refresh stopped at the refine stage by a bad processing date, then resumed.

    The first refresh lands bronze and fails to refine twice; the restart
    detects the stored bronze, does not recompute it, and finishes silver and
    serving.
    """
    targets, compute = _estimate_targets(spark, data_dir, "resume-refresh")
    try:
        refresh(spark, compute, targets, as_of="not a date")
    except StageFailed as failed:
        if failed.stage != "refine_silver":
            raise

    def no_recompute():
        raise RuntimeError("bronze is stored; a resumed refresh must not recompute it")

    return resume_refresh(spark, no_recompute, targets, as_of=ESTIMATES_AS_OF)


def lineitem_return_share_refresh(spark: SparkSession, data_dir: str, as_of=RETURN_SHARE_AS_OF,
                                  serving: JdbcTarget | None = None) -> DataFrame:
    """Share of returned line items, landed, stamped, published to ``serving`` and served back.

    Without ``serving`` it goes to an in-process database, in local mode alone.
    """
    lineitem = load(spark, data_dir, "lineitem")
    lake = scratch_lake(spark, "return-share")
    targets = RefreshTargets(lake.table("bronze", "return_share"), lake.table("silver", "return_share"),
                             serving or local_target(spark, "serving.return_share"))

    def compute():
        return estimate_proportion(lineitem, F.col("l_returnflag") == "R", scale=1.0)

    return refresh(spark, compute, targets, as_of=as_of)


SILVER_REFINE_ESTIMATES_SQL = f"""
SELECT *, DATE '{ESTIMATES_AS_OF}' AS processing_date FROM ({RUN_ESTIMATES_SQL})
"""

LINEITEM_RETURN_SHARE_REFRESH_SQL = """
SELECT count(*) AS n_rows, count(*) FILTER (WHERE l_returnflag = 'R') AS n_hits,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE l_returnflag = 'R')) / count(*) END AS estimate,
       DATE '2025-06-01' AS processing_date
FROM lineitem
"""


def simulate_pi(runs: DataFrame, run_id: int) -> DataFrame:
    """Monte Carlo pi estimate for one run request: draw its n points, count
    those strictly inside the circle of its radius, scale the hit share.

    Seeded requests draw keyed, reproducible points (key: the trial index,
    seed: the request's seed); unseeded ones draw fresh random points. The n
    indexes are generated in chunks spread over the cluster, and only counts
    leave the executors.
    """
    r = F.coalesce(F.col("radius"), F.lit(1.0))
    req = runs.where(F.col("run_id") == run_id).select(
        "run_id", "requested_trials", "seed", r.alias("r"),
        F.coalesce(F.col("scale"), F.try_divide(F.lit(4.0), r * r)).alias("s"),
    )
    points = expand_ranges(req, "requested_trials", ["run_id", "seed", "r", "s"])
    seeded = F.col("seed").isNotNull()
    x = F.when(seeded, keyed_uniform("seq", "x", F.col("seed"))).otherwise(F.rand())
    y = F.when(seeded, keyed_uniform("seq", "y", F.col("seed"))).otherwise(F.rand())
    drawn = points.select("s", "r", x.alias("x"), y.alias("y"))
    agg = drawn.groupBy("s").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(squared_norm("x", "y") < F.col("r") * F.col("r")).alias("hits"),
    )
    return agg.select((F.col("s") * F.col("hits") / F.col("n")).alias("pi_estimate"), "n")


def bronze_pi_simulation(spark: SparkSession, runs: DataFrame, run_id: int, bronze) -> DataFrame:
    """Simulate one run request and overwrite ``bronze`` with its single estimate.

    A request for no trials fails before anything is written. The stored row
    is built under the declared non-null double schema.
    """
    row = simulate_pi(runs, run_id).first()
    if row is None or not row["n"]:
        raise ValueError(f"run {run_id} requests no trials; nothing written")
    df = from_rows(spark, [(float(row["pi_estimate"]),)], PI_ESTIMATE_SCHEMA)
    land(df, bronze)
    return read_table(spark, bronze)


def bronze_pi_simulation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest valid run request simulated and landed; the stored row read back."""
    runs = load(spark, data_dir, "sim_runs")
    pick = (runs.where(F.col("requested_trials") > 0)
            .orderBy(F.col("requested_trials").desc(), F.col("run_id")).select("run_id").first())
    lake = scratch_lake(spark, "pi-simulation")
    return bronze_pi_simulation(spark, runs, pick["run_id"], lake.table("bronze", "pi_estimate"))


def pi_tolerance(n: int, radius: float = 1.0, scale: float | None = None, sigmas: float = 5.0) -> float:
    """Allowed distance of a simulated estimate from its expectation: ``sigmas`` standard errors."""
    s = scale if scale is not None else 4.0 / (radius * radius)
    p = math.pi * radius * radius / 4.0
    return sigmas * s * math.sqrt(p * (1.0 - p) / n)
