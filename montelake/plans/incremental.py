"""Run estimates brought up to date day by day.

Every batch takes in the trials that arrived on one UTC day and stores the totals of all runs up to that
day, as a table of its own. The next batch starts from those totals, so its cost follows the new trials and not the
history. Copies of a trial carry the same arrival time, so they always meet within one batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from montelake.functions.dates import utc_date
from montelake.plans.estimates import flagged_trials, load, run_parameters
from montelake.sources.tables import Table, _fs_and_path, overwrite_table, read_table
from montelake.workspace import scratch_path

_PREFIX = "arrival_date="
_TOTALS = "run_id long, new_trials long, n_trials long, n_hits long, pi_estimate double"


def stored_days(spark: SparkSession, store: str) -> list[dt.date]:
    """Days whose totals are stored, in order."""
    fs, folder = _fs_and_path(spark, store)
    names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(dt.date.fromisoformat(name.removeprefix(_PREFIX)) for name in names if name.startswith(_PREFIX))


def arrived_on(trials: DataFrame, day: dt.date) -> DataFrame:
    """Trials that arrived on a UTC day; the range reaches the file scan."""
    start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    return trials.where((F.col("arrived_at") >= F.lit(start)) & (F.col("arrived_at") < F.lit(start + dt.timedelta(days=1))))


def refresh_day(trials: DataFrame, runs: DataFrame, store: str, day: dt.date) -> Table:
    """Take in the trials that arrived on ``day`` and store every known run's totals up to then.

    Repeating a day replaces its totals with the same ones. After trials were added to an earlier day,
    that day and all later ones are to be repeated, in order.
    """
    spark = trials.sparkSession
    new = flagged_trials(arrived_on(trials, day), runs).groupBy("run_id").agg(
        F.count("*").alias("new_trials"), F.count_if("hit").alias("new_hits"))
    earlier = [d for d in stored_days(spark, store) if d < day]
    if earlier:
        before = read_table(spark, Table(f"{store}/{_PREFIX}{earlier[-1]}")).select("run_id", "n_trials", "n_hits")
    else:
        before = spark.createDataFrame([], "run_id long, n_trials long, n_hits long")
    zero = F.lit(0).cast("long")
    totals = new.join(before, "run_id", "full").select(
        "run_id", F.coalesce("new_trials", zero).alias("new_trials"),
        (F.coalesce("n_trials", zero) + F.coalesce("new_trials", zero)).alias("n_trials"),
        (F.coalesce("n_hits", zero) + F.coalesce("new_hits", zero)).alias("n_hits"))
    estimates = totals.join(run_parameters(runs), "run_id").select(
        *totals.columns, (F.col("scale") * F.col("n_hits") / F.col("n_trials")).alias("pi_estimate"))
    return overwrite_table(estimates.coalesce(1), Table(f"{store}/{_PREFIX}{day}"))


def daily_estimates(spark: SparkSession, store: str) -> DataFrame:
    """One row per run and arrival date that brought it valid trials, with its totals up to then."""
    days = stored_days(spark, store)
    if not days:
        return spark.createDataFrame([], _TOTALS).withColumn("arrival_date", F.lit(None).cast("date"))
    stored = spark.read.schema(f"{_TOTALS}, arrival_date date").option("basePath", store).parquet(*[f"{store}/{_PREFIX}{d}" for d in days])
    return stored.where("new_trials > 0")


def incremental_daily_refresh_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run's estimate after each day on which valid trials of it arrived."""
    trials, runs = load(spark, data_dir, "trials", "sim_runs")
    store = scratch_path(spark, "daily-totals")
    for row in trials.select(utc_date("arrived_at").alias("day")).where("day IS NOT NULL").distinct().orderBy("day").collect():
        refresh_day(trials, runs, store, row.day)
    return daily_estimates(spark, store).select("run_id", "arrival_date", "new_trials", "n_trials", "n_hits", "pi_estimate")


INCREMENTAL_DAILY_REFRESH_SQL = """
WITH t AS (SELECT DISTINCT trial_id, run_id, x, y, CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS arrival_date FROM trials
           WHERE x >= 0 AND x < 1 AND y >= 0 AND y < 1),
p AS (SELECT run_id, coalesce(radius, 1.0) AS r, coalesce(scale, 4 / (coalesce(radius, 1.0) * coalesce(radius, 1.0))) AS s FROM sim_runs),
d AS (SELECT run_id, arrival_date, s, count(*) AS new_trials, count(*) FILTER (WHERE x * x + y * y < r * r) AS hits
      FROM t JOIN p USING (run_id) GROUP BY ALL),
c AS (SELECT *, CAST(sum(new_trials) OVER w AS BIGINT) AS n_trials, CAST(sum(hits) OVER w AS BIGINT) AS n_hits
      FROM d WINDOW w AS (PARTITION BY run_id ORDER BY arrival_date))
SELECT run_id, arrival_date, new_trials, n_trials, n_hits, s * n_hits / n_trials AS pi_estimate FROM c
"""
