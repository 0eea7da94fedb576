"""Jobs that keep what earlier runs stored: daily totals, user summaries, changed rows, submitted stages."""

import datetime as dt
import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from montelake.plans import activity, capacity, incremental, layout, samples
from montelake.plans.estimates import load, run_estimates
from montelake.sources.tables import Table, read_table

ROOT = Path(__file__).resolve().parent.parent


def submit(*arguments):
    """The job as an application of its own."""
    env = os.environ | {"PYTHONPATH": str(ROOT), "PYSPARK_SUBMIT_ARGS": "--master local[2] pyspark-shell"}
    return subprocess.run([sys.executable, "-m", "montelake", *arguments], capture_output=True, text=True, env=env)


def test_stages_run_as_applications_of_their_own(spark, sf0001, tmp_path):
    bronze, silver, conns = f"{tmp_path}/bronze/orders", f"{tmp_path}/silver/orders", f"{sf0001}/conn_settings.parquet"
    refine = ["refine", "--bronze", bronze, "--silver", silver, "--as-of", "2026-03-05", "--connections", conns]
    early = submit(*refine)
    assert early.returncode and "no table at" in early.stderr and not os.path.exists(silver)
    runs = [submit("land", "--source", f"{sf0001}/orders.parquet", "--bronze", bronze, "--connections", conns), submit(*refine), submit(*refine)]
    assert [run.returncode for run in runs] == [0, 0, 0], runs[-1].stderr
    orders = spark.read.parquet(f"{sf0001}/orders.parquet").withColumn("processing_date", F.lit("2026-03-05").cast("date"))
    stored = read_table(spark, Table(silver))
    assert stored.count() == orders.count() and not stored.exceptAll(orders).count()
    # without the PostgreSQL driver the third application must fail, and name no password
    publish = submit("publish", "--silver", silver, "--table", "serving.orders", "--connections", conns)
    assert publish.returncode and "JDBC driver" in publish.stderr
    secrets = [r.password for r in spark.read.parquet(conns).where("length(password) > 0").collect()]
    assert secrets and not any(s in run.stdout + run.stderr for s in secrets for run in [early, *runs, publish])


def test_daily_totals_follow_new_trials_only(spark, sf0001, tmp_path):
    trials, runs = load(spark, sf0001, "trials", "sim_runs")
    store = str(tmp_path / "totals")
    days = sorted(r.day for r in trials.select(incremental.utc_date("arrived_at").alias("day")).distinct().collect())
    for day in days[:4]:
        incremental.refresh_day(trials, runs, store, day)
    before = sorted(map(tuple, incremental.daily_estimates(spark, store).collect()))
    incremental.refresh_day(trials, runs, store, days[2])
    assert sorted(map(tuple, incremental.daily_estimates(spark, store).collect())) == before

    arrived = trials.where(F.col("arrived_at") < F.lit(dt.datetime.combine(days[3] + dt.timedelta(days=1), dt.time(), dt.timezone.utc)))
    last = {r.run_id: (r.n_trials, r.n_hits, r.pi_estimate) for r in incremental.daily_estimates(spark, store).orderBy("arrival_date").collect()}
    assert last == {r.run_id: (r.n_trials, r.n_hits, r.pi_estimate) for r in run_estimates(arrived, runs).collect()}

    plan = incremental.arrived_on(trials, days[3])._jdf.queryExecution().executedPlan().toString()
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "GreaterThanOrEqual(arrived_at" in pushed and "LessThan(arrived_at" in pushed


def test_user_summaries_answer_any_range(spark, tmp_path):
    # made-up events: users return on later days, repeat themselves, and may be unknown
    day = lambda n: dt.datetime(2026, 1, 1) + dt.timedelta(days=n, hours=5)
    events = [(day(0), u) for u in range(3000)] + [(day(2), u) for u in range(2000, 5000)] * 2 + [(day(40), None), (None, 1)]
    summaries = Table(str(tmp_path / "users"))
    activity.store_day_summaries(spark.createDataFrame(events, "ts timestamp_ntz, user_id long"), summaries)
    files = {f: f.stat().st_mtime_ns for f in Path(summaries.path).glob("day=*/*.parquet")}
    activity.store_day_summaries(spark.createDataFrame([(day(3), 9999)], "ts timestamp_ntz, user_id long"), summaries)
    assert files.items() <= {f: f.stat().st_mtime_ns for f in Path(summaries.path).glob("day=*/*.parquet")}.items()
    stored = read_table(spark, summaries)
    found = {str(r.day): (r.users_1d, r.users_7d, r.users_28d) for r in activity.rolling_users(stored).collect()}
    wanted = {"2026-01-01": (3000, 3000, 3000), "2026-01-03": (3000, 5000, 5000), "2026-01-04": (1, 5001, 5001), "2026-02-10": (0, 0, 0)}
    assert found.keys() == wanted.keys()
    assert all(abs(a - b) <= 0.05 * b for d in wanted for a, b in zip(found[d], wanted[d]))
    assert abs(activity.users_between(stored, "2026-01-02", "2026-01-09").first().users - 3001) < 150
    assert activity.users_between(stored, "2027-01-02", "2027-01-09").first().users == 0


def test_sample_sizes_subsets_and_totals(spark):
    # made-up weights: one group holds most rows, and some weights can't be drawn by
    rows = [(i, "big" if i % 10 else None, float(1 + i % 97)) for i in range(5000)] + [(6000, "small", 5.0), (6001, "small", -1.0), (6002, "small", None)]
    df = spark.createDataFrame(rows, "id long, kind string, w double")
    draw = lambda k, seed=42, n=4: samples.weighted_sample(df.repartition(n), k, "kind", "w", "id", seed).collect()
    some, more = draw(20), draw(50, n=9)
    assert len(some) == 41 and len(more) == 101 and {r.id for r in some} < {r.id for r in more}
    total = sum(w for _, _, w in rows if w and w > 0)
    estimates = [sum(r.estimated_weight for r in draw(200, seed)) for seed in range(12)]
    assert abs(sum(estimates) / len(estimates) / total - 1) < 0.03


def test_two_way_layout_skips_files_and_keeps_rows(spark, sf0001, sf001, tmp_path):
    found = layout.lineitem_two_way_layout_query(spark, sf001).toPandas()
    assert found.files_total.min() >= 64
    for _, part in found.groupby("filter_column"):
        assert (part.n_files / part.files_total - part.n_items / part.n_items.sum()).mean() <= 0.25
    items, table = load(spark, sf0001, "lineitem"), Table(str(tmp_path / "items"))
    for _ in range(2):
        layout.store_interleaved(items, table, ["l_suppkey", "l_shipdate"], 70)
    stored = read_table(spark, table)
    assert stored.count() == items.count() and not stored.exceptAll(items).count()
    sizes = [r["count"] for r in stored.groupBy(F.col("_metadata.file_path")).count().collect()]
    assert len(sizes) >= 64 and max(sizes) <= items.count() / 20


@pytest.mark.parametrize("query", [activity.active_users_rolling_query, layout.lineitem_two_way_layout_query])
def test_reports_on_empty_tables(spark, sf0001, tmp_path, query):
    for name in ("events", "lineitem"):
        load(spark, sf0001, name).limit(0).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []


def test_core_shortages_of_overlapping_tries(spark):
    tries = [(0, 10, 6), (4, 8, 4), (8, 12, 4), (12, 15, 9), (20, 21, 8), (30, 30, 64), (31, None, 64)]
    attempts = spark.createDataFrame(tries, "s long, e long, total_executor_cores int").selectExpr(
        "timestamp_seconds(s) start_date", "timestamp_seconds(e) end_date", "total_executor_cores")
    found = capacity.core_shortage_periods(attempts).selectExpr(
        "unix_seconds(started_at)", "unix_seconds(ended_at)", "peak_cores", "n_tries", "missing_core_seconds").collect()
    assert sorted(map(tuple, found)) == [(4, 10, 10, 3, 12.0), (12, 15, 9, 1, 3.0)]
