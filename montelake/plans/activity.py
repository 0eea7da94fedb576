"""Distinct users over any range of days, from small summaries stored once per day.

A summary is a HyperLogLog sketch of the day's users: a few KB however many there are. Sketches merge,
so a week or a month needs no event again, and a user active on several days still counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from montelake.plans.estimates import load
from montelake.sources.tables import Table, read_table
from montelake.workspace import scratch_path

#: Logarithm of the sketch size; the standard error is 0.8 %.
PRECISION = 14
PERIODS = {"users_1d": 1, "users_7d": 7, "users_28d": 28}


def store_day_summaries(events: DataFrame, summaries: Table) -> Table:
    """Store one summary per date in ``events``, replacing those of the same dates and no others.

    Give it whole days: a day's summary covers just the events in this call. Events without time belong to no day.
    """
    days = events.select(F.col("ts").cast("date").alias("day"), "user_id").where("day IS NOT NULL").groupBy("day").agg(
        F.hll_sketch_agg("user_id", PRECISION).alias("users"))
    days.write.format(summaries.fmt).mode("overwrite").partitionBy("day").option("partitionOverwriteMode", "dynamic").save(summaries.path)
    return summaries


def users_between(summaries: DataFrame, first, last) -> DataFrame:
    """Distinct users from ``first`` to ``last``, both included: one row with ``users``."""
    return (summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("users")), F.lit(0)).alias("users")))


def rolling_users(summaries: DataFrame) -> DataFrame:
    """Per stored day the distinct users of that day and of the 7 and 28 days ending with it."""
    longest = max(PERIODS.values())
    ends = summaries.select(F.col("day").alias("from_day"), "users", F.explode(F.sequence(F.lit(0), F.lit(longest - 1))).alias("age"))
    ends = ends.select(F.date_add("from_day", F.col("age")).alias("day"), "age", "users")
    counts = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("users")))).alias(name) for name, n in PERIODS.items()]
    return ends.groupBy("day").agg(F.min("age").alias("newest"), *counts).where("newest = 0").drop("newest")


def active_users_rolling_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and monthly active users from one stored summary per day."""
    summaries = store_day_summaries(load(spark, data_dir, "events"), Table(scratch_path(spark, "user-days")))
    stored = read_table(spark, summaries, "users binary, day date")
    return rolling_users(stored)
