"""Times at which jobs together ask for more cores than the cluster has.

Demand only changes when a try starts or ends, so tries are folded into one row per such moment
and summed in time order. A period of shortage begins where demand crosses the capacity upwards;
numbering these crossings groups the moments by period, without comparing tries with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from montelake.operators.ordering import running_totals
from montelake.plans.estimates import load
from montelake.workspace import cut_lineage

CLUSTER_CORES = 8


def core_shortage_periods(attempts: DataFrame, capacity: int = CLUSTER_CORES) -> DataFrame:
    """One row per longest unbroken period in which demand exceeds ``capacity``.

    A try holds its cores from its start up to, but not including, its end. Tries without both
    times, with an end that is not after the start, or without cores are left out.
    """
    held = attempts.where("end_date > start_date AND total_executor_cores > 0")
    cores = F.col("total_executor_cores").cast("long")
    changes = held.select(F.explode(F.array(
        F.struct(F.unix_micros("start_date").alias("at"), cores.alias("cores"), F.lit(1).alias("tries"), F.lit(1).alias("started")),
        F.struct(F.unix_micros("end_date").alias("at"), (-cores).alias("cores"), F.lit(-1).alias("tries"), F.lit(0).alias("started")),
    )).alias("change")).select("change.*")
    moments = changes.groupBy("at").agg(*[F.sum(c).alias(c) for c in ("cores", "tries", "started")])
    demand = running_totals(moments, "at", ["cores", "tries"])

    before = F.greatest(F.col("cum_cores") - F.col("cores") - capacity, F.lit(0))
    crossed = demand.withColumn("missing", F.greatest(F.col("cum_cores") - capacity, F.lit(0))).withColumn("before", before)
    short = cut_lineage(crossed.where("missing > 0 OR before > 0")
                        .withColumn("opens", F.when(F.col("before") == 0, 1).otherwise(0)))
    periods = running_totals(short, "at", ["opens"])
    # tries that hold cores as the period opens, then those that start in it; none counts that starts as it ends
    tries = F.when(F.col("opens") == 1, F.col("cum_tries")).when(F.col("missing") > 0, F.col("started")).otherwise(0)
    # each core that is missing from one moment to another adds the later and takes away the earlier
    area = ((F.col("before") - F.col("missing")) * F.col("at").cast("decimal(20,0)")).cast("decimal(38,0)")
    return periods.groupBy("cum_opens").agg(
        F.timestamp_micros(F.min("at")).alias("started_at"), F.timestamp_micros(F.max("at")).alias("ended_at"),
        F.max(F.when(F.col("missing") > 0, F.col("cum_cores"))).alias("peak_cores"), F.sum(tries).alias("n_tries"),
        (F.sum(area).cast("double") / 1e6).alias("missing_core_seconds")).drop("cum_opens")


def core_shortage_periods_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which the orchestrator's tries asked for more than ``CLUSTER_CORES`` cores."""
    return core_shortage_periods(load(spark, data_dir, "task_attempts"))


CORE_SHORTAGE_PERIODS_SQL = """
WITH held AS (SELECT epoch_us(start_date) AS s, epoch_us(end_date) AS e, total_executor_cores AS cores
              FROM task_attempts WHERE end_date > start_date AND total_executor_cores > 0),
moments AS (SELECT s AS moment FROM held UNION SELECT e FROM held),
slices AS (SELECT moment, lead(moment) OVER (ORDER BY moment) AS next_moment FROM moments),
demand AS (SELECT moment, next_moment, sum(cores) AS cores
           FROM slices JOIN held ON s <= moment AND e > moment GROUP BY moment, next_moment),
short AS (SELECT *, CASE WHEN lag(next_moment) OVER (ORDER BY moment) = moment THEN 0 ELSE 1 END AS opens FROM demand WHERE cores > 8),
periods AS (SELECT min(moment) AS s, max(next_moment) AS e, max(cores) AS peak, sum((cores - 8) * (next_moment - moment)) / 1e6 AS missing
            FROM (SELECT *, sum(opens) OVER (ORDER BY moment) AS period FROM short) GROUP BY period)
SELECT make_timestamp(p.s) AS started_at, make_timestamp(p.e) AS ended_at, CAST(peak AS BIGINT) AS peak_cores,
       (SELECT count(*) FROM held h WHERE h.s < p.e AND h.e > p.s) AS n_tries, missing AS missing_core_seconds
FROM periods p
"""
