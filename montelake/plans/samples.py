"""Statistics of orders and their items that respect how the rows belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from montelake.functions.draws import keyed_uniform
from montelake.plans.estimates import load
from montelake.plans.table_jobs import _keyed_sql


def clustered_share(clusters: DataFrame, group: str) -> DataFrame:
    """Share of hits per ``group`` with a standard error that leaves out one cluster at a time.

    ``clusters`` has a row per cluster: ``group``, ``n`` rows and ``hits``. Clusters with equal counts
    leave the same share behind, so they are counted first and only the few different pairs are worked on. The error and the
    interval of a single cluster are null.
    """
    alike = clusters.groupBy(group, "n", "hits").agg(F.count("*").alias("clusters"))
    every = Window.partitionBy(group)
    count = F.sum("clusters").over(every)
    without = F.try_divide(F.sum(F.col("hits") * F.col("clusters")).over(every) - F.col("hits"),
                           F.sum(F.col("n") * F.col("clusters")).over(every) - F.col("n"))
    left = alike.withColumns({"n_clusters": count, "without": without})
    left = left.withColumn("away", F.col("without") - F.sum(F.col("without") * F.col("clusters")).over(every) / F.col("n_clusters"))
    summed = left.groupBy(group).agg(
        F.sum("clusters").alias("n_clusters"), F.sum(F.col("n") * F.col("clusters")).alias("n_rows"),
        F.sum(F.col("hits") * F.col("clusters")).alias("n_hits"), F.sum(F.col("away") * F.col("away") * F.col("clusters")).alias("squares"))
    n = F.col("n_clusters")
    se = F.when(n > 1, F.sqrt((n - 1) / n * F.col("squares")))
    share = F.col("n_hits") / F.col("n_rows")
    return summed.select(group, "n_clusters", "n_rows", share.alias("share"), se.alias("se"),
                         (share - 1.96 * se).alias("ci_low"), (share + 1.96 * se).alias("ci_high"))


def return_share_intervals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of returned line items per order priority, with intervals that allow for orders returned as a whole."""
    items, orders = load(spark, data_dir, "lineitem", "orders")
    per_order = items.groupBy("l_orderkey").agg(
        F.count("*").alias("n"), F.count_if(F.col("l_returnflag") == "R").alias("hits"))
    known = orders.select(F.col("o_orderkey").alias("l_orderkey"), "o_orderpriority")
    return clustered_share(per_order.join(known, "l_orderkey", "left"), "o_orderpriority").withColumnsRenamed(
        {"n_clusters": "n_orders", "n_rows": "n_items"})


RETURN_SHARE_INTERVALS_SQL = """
WITH o AS (SELECT l_orderkey, count(*) AS n, count(*) FILTER (WHERE l_returnflag = 'R') AS h FROM lineitem GROUP BY 1),
g AS (SELECT o_orderpriority, n, h, sum(n) OVER w AS items, sum(h) OVER w AS hits, count(*) OVER w AS orders
      FROM o LEFT JOIN orders ON o_orderkey = l_orderkey WINDOW w AS (PARTITION BY o_orderpriority)),
t AS (SELECT *, CASE WHEN orders > 1 THEN (hits - h) / (items - n) END AS without FROM g),
s AS (SELECT o_orderpriority, count(*) AS n_orders, CAST(sum(n) AS BIGINT) AS n_items, sum(h) / sum(n) AS share,
             CASE WHEN count(*) > 1 THEN sqrt((count(*) - 1) * var_pop(without)) END AS se FROM t GROUP BY 1)
SELECT *, share - 1.96 * se AS ci_low, share + 1.96 * se AS ci_high FROM s
"""


def weighted_sample(df: DataFrame, k: int, group: str, weight: str, key: str, seed: int = 42) -> DataFrame:
    """``k`` rows of each ``group``, drawn with chances that follow ``weight``, with ``estimated_weight``.

    A row ranks by its keyed draw divided by its weight, and the first ``k`` are taken; all of them where there are fewer.
    That depends on the keys alone, so partitioning doesn't matter and a smaller sample is part of a larger one. The
    sum of ``estimated_weight`` estimates the total weight without bias. Only rows whose weight is a positive finite
    number take part. Tasks keep ``k + 1`` rows of a group before any is shuffled, so a large group stays cheap.
    """
    w = F.col(weight).cast("double")
    rated = df.where((w > 0) & ~F.isnan(w) & (w < float("inf"))).withColumn("_rating", keyed_uniform(key, "sample", seed) / w)
    ranked = rated.withColumn("_rank", F.row_number().over(Window.partitionBy(group).orderBy("_rating", key))).where(F.col("_rank") <= k + 1)
    next_rating = F.max(F.when(F.col("_rank") == k + 1, F.col("_rating"))).over(Window.partitionBy(group))
    estimate = F.greatest(w, F.try_divide(F.lit(1.0), next_rating))
    return ranked.withColumn("estimated_weight", estimate).where(F.col("_rank") <= k).drop("_rating", "_rank")


def order_audit_sample_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """A hundred orders per status to audit, expensive ones more likely, from which total value can be estimated."""
    drawn = weighted_sample(load(spark, data_dir, "orders"), 100, "o_orderstatus", "o_totalprice", "o_orderkey")
    return drawn.select("o_orderkey", "o_orderstatus", "o_totalprice", F.col("estimated_weight").alias("estimated_value"))


ORDER_AUDIT_SAMPLE_SQL = f"""
WITH r AS (SELECT *, {_keyed_sql('sample', 'o_orderkey')} / o_totalprice AS q FROM orders
           WHERE o_totalprice > 0 AND isfinite(o_totalprice)),
n AS (SELECT *, row_number() OVER (PARTITION BY o_orderstatus ORDER BY q, o_orderkey) AS i FROM r),
m AS (SELECT *, max(q) FILTER (WHERE i = 101) OVER (PARTITION BY o_orderstatus) AS following FROM n WHERE i <= 101)
SELECT o_orderkey, o_orderstatus, o_totalprice, greatest(o_totalprice, 1 / following) AS estimated_value FROM m WHERE i <= 100
"""
