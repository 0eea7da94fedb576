"""Exact nearest-rank quantiles with bounded memory per group.

``percentile_disc`` keeps every distinct value of a group in one buffer, which
does not survive a group holding a third of a large table. Here an approximate
pass (``percentile_approx``, a mergeable sketch with partial aggregation)
brackets each requested rank between two probe values; a second pass counts
the rows below the lower probe and keeps only the thin band of distinct values
between the probes, whose size is about ``4 n / accuracy`` per group. The
answer is the smallest band value whose running count reaches the exact rank
``ceil(q * n)``.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from montelake.operators.joins import join_lookup


def _exact_rank(n, q: float):
    """``ceil(q * n)`` in integer arithmetic, free of rounding in ``q * n``."""
    frac = Fraction(str(q))
    num, den = frac.numerator, frac.denominator
    return F.floor((n * F.lit(num) + F.lit(den - 1)) / F.lit(den)).cast("long")


def nearest_rank_quantiles(df: DataFrame, group_by: list[str], value: str,
                           quantiles: dict[str, float], accuracy: int = 10_000) -> DataFrame:
    """One row per group: ``n`` and one column per named quantile.

    The q-quantile is the value at 1-based position ``ceil(q * n)`` of the
    group's non-null values sorted ascending.
    """
    names = list(quantiles)
    eps = 3.0 / accuracy
    probes = []
    for q in quantiles.values():
        probes += [max(q - eps, 0.0), min(q + eps, 1.0)]
    base = df.select(*group_by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    # one small row per group, read by the size check and twice by the plan: keep it
    stats = base.groupBy(*group_by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", probes, accuracy).alias("_p"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    joined = join_lookup(base, stats, group_by)
    below = joined.groupBy(*group_by).agg(
        *[F.count_if(F.col("_v") < F.col("_p")[2 * i]).alias(f"_below{i}") for i in range(len(names))]
    )
    in_band = F.array(*[
        F.when((F.col("_v") >= F.col("_p")[2 * i]) & (F.col("_v") <= F.col("_p")[2 * i + 1]), F.lit(i))
        for i in range(len(names))
    ])
    band = (joined.select(*group_by, "_v", F.explode(in_band).alias("_qi"))
            .where(F.col("_qi").isNotNull())
            .groupBy(*group_by, "_qi", "_v").agg(F.count(F.lit(1)).alias("_c")))
    w = (Window.partitionBy(*group_by, "_qi").orderBy("_v")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    band = band.withColumn("_cum", F.sum("_c").over(w))
    need = stats.join(below, group_by).select(
        *group_by, "n",
        *[(_exact_rank(F.col("n"), quantiles[nm]) - F.col(f"_below{i}")).alias(f"_need{i}")
          for i, nm in enumerate(names)],
    )
    picked = join_lookup(band, need, group_by).groupBy(*group_by).agg(*[
        F.min(F.when((F.col("_qi") == i) & (F.col("_cum") >= F.col(f"_need{i}")), F.col("_v"))).alias(nm)
        for i, nm in enumerate(names)
    ])
    return need.select(*group_by, "n").join(picked, group_by, "left")
