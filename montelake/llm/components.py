"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from montelake.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that it is linked with, for every id in ``links``.

    ``links`` has the columns ``a`` and ``b``; direction, repeats and self-links don't matter.
    Each round takes the smallest label among the neighbours and then the label of that label,
    so paths shorten by half or more. Labels are stored every round.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near"))
                         .select("id", F.least("id", "near").alias("component")))
    while True:
        near = (both.join(labels, both.b == labels.id).groupBy("a").agg(F.min("component").alias("near")))
        hooked = labels.join(near, labels.id == near.a, "left").select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("hook"))
        far = labels.select(F.col("id").alias("hook"), F.col("component").alias("far"))
        after = stored(hooked.join(far, "hook").select("id", "old", F.least("hook", "far").alias("component")))
        changed = after.where("component < old").limit(1).count()
        labels = after.select("id", "component")
        if not changed:
            return labels
