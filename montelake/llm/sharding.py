"""A uniform random shuffle of rows into shards whose sizes differ by one row at most.

Rows lie in hash partitions. How many rows of each partition go to each shard is drawn
from the exact law of a uniform shuffle: a matrix of multivariate hypergeometric counts with
the partition sizes as row sums and the shard sizes as column sums. Partitions are permuted
on their own to pick those rows; after the exchange each shard is permuted again, in cells
that separate tasks sort. All of it is keyed by a seed, so a task that runs again gives
the same rows.
"""

from __future__ import annotations

import math
import random
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Largest number of partitions in the matrix, which is the part that the driver holds.
MAX_PARTITIONS = 1 << 14
#: Equal rows that are numbered at a time, which bounds the array of their numbers.
COPIES_AT_ONCE = 1 << 16


def draw_hypergeometric(rng: random.Random, wanted: int, others: int, draws: int) -> int:
    """How many of ``draws`` items without replacement are among the ``wanted``.

    Walks outwards from the most likely count, so the steps grow with the standard deviation.
    """
    low, high = max(0, draws - others), min(wanted, draws)
    mode = min(high, max(low, (draws + 1) * (wanted + 1) // (wanted + others + 2)))

    def log_choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    top = math.exp(log_choose(wanted, mode) + log_choose(others, draws - mode) - log_choose(wanted + others, draws))
    while True:
        left = rng.random() - top
        if left < 0:
            return mode
        up = down = mode
        p_up = p_down = top
        while (up < high and p_up > 0) or (down > low and p_down > 0):
            if up < high:
                p_up *= (wanted - up) * (draws - up) / ((up + 1) * (others - draws + up + 1))
                up += 1
                left -= p_up
                if left < 0:
                    return up
            if down > low:
                p_down *= down * (others - draws + down) / ((wanted - down + 1) * (draws - down + 1))
                down -= 1
                left -= p_down
                if left < 0:
                    return down


def communication_matrix(sizes: list[int], n_shards: int, seed: int) -> list[list[int]]:
    """Rows that each partition sends to each shard in a uniform shuffle with even shard sizes."""
    rng, total = random.Random(seed), sum(sizes)
    open_places = [total // n_shards + (i < total % n_shards) for i in range(n_shards)]
    matrix = []
    for size in sizes:
        row, rest, left = [], sum(open_places), size
        for places in open_places:
            rest -= places
            row.append(draw_hypergeometric(rng, places, rest, left) if left else 0)
            left -= row[-1]
        open_places = [a - b for a, b in zip(open_places, row)]
        matrix.append(row)
    return matrix


def number_copies(rows: DataFrame) -> DataFrame:
    """``rows`` with ``_copy``, which counts equal rows from 0. They are counted, not gathered."""
    counted = rows.groupBy(*rows.columns).agg((F.count("*") - 1).alias("_last"))
    blocks = counted.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), "_last", F.lit(COPIES_AT_ONCE).cast("long"))))
    numbers = F.sequence("_from", F.least("_last", F.col("_from") + COPIES_AT_ONCE - 1))
    return blocks.select(*rows.columns, F.explode(numbers).alias("_copy"))


def shuffle_into_shards(rows: DataFrame, n_shards: int = 8, seed: int = 0, rows_per_partition: int = 1 << 12) -> DataFrame:
    """``rows`` with ``shard`` (0 to n_shards - 1) and ``slot``, its place there, gapless from 0.

    Every order of the rows is equally likely, as far as the hash of seed and row is random. Equal
    rows are numbered and drawn one by one, and nulls are values like others. Columns named ``shard`` or
    ``slot`` are replaced. An empty table stays empty. Only key columns need to go through
    this: pass an id and join the rest, or pass whole rows to ``write_shards``.
    """
    columns = [c for c in rows.columns if c not in ("shard", "slot")]

    def draw(use: str) -> Column:
        return F.xxhash64(F.lit(f"{seed}/{use}"), "_copy", *columns)

    n_partitions = min(MAX_PARTITIONS, rows.count() // rows_per_partition + 1)
    rows = number_copies(rows.select(*columns)).select("*", F.pmod(draw("partition"), F.lit(n_partitions)).cast("int").alias("_part"))
    sizes = {part: n for part, n in rows.groupBy("_part").count().collect()}
    parts = sorted(sizes)
    matrix = communication_matrix([sizes[p] for p in parts], n_shards, seed)
    bounds = rows.sparkSession.createDataFrame([(p, list(accumulate(x))) for p, x in zip(parts, matrix)],
                                               "_part int, _bounds array<long>")
    rank = F.row_number().over(Window.partitionBy("_part").orderBy(draw("pick"), *columns, "_copy"))
    dealt = (rows.withColumn("_rank", rank).join(F.broadcast(bounds), "_part")
             .withColumn("shard", F.size(F.filter("_bounds", lambda b: b < F.col("_rank"))))
             .withColumn("_cell", F.pmod(draw("cell"), F.lit(n_partitions // n_shards + 1)).cast("int")))
    cells = dealt.groupBy("shard", "_cell").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("_cell")) - F.col("count")
    place = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy(draw("slot"), *columns, "_copy"))
    return (dealt.withColumn("_place", place)
            .join(F.broadcast(cells.select("shard", "_cell", before.alias("_before"))), ["shard", "_cell"])
            .select(*columns, "shard", (F.col("_before") + F.col("_place") - 1).alias("slot")))


def write_shards(sharded: DataFrame, path: str, format: str = "parquet") -> None:
    """One folder ``shard=N`` for each shard; files hold consecutive slots in order."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").format(format).save(path))
