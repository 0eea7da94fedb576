"""Joins against lookup tables with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup side broadcast to every executor; beyond it the join shuffles both
# sides on the key and a salt, so the rows of one key spread over many tasks.
MAX_BROADCAST_ROWS = 2_000_000
SALTS = 32


def join_lookup(fact: DataFrame, lookup: DataFrame, on, how: str = "inner",
                max_broadcast_rows: int | None = None) -> DataFrame:
    """Join ``fact`` to ``lookup``, broadcasting the lookup only when it is small.

    The lookup side's row count is measured first (one cheap job over the
    pruned lookup); the broadcast hint is added only below the bound
    (``MAX_BROADCAST_ROWS`` unless given). Above it each lookup row is repeated for every
    salt value; an aggregate by the key on top then combines before its own shuffle.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined as {how!r}")
    if max_broadcast_rows is None:
        max_broadcast_rows = MAX_BROADCAST_ROWS
    if lookup.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
        return fact.join(F.broadcast(lookup), on, how)
    salted = fact.withColumn("_salt", F.pmod(F.xxhash64(*fact.columns), F.lit(SALTS)).cast("int"))
    repeated = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(repeated, [*([on] if isinstance(on, str) else on), "_salt"], how).drop("_salt")


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``df`` with a broadcast hint when it holds at most ``max_rows`` rows."""
    if max_rows is None:
        max_rows = MAX_BROADCAST_ROWS
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
