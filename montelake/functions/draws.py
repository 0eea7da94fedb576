"""Reproducible uniform draws keyed by row.

The draw for seed ``s``, column name ``n`` and key ``k`` is ``V / 2**52``
where ``V`` is the integer read from the first 13 hex digits of the MD5 digest
of the text ``"<s>:<n>:<k>"``. It depends only on the row's key, never on
partitioning or row order, so reruns and rescaled clusters draw the same
values, two names give independent columns, and equal keys share a draw.
A null key gives a null draw. Everything stays in built-in JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = float(2 ** 52)


def keyed_uniform(key: Column | str, name: str, seed: int | Column = 42) -> Column:
    """A uniform draw in [0, 1) determined by ``seed``, ``name`` and ``key``.

    ``seed`` may be a column (one seed per row); a null seed gives a null draw.
    """
    key = F.col(key) if isinstance(key, str) else key
    if isinstance(seed, Column):
        text = F.concat(seed.cast("string"), F.lit(f":{name}:"), key.cast("string"))
    else:
        text = F.concat(F.lit(f"{seed}:{name}:"), key.cast("string"))
    digits = F.substring(F.md5(text), 1, 13)
    return F.conv(digits, 16, 10).cast("long") / F.lit(_SCALE)


def with_uniform(df: DataFrame, names, key: str | None = None, seed: int = 42) -> DataFrame:
    """Add one uniform column per name.

    With a ``key`` the draws are keyed (see module doc). Without one they come
    from ``rand`` with a distinct seed per column; such draws depend on the
    partitioning and are only reproducible for identical input layout.
    """
    if isinstance(names, str):
        names = [names]
    if key is not None:
        return df.withColumns({n: keyed_uniform(key, n, seed) for n in names})
    return df.withColumns({n: F.rand(seed + i) for i, n in enumerate(names)})
