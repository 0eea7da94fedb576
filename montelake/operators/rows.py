"""Row-level operators: filter, derive, sample and Python predicates."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from montelake.functions.draws import keyed_uniform


def keep_rows(df: DataFrame, condition: Column | str) -> DataFrame:
    """Rows whose condition is true; false and null drop the row.

    A Column condition stays visible to Catalyst, so it is pushed into the
    scan (Parquet row-group skipping) wherever the source allows.
    """
    return df.where(condition)


def derive(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add computed columns; a name equal to an existing one in any letter case
    replaces that column at its position. All other columns are kept."""
    lowered = {name.lower(): (name, col) for name, col in columns.items()}
    out, used = [], set()
    for c in df.columns:
        hit = lowered.get(c.lower())
        if hit is not None:
            out.append(hit[1].alias(hit[0]))
            used.add(c.lower())
        else:
            out.append(F.col(f"`{c}`"))
    out += [col.alias(name) for key, (name, col) in lowered.items() if key not in used]
    return df.select(out)


def sample_rows(df: DataFrame, fraction: float, key: str | None = None, seed: int = 42) -> DataFrame:
    """A reproducible sample at rate ``fraction``.

    With a key, a row is kept when its keyed draw named ``sample`` is below the
    fraction: the sample ignores partitioning, a smaller fraction's sample is a
    subset of a larger one's, and null keys are never kept. Without a key a
    Bernoulli sample from ``DataFrame.sample`` is taken.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    if key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    return df.where(keyed_uniform(key, "sample", seed) < F.lit(float(fraction)))


def python_predicate(fn: Callable, vectorized: bool = False, deterministic: bool = True):
    """Wrap a user predicate as a Spark boolean UDF.

    ``vectorized=False`` takes one value per argument (Arrow-batched transfer);
    ``vectorized=True`` takes pandas Series and returns a boolean Series.
    A None result drops the row like false.
    """
    if vectorized:
        udf = F.pandas_udf(fn, "boolean")
    else:
        udf = F.udf(fn, "boolean", useArrow=True)
    return udf if deterministic else udf.asNondeterministic()


def keep_rows_python(df: DataFrame, fn: Callable, columns, vectorized: bool = False,
                     deterministic: bool = True) -> DataFrame:
    """Rows for which the user function of ``columns`` returns True, run on the workers."""
    from montelake.workspace import ship_package

    ship_package(df.sparkSession)
    pred = python_predicate(fn, vectorized=vectorized, deterministic=deterministic)
    return df.where(pred(*[F.col(c) for c in columns]))
