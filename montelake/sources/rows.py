"""Generated and literal row sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Trial indexes are generated in chunks of this many rows, so one huge run
# request becomes many equal tasks instead of one long one.
RANGE_CHUNK = 1 << 20


class SchemaViolationError(ValueError):
    """Rows that break a declared schema's types or nullability."""


def range_source(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    """The integers 0 .. n-1 as column ``id``, spread over ``partitions`` tasks."""
    return spark.range(0, max(int(n), 0), 1, partitions)


def expand_ranges(requests: DataFrame, count_col: str, keys: list[str], index_col: str = "seq",
                  chunk: int = RANGE_CHUNK) -> DataFrame:
    """One row per request key and index ``0 <= index < count``.

    Each request is first split into chunks of ``chunk`` indexes; the chunks
    are spread over the cluster before they are expanded, so a request for
    billions of indexes is generated by many tasks.
    """
    n = F.greatest(F.col(count_col).cast("long"), F.lit(0))
    n_chunks = F.floor((n + F.lit(chunk - 1)) / F.lit(chunk)).cast("long")
    chunks = requests.select(
        *keys, n.alias("_n"),
        F.explode(F.when(n_chunks > 0, F.sequence(F.lit(0).cast("long"), n_chunks - 1))
                  .otherwise(F.array().cast("array<bigint>"))).alias("_c"),
    )
    spread = chunks.repartition(*[F.col(k) for k in keys], F.col("_c"))
    start = F.col("_c") * F.lit(chunk)
    stop = F.least(start + F.lit(chunk), F.col("_n")) - F.lit(1)
    return spread.select(*keys, F.explode(F.sequence(start, stop)).alias(index_col))


def from_rows(spark: SparkSession, rows, schema: T.StructType) -> DataFrame:
    """A table from literal rows under ``schema``.

    Verification stays on: a null in a non-null field or a value of another
    type (such as a Python int in a double field) fails the whole build.
    """
    try:
        return spark.createDataFrame(list(rows), schema, verifySchema=True)
    except (TypeError, ValueError) as exc:
        raise SchemaViolationError(str(exc)) from exc


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df``'s columns under ``schema``, verified on the cluster.

    Every declared column must exist with exactly the declared type (no
    implicit widening or narrowing), and a non-null field must hold no null;
    one scan counts the nulls of all non-null fields together.
    """
    by_name = {f.name: f for f in df.schema.fields}
    wrong = [f"{f.name}: {by_name[f.name].dataType.simpleString() if f.name in by_name else 'missing'}"
             f" != {f.dataType.simpleString()}"
             for f in schema.fields
             if f.name not in by_name or by_name[f.name].dataType != f.dataType]
    if wrong:
        raise SchemaViolationError(f"columns break the declared types: {wrong}")
    required = [f.name for f in schema.fields if not f.nullable]
    if required:
        nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required]).first()
        bad = {c: nulls[c] for c in required if nulls[c]}
        if bad:
            raise SchemaViolationError(f"nulls in non-null fields: {bad}")
    return df.select([F.col(f.name) for f in schema.fields])
