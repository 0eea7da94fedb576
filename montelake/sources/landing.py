"""Reading landed trial files under their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from montelake.sources.schemas import TRIALS_SCHEMA
from montelake.sources.tables import schema_signature


class DeclaredSchemaError(ValueError):
    """Landed files whose schema differs from the declared one."""


def read_declared(spark: SparkSession, path: str, schema=TRIALS_SCHEMA, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` under ``schema``; fail when the files declare anything else.

    The footer schema is compared first (names and types, nullability
    ignored), so a file with a missing, extra or retyped column fails the job
    instead of reading as nulls.
    """
    found = spark.read.format(fmt).load(path).schema
    if schema_signature(found) != schema_signature(schema):
        raise DeclaredSchemaError(
            f"files at {path} do not match the declared schema: "
            f"{schema_signature(found)} != {schema_signature(schema)}"
        )
    return spark.read.format(fmt).schema(schema).load(path)
