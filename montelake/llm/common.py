"""Small pieces that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from montelake.workspace import scratch_path, ship_package

Batches = Iterator[pa.RecordBatch]


def texts_by_row(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (null as empty) and ``text_key``, a hash of the text.

    The pair (doc_id, text_key) names a row. Rows that share both hold the same text, so
    whatever is found for one holds for the other, and joining on the pair repeats no row.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                       F.xxhash64(text).alias("text_key"))


def map_batches(df: DataFrame, function: Callable[[Batches], Batches], schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package made importable on the executors first."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared folder and read again, which cuts its lineage.

    Unlike a checkpoint the copy has its real size for the planner; after some rounds of
    joins the estimates of checkpoints outgrow any bound. Like checkpoints, the files stay
    until the folder is cleared.
    """
    path = scratch_path(df.sparkSession, "corpus-step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
