"""Table-format round trips that need a connector jar; skipped with a reason where it is missing."""

import pytest
from pyspark.sql import functions as F

from montelake.sources.tables import (
    FormatUnavailableError, Table, _require_format, overwrite_table, read_table, upsert_table,
)


def test_delta_round_trip(spark, tmp_path):
    try:
        _require_format(spark, "delta")
    except FormatUnavailableError:
        pytest.skip("the Delta connector is not on the classpath")
    t = Table(str(tmp_path / "d"), "delta")
    overwrite_table(spark.range(5), t)
    overwrite_table(spark.range(2), t)
    assert read_table(spark, t).count() == 2
    upsert_table(spark.range(1, 4).withColumn("id", F.col("id")), t, ["id"])
    assert sorted(r.id for r in read_table(spark, t).collect()) == [0, 1, 2, 3]
