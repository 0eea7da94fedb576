import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from montelake.sources import  tables
from montelake.sources.landing import DeclaredSchemaError, read_declared
from montelake.sources.objectstore import delta_conf, redacted, s3a_conf
from montelake.sources.rows import SchemaViolationError, conform, expand_ranges, from_rows, range_source
from montelake.sources.tables import (
    FormatUnavailableError, Lake, SchemaMismatchError, Table, overwrite_split, overwrite_table, read_table, upsert_table,
)

ID_SCHEMA = T.StructType([T.StructField("id", T.LongType(), False)])
V_SCHEMA = T.StructType([T.StructField("v", T.DoubleType(), False)])


def test_range_source(spark):
    assert range_source(spark, 10, 3).count() == 10
    assert range_source(spark, 0).count() == 0


def test_expand_ranges_is_exact_in_chunks(spark):
    req = spark.createDataFrame([(1, 7), (2, 0), (3, -4), (4, 25), (5, None)], "run_id long, n long")
    got = expand_ranges(req, "n", ["run_id"], chunk=4).collect()
    pairs = sorted((r.run_id, r.seq) for r in got)
    assert pairs == sorted([(1, s) for s in range(7)] + [(4, s) for s in range(25)])
    empty = expand_ranges(req.limit(0), "n", ["run_id"])
    assert empty.count() == 0 and empty.columns == ["run_id", "seq"]


def test_typed_rows_reject_nulls_and_wrong_types(spark):
    with pytest.raises(SchemaViolationError):
        from_rows(spark, [(None,)], V_SCHEMA)
    with pytest.raises(SchemaViolationError):
        from_rows(spark, [(3,)], V_SCHEMA)
    ok = from_rows(spark, [(1.5,)], V_SCHEMA)
    assert ok.schema == V_SCHEMA and ok.count() == 1
    empty = from_rows(spark, [], V_SCHEMA)
    assert empty.count() == 0 and empty.schema == V_SCHEMA


def test_conform_checks_types_and_nulls_on_the_cluster(spark):
    schema = T.StructType([T.StructField("a", T.LongType(), False), T.StructField("b", T.DoubleType(), True)])
    good = spark.createDataFrame([(1, None), (2, 0.5)], "a long, b double")
    assert conform(good, schema).count() == 2
    with pytest.raises(SchemaViolationError):
        conform(spark.createDataFrame([(None, 1.0)], "a long, b double"), schema)
    with pytest.raises(SchemaViolationError):
        conform(spark.createDataFrame([(1, 1)], "a long, b int"), schema)


def test_missing_table_and_unknown_format(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_table(spark, Table(str(tmp_path / "nope")))
    with pytest.raises(FormatUnavailableError):
        Table(str(tmp_path / "t"), "nosuchformat")


def test_delta_without_its_jar_writes_nothing(spark, tmp_path):
    target = Table(str(tmp_path / "d"), "delta")
    with pytest.raises(FormatUnavailableError):
        overwrite_table(spark.range(3), target)
    assert not os.path.exists(target.path)


def test_overwrite_replaces_rows_and_keeps_schema(spark, tmp_path):
    t = Table(str(tmp_path / "ids"))
    overwrite_table(spark.range(5), t)
    assert read_table(spark, t).count() == 5
    overwrite_table(spark.range(2), t)
    assert read_table(spark, t).count() == 2
    overwrite_table(spark.range(0), t)
    back = read_table(spark, t)
    assert back.count() == 0 and back.columns == ["id"]


def test_schema_change_is_rejected_unless_allowed(spark, tmp_path):
    t = Table(str(tmp_path / "ids"))
    overwrite_table(spark.range(5), t)
    with pytest.raises(SchemaMismatchError):
        overwrite_table(spark.range(3).withColumn("x", F.lit(1)), t)
    with pytest.raises(SchemaMismatchError):
        overwrite_table(spark.range(3).select(F.col("id").cast("string").alias("id")), t)
    assert read_table(spark, t).count() == 5
    overwrite_table(spark.range(3).withColumn("x", F.lit(1)), t, overwrite_schema=True)
    assert read_table(spark, t).columns == ["id", "x"]


def test_failed_write_keeps_the_old_rows(spark, tmp_path):
    t = Table(str(tmp_path / "ids"))
    overwrite_table(spark.range(5), t)
    bad = spark.range(10).select(F.when(F.col("id") == 7, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        overwrite_table(bad, t)
    assert sorted(r.id for r in read_table(spark, t).collect()) == list(range(5))


def test_overwrite_from_a_read_of_itself(spark, tmp_path):
    t = Table(str(tmp_path / "ids"))
    overwrite_table(spark.range(10), t)
    overwrite_table(read_table(spark, t).where("id % 2 = 0"), t)
    assert sorted(r.id for r in read_table(spark, t).collect()) == [0, 2, 4, 6, 8]


def test_layers_do_not_mix(spark, tmp_path):
    lake = Lake({"bronze": str(tmp_path / "b"), "silver": str(tmp_path / "s"), "gold": str(tmp_path / "g")})
    overwrite_table(spark.range(3), lake.table("bronze", "runs"))
    overwrite_table(spark.range(1), lake.table("silver", "runs"))
    assert read_table(spark, lake.table("bronze", "runs")).count() == 3
    assert read_table(spark, lake.table("silver", "runs")).count() == 1
    with pytest.raises(KeyError):
        lake.table("platinum", "runs")
    with pytest.raises(ValueError):
        Lake({"bronze": "s3a://key:secret@bucket/"})
    assert "secret" not in repr(lake)


def test_split_overwrite_routes_rows_once(spark, tmp_path):
    df = spark.createDataFrame([(1, None), (2, "bad"), (3, None), (4, "worse")], "id long, reason string")
    clean, quar = Table(str(tmp_path / "clean")), Table(str(tmp_path / "quar"))
    overwrite_split(df, "reason", clean, quar)
    assert sorted(r.id for r in read_table(spark, clean).collect()) == [1, 3]
    assert read_table(spark, clean).columns == ["id"]
    assert sorted((r.id, r.reason) for r in read_table(spark, quar).collect()) == [(2, "bad"), (4, "worse")]
    overwrite_split(df.where("reason IS NULL"), "reason", clean, quar)
    assert read_table(spark, quar).count() == 0 and read_table(spark, quar).columns == ["id", "reason"]
    assert read_table(spark, clean).count() == 2


def test_declared_schema_read(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "other"))
    with pytest.raises(DeclaredSchemaError):
        read_declared(spark, str(tmp_path / "other"))


def test_object_store_settings_hide_the_secret():
    # made-up keys for the test
    conf = s3a_conf("http://store:9000", "access-123", "made-up-secret-value")
    assert conf["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert "made-up-secret-value" not in repr(conf)
    assert "made-up-secret-value" not in str(redacted(conf))
    assert "io.delta.sql.DeltaSparkSessionExtension" in delta_conf().values()


def test_table_upsert_replaces_matching_keys(spark, tmp_path):
    from montelake.sources.tables import upsert_table

    t = Table(str(tmp_path / "est"))
    upsert_table(spark.createDataFrame([(1, 1.0), (2, 2.0)], "run_id long, v double"), t, ["run_id"])
    batch = spark.createDataFrame([(2, 20.0), (3, 30.0)], "run_id long, v double")
    upsert_table(batch, t, ["run_id"])
    upsert_table(batch, t, ["run_id"])
    assert sorted(tuple(r) for r in read_table(spark, t).collect()) == [(1, 1.0), (2, 20.0), (3, 30.0)]


def test_failed_split_overwrite_keeps_both_tables(spark, tmp_path):
    clean, quar = Table(str(tmp_path / "clean")), Table(str(tmp_path / "quar"))
    good = spark.createDataFrame([(1, None), (2, "bad")], "id long, reason string")
    overwrite_split(good, "reason", clean, quar)
    failing = spark.range(10).select(
        F.when(F.col("id") == 7, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"),
        F.lit(None).cast("string").alias("reason"))
    with pytest.raises(Exception):
        overwrite_split(failing, "reason", clean, quar)
    assert [r.id for r in read_table(spark, clean).collect()] == [1]
    assert [(r.id, r.reason) for r in read_table(spark, quar).collect()] == [(2, "bad")]
    assert not [p for p in os.listdir(tmp_path) if "staging" in p]


def test_allowed_schema_change_takes_the_new_schema(spark, sf001, tmp_path):
    runs = spark.read.parquet(f"{sf001}/sim_runs.parquet").select("run_id", "requested_trials", "radius", "scale")
    t = Table(str(tmp_path / "runs"))
    overwrite_table(runs, t)
    changed = runs.withColumn("scale", F.col("scale").cast("string")).withColumn("note", F.lit("retyped"))
    overwrite_table(changed, t, overwrite_schema=True)
    back = read_table(spark, t)
    assert back.dtypes == [("run_id", "bigint"), ("requested_trials", "bigint"), ("radius", "double"),
                           ("scale", "string"), ("note", "string")]
    assert back.count() == runs.count()


def stop_between_renames(spark, table, folder):
    """An overwrite that ends, as if its process was killed, once the old version has been moved aside."""
    real = tables._fs_and_path(spark, table.path)[0]

    class Killed(BaseException):
        pass

    class Files:
        renames = 0

        def __getattr__(self, name):
            return getattr(real, name)

        def rename(self, a, b):
            if Files.renames:
                raise Killed
            Files.renames += 1
            return real.rename(a, b)

    _, target, staging = tables._staging_for(spark, table, "killed")
    spark.range(9).write.parquet(staging.toString())
    with pytest.raises(Killed):
        tables._place(spark, Files(), staging, target, "killed", table)
    assert not (folder / "t").exists()


def test_a_removed_table_stays_removed(spark, tmp_path):
    table = Table(str(tmp_path / "t"))
    for rows in (3, 4):
        overwrite_table(spark.range(rows), table)
    (tmp_path / "t").rename(tmp_path / "elsewhere")
    with pytest.raises(FileNotFoundError):
        read_table(spark, table)
    assert not tables.table_exists(spark, table)
    overwrite_table(spark.createDataFrame([("a",)], "name string"), table)
    assert read_table(spark, table).columns == ["name"]


def test_a_table_removed_after_a_recovered_stop_stays_removed(spark, tmp_path):
    table = Table(str(tmp_path / "t"))
    overwrite_table(spark.range(3), table)
    stop_between_renames(spark, table, tmp_path)
    overwrite_table(spark.range(5), table)
    (tmp_path / "t").rename(tmp_path / "elsewhere")
    with pytest.raises(FileNotFoundError):
        read_table(spark, table)


def test_a_stop_between_the_renames_loses_no_rows(spark, tmp_path):
    table = Table(str(tmp_path / "t"))
    overwrite_table(spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string"), table)
    stop_between_renames(spark, table, tmp_path)
    assert read_table(spark, table).count() == 2
    upsert_table(spark.createDataFrame([(2, "c"), (3, "d")], "id long, v string"), table, ["id"])
    assert sorted(map(tuple, read_table(spark, table).collect())) == [(1, "a"), (2, "c"), (3, "d")]
