import datetime as dt

import pytest
from pyspark.sql import functions as F

from montelake.functions.dates import seconds_between, stamp_date, utc_date, utc_minute
from montelake.functions.draws import keyed_uniform, with_uniform
from montelake.functions.geometry import invalid_reason, valid_unit_point, within_radius
from montelake.functions.text import normalized_key, trimmed_lower


def test_keyed_draws_match_the_published_values(spark):
    df = spark.createDataFrame([(0,), (1,), (None,)], "k long")
    rows = {r.k: (r.x, r.y) for r in with_uniform(df, ["x", "y"], key="k", seed=42).collect()}
    assert rows[0] == (0.03887309277581452, 0.5485385265486498)
    assert rows[1] == (0.8875963192842318, 0.7642397072755729)
    assert rows[None] == (None, None)


def test_keyed_draws_ignore_partitioning_and_share_equal_keys(spark):
    ids = spark.range(0, 5000).union(spark.range(0, 100))
    one = with_uniform(ids.repartition(1), "u", key="id").groupBy("id").agg(F.countDistinct("u").alias("d"))
    assert one.where("d > 1").count() == 0
    a = {r.id: r.u for r in with_uniform(ids.repartition(1), "u", key="id").collect()}
    b = {r.id: r.u for r in with_uniform(ids.repartition(13), "u", key="id").collect()}
    assert a == b
    assert all(0.0 <= v < 1.0 for v in a.values())


def test_keyed_draws_take_a_seed_column(spark):
    df = spark.createDataFrame([(0, 42), (0, None)], "k long, s long")
    got = df.select(keyed_uniform("k", "x", F.col("s")).alias("u")).collect()
    assert got[0].u == 0.03887309277581452 and got[1].u is None


def test_within_radius_edge_cases(spark):
    df = spark.createDataFrame(
        [(0.0, 0.0), (-0.5, 0.5), (1.0, 0.0), (None, 0.0), (float("nan"), 0.0), (0.6, 0.8)], "x double, y double")
    got = [r.inside for r in df.select(within_radius("x", "y", 1.0).alias("inside")).collect()]
    assert got[:5] == [True, True, False, None, False]
    # 0.6^2 + 0.8^2 rounds to 1.0000000000000002 in double, so it is outside
    assert got[5] is (0.6 * 0.6 + 0.8 * 0.8 < 1.0)


def test_validity_and_reasons(spark):
    df = spark.createDataFrame(
        [(0.5, 0.5), (None, 0.5), (float("nan"), 0.2), (1.0, 0.1), (-0.1, 0.1), (0.0, 0.999)],
        "x double, y double")
    rows = df.select(valid_unit_point("x", "y").alias("ok"), invalid_reason("x", "y").alias("why")).collect()
    assert [r.ok for r in rows] == [True, False, False, False, False, True]
    assert [r.why for r in rows] == [None, "null_coordinate", "nan_coordinate", "out_of_range", "out_of_range", None]


def test_stamp_date_replaces_same_name_in_any_case(spark):
    df = spark.createDataFrame([(1, dt.date(2020, 1, 1), "a")], "id long, Processing_Date date, z string")
    out = stamp_date(df, "processing_date", "2026-03-05")
    assert out.columns == ["id", "processing_date", "z"]
    assert out.first().processing_date == dt.date(2026, 3, 5)
    added = stamp_date(spark.range(2), "processing_date", dt.date(2025, 6, 1))
    assert added.columns == ["id", "processing_date"]


def test_stamp_date_default_is_the_session_date(spark):
    got = stamp_date(spark.range(3), "d").select("d").distinct().collect()
    today = spark.range(1).select(F.current_date().alias("t")).first().t
    assert len(got) == 1 and got[0].d == today


def test_time_helpers_are_time_zone_free(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.datetime(2026, 2, 3, 23, 59, 59, 500000, tzinfo=dt.timezone.utc),)], "ts timestamp")
        r = df.select(utc_date("ts").alias("d"), utc_minute("ts").alias("m"),
                      seconds_between("ts", F.col("ts") + F.expr("INTERVAL 1.25 SECONDS")).alias("s")).first()
        assert r.d == dt.date(2026, 2, 3)
        assert r.s == pytest.approx(1.25)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    m = df.select(utc_minute("ts").alias("m")).first().m
    assert m == dt.datetime(2026, 2, 3, 23, 59)


def test_name_normalization(spark):
    df = spark.createDataFrame([(" Node-A/exec-1 ",), ("",), (None,), ("\tx\n",)], "w string")
    rows = df.select(normalized_key("w").alias("k"), trimmed_lower("w").alias("t")).collect()
    assert [r.k for r in rows] == ["node-a/exec-1", None, None, "x"]
    assert [r.t for r in rows] == ["node-a/exec-1", "", None, "x"]


def test_scale_settings_grow_with_the_input():
    from montelake.tuning import scale_conf

    small = scale_conf(10 * 2**20, total_cores=8)
    big = scale_conf(100 * 2**40, total_cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(big["spark.sql.shuffle.partitions"]) == 102400
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
