"""Every query with reference SQL, compared with DuckDB over the same tables."""

import pytest

from oracle import duck
from montelake.plans import (
     lake_files,
    refresh_jobs, table_jobs,
)


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck(odd_dir)


def test_known_values(spark, sf0001, sf001):
    r = table_jobs.estimate_proportion_query(spark, sf0001).first()
    assert (r.n_rows, r.n_hits, r.estimate) == (6000, 1968, 0.328)
    served = refresh_jobs.lineitem_return_share_refresh(spark, sf001).first()
    assert (served.n_rows, served.n_hits, served.estimate, str(served.processing_date)) == \
        (60000, 20046, 0.3341, "2025-06-01")
    assert table_jobs.events_keyed_radius_query(spark, sf001).count() == 7809
    assert table_jobs.sample_rows_keyed_query(spark, sf001).count() == 1437
    assert table_jobs.filter_rows_query(spark, sf001).count() == 7548


def test_return_share_at_the_largest_scale(spark, data_root):
    r = table_jobs.estimate_proportion_query(spark, str(data_root / "sf0.1")).first()
    assert (r.n_rows, r.n_hits, r.estimate) == (600000, 200025, 0.333375)


@pytest.fixture(scope="module")
def empty_dir(spark, sf001, tmp_path_factory):
    """Every table with its schema but no rows, apart from the connection records."""
    root = tmp_path_factory.mktemp("empty_tables")
    for name in ("trials", "sim_runs", "task_attempts", "table_commits", "orders", "lineitem", "events",
                 "customer", "nation", "lake_files", "estimate_versions", "conn_settings"):
        df = spark.read.parquet(f"{sf001}/{name}.parquet")
        df = df if name == "conn_settings" else df.limit(0)
        df.coalesce(1).write.parquet(str(root / f"{name}.parquet"))
    return str(root)
