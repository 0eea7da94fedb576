"""Jobs exercising the general table operators on the shared tables.

Each function takes a session and the folder holding the input tables, and
returns the operator's result as a lazy DataFrame (or the stored table read
back, for the storage operators).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from montelake.functions.dates import stamp_date
from montelake.functions.draws import with_uniform
from montelake.functions.geometry import squared_norm, within_radius
from montelake.functions.text import trimmed_lower
from montelake.operators.aggregates import count_rows, estimate_proportion
from montelake.operators.rows import derive, keep_rows, keep_rows_python, sample_rows
from montelake.plans.estimates import load
from montelake.plans.refresh_jobs import ESTIMATES_AS_OF, scratch_lake
from montelake.sources.rows import conform, expand_ranges
from montelake.sources.tables import SchemaMismatchError, Table, overwrite_table, read_table

RUN_COLUMNS = ["run_id", "requested_trials", "radius", "scale"]


def filter_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders above a total price of 250,000; the predicate reaches the Parquet scan."""
    return keep_rows(load(spark, data_dir, "orders"), F.col("o_totalprice") > 250000)


FILTER_ROWS_SQL = "SELECT * FROM orders WHERE o_totalprice > 250000"


def derive_columns_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trials with the squared distance from the origin added and worker names normalized in place."""
    trials = load(spark, data_dir, "trials")
    return derive(trials, {"r2": squared_norm("x", "y"), "worker": trimmed_lower("worker")})


DERIVE_COLUMNS_SQL = """
SELECT trial_id, run_id, seq, partition_id, x, y, drawn_at, arrived_at, lower(trim(worker)) AS worker,
       x * x + y * y AS r2
FROM trials
"""


def column_arithmetic_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line item prices after discount and after tax, in double precision and in that order."""
    items = load(spark, data_dir, "lineitem").select(
        "l_orderkey", "l_linenumber", "l_extendedprice", "l_discount", "l_tax")
    disc = F.col("l_extendedprice") * (F.lit(1.0) - F.col("l_discount"))
    return derive(items, {"disc_price": disc, "charge": disc * (F.lit(1.0) + F.col("l_tax"))})


COLUMN_ARITHMETIC_SQL = """
SELECT l_orderkey, l_linenumber, l_extendedprice, l_discount, l_tax,
       l_extendedprice * (1.0 - l_discount) AS disc_price,
       l_extendedprice * (1.0 - l_discount) * (1.0 + l_tax) AS charge
FROM lineitem
"""


def count_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored trial rows, repeats included."""
    return count_rows(load(spark, data_dir, "trials"))


COUNT_ROWS_SQL = "SELECT count(*) AS n_rows FROM trials"


def estimate_proportion_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of line items with return flag R, counted in one pass."""
    return estimate_proportion(load(spark, data_dir, "lineitem"), F.col("l_returnflag") == "R")


ESTIMATE_PROPORTION_SQL = """
SELECT count(*) AS n_rows, count(*) FILTER (WHERE l_returnflag = 'R') AS n_hits,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE l_returnflag = 'R')) / count(*) END AS estimate
FROM lineitem
"""


def grouped_proportion_estimate_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of returned line items per line status."""
    return estimate_proportion(load(spark, data_dir, "lineitem"), F.col("l_returnflag") == "R",
                               group_by="l_linestatus")


GROUPED_PROPORTION_ESTIMATE_SQL = """
SELECT l_linestatus, count(*) AS n_rows, count(*) FILTER (WHERE l_returnflag = 'R') AS n_hits,
       (count(*) FILTER (WHERE l_returnflag = 'R')) / count(*) AS estimate
FROM lineitem GROUP BY l_linestatus
"""


def within_radius_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trial flagged as strictly inside the unit circle."""
    trials = load(spark, data_dir, "trials")
    return trials.select("trial_id", within_radius("x", "y", 1.0).alias("inside"))


WITHIN_RADIUS_SQL = """
SELECT trial_id, CASE WHEN isnan(x) OR isnan(y) THEN false ELSE x * x + y * y < 1.0 END AS inside FROM trials
"""


def uniform_draws_keyed_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two keyed uniform draws per order, fixed by seed 42, the column name and the order key."""
    orders = load(spark, data_dir, "orders")
    return with_uniform(orders.select("o_orderkey"), ["x", "y"], key="o_orderkey", seed=42)


def _keyed_sql(name: str, key: str) -> str:
    return (f"(('0x' || substr(md5('42:{name}:' || CAST({key} AS VARCHAR)), 1, 13))::BIGINT"
            f" / 4503599627370496.0)")


UNIFORM_DRAWS_KEYED_SQL = (f"SELECT o_orderkey, {_keyed_sql('x', 'o_orderkey')} AS x, "
                           f"{_keyed_sql('y', 'o_orderkey')} AS y FROM orders")


def events_keyed_radius_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose keyed point falls strictly inside the unit circle."""
    events = with_uniform(load(spark, data_dir, "events").select("event_id"), ["x", "y"], key="event_id")
    return keep_rows(events, within_radius("x", "y"))


EVENTS_KEYED_RADIUS_SQL = f"""
SELECT * FROM (SELECT event_id, {_keyed_sql('x', 'event_id')} AS x, {_keyed_sql('y', 'event_id')} AS y
               FROM events) WHERE x * x + y * y < 1
"""


def sample_rows_keyed_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 10% sample of orders keyed by order key."""
    return sample_rows(load(spark, data_dir, "orders"), 0.1, key="o_orderkey", seed=42)


SAMPLE_ROWS_KEYED_SQL = f"SELECT * FROM orders WHERE {_keyed_sql('sample', 'o_orderkey')} < 0.1"


def inside_unit_circle(x, y):
    """User predicate: strictly inside the unit circle, None when a coordinate is missing."""
    if x is None or y is None:
        return None
    return x * x + y * y < 1


def python_predicate_filter_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trials kept by a Python predicate evaluated on the workers."""
    return keep_rows_python(load(spark, data_dir, "trials"), inside_unit_circle, ["x", "y"])


PYTHON_PREDICATE_FILTER_SQL = "SELECT * FROM trials WHERE NOT isnan(x) AND NOT isnan(y) AND x * x + y * y < 1"


def range_source_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run request expanded into its trial indexes 0 .. n-1."""
    runs = load(spark, data_dir, "sim_runs")
    return expand_ranges(runs.select("run_id", "requested_trials"), "requested_trials", ["run_id"])


RANGE_SOURCE_SQL = """
SELECT run_id, s.seq FROM sim_runs, LATERAL (SELECT range AS seq FROM range(greatest(requested_trials, 0))) s
"""

RUN_ROW_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType(), False),
    T.StructField("requested_trials", T.LongType(), False),
    T.StructField("radius", T.DoubleType(), True),
])


def typed_rows_source_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run requests built under a declared schema; type or nullability breaks fail the build."""
    runs = load(spark, data_dir, "sim_runs")
    return conform(runs.select("run_id", "requested_trials", "radius"), RUN_ROW_SCHEMA)


TYPED_ROWS_SOURCE_SQL = "SELECT run_id, requested_trials, radius FROM sim_runs"


def table_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored trial table read by location and format."""
    return read_table(spark, Table(f"{data_dir.rstrip('/')}/trials.parquet", "parquet"))


TABLE_SCAN_SQL = "SELECT * FROM trials"


def table_overwrite_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """A run table stored, then overwritten with only its valid requests, read back."""
    runs = load(spark, data_dir, "sim_runs").select(*RUN_COLUMNS)
    table = scratch_lake(spark, "overwrite").table("bronze", "runs")
    overwrite_table(runs, table)
    overwrite_table(read_table(spark, table).where(F.col("requested_trials") > 0), table)
    return read_table(spark, table)


TABLE_OVERWRITE_SQL = "SELECT run_id, requested_trials, radius, scale FROM sim_runs WHERE requested_trials > 0"


def schema_guarded_overwrite_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored run table survives an overwrite attempt that would change its schema."""
    runs = load(spark, data_dir, "sim_runs").select(*RUN_COLUMNS)
    table = scratch_lake(spark, "guarded").table("bronze", "runs")
    overwrite_table(runs, table)
    changed = runs.withColumn("scale", F.col("scale").cast("string")).withColumn("note", F.lit("retyped"))
    try:
        overwrite_table(changed, table)
    except SchemaMismatchError:
        pass
    else:
        raise AssertionError("an overwrite changing the schema was accepted")
    return read_table(spark, table)


SCHEMA_GUARDED_OVERWRITE_SQL = "SELECT run_id, requested_trials, radius, scale FROM sim_runs"


def layer_tables_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """A table named runs stored under each layer root with its own subset, read back by layer."""
    runs = load(spark, data_dir, "sim_runs")
    lake = scratch_lake(spark, "layers")
    subsets = {
        "bronze": runs,
        "silver": runs.where(F.col("requested_trials") > 0),
        "gold": runs.where(F.col("seed").isNotNull()),
    }
    for layer, df in subsets.items():
        overwrite_table(df.select("run_id"), lake.table(layer, "runs"))
    parts = [read_table(spark, lake.table(layer, "runs")).select(F.lit(layer).alias("layer"), "run_id")
             for layer in subsets]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LAYER_TABLES_SQL = """
SELECT 'bronze' AS layer, run_id FROM sim_runs
UNION ALL SELECT 'silver', run_id FROM sim_runs WHERE requested_trials > 0
UNION ALL SELECT 'gold', run_id FROM sim_runs WHERE seed IS NOT NULL
"""


def stamp_processing_date_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run requests stamped with a pinned processing date."""
    runs = load(spark, data_dir, "sim_runs").select("run_id", "requested_trials", "logical_date")
    return stamp_date(runs, "processing_date", ESTIMATES_AS_OF)


STAMP_PROCESSING_DATE_SQL = ("SELECT run_id, requested_trials, logical_date, DATE '2026-03-05' AS processing_date "
                             "FROM sim_runs")
