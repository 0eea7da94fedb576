"""Tables stored so that filters on any of several columns skip most files.

Sorting by one column helps filters on that column alone. Here each column is cut into ranges of about
equal row counts, and the bits of the range numbers are interleaved: rows that are near in all
columns get near numbers and the same file. The smallest and largest values in the file footers then
rule out most files for a filter on either column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from montelake.operators.ordering import running_totals
from montelake.plans.estimates import load
from montelake.sources.tables import Table, overwrite_table, read_table
from montelake.workspace import scratch_path

#: Each column is cut into 2 ** BITS ranges.
BITS = 4


def _number(df: DataFrame, column: str) -> Column:
    """A column as numbers in the same order."""
    kind = dict(df.dtypes)[column]
    if kind.startswith("timestamp"):
        return F.datediff(F.col(column), F.lit("1970-01-01").cast("date")).cast("double")
    return F.unix_date(column).cast("double") if kind == "date" else F.col(column).cast("double")


def interleaved_ranges(df: DataFrame, columns: list[str]) -> Column:
    """The interleaved range numbers of ``columns``, whose bounds take one pass over them; nulls lie in the first range."""
    probes = [i / 2 ** BITS for i in range(1, 2 ** BITS)]
    numbers = {c: _number(df, c) for c in columns}
    bounds = df.agg(*[F.percentile_approx(n, probes).alias(c) for c, n in numbers.items()]).first()
    key = F.lit(0)
    for place, column in enumerate(columns):
        passed = sum((F.coalesce((numbers[column] > b).cast("int"), F.lit(0)) for b in sorted(set(bounds[column] or []))), F.lit(0))
        for bit in range(BITS):
            key = key + F.shiftleft(F.shiftright(passed, bit).bitwiseAND(1), bit * len(columns) + place)
    return key


def store_interleaved(df: DataFrame, table: Table, columns: list[str], files: int) -> Table:
    """Replace ``table`` with ``df``, in about ``files`` files of about equal size laid out by ``columns``.

    Within one range number rows are dealt by a hash, so that a very common value fills several files.
    """
    laid = df.withColumn("_near", interleaved_ranges(df, columns)).repartitionByRange(files, "_near", F.xxhash64(*df.columns))
    return overwrite_table(laid.drop("_near"), table)


def files_per_value(stored: DataFrame, value: Column) -> DataFrame:
    """For each ``value`` (whole numbers) its rows and the files that can hold it by their smallest and largest value."""
    rows = stored.select(value.alias("value"), F.col("_metadata.file_path").alias("file")).where("value IS NOT NULL")
    ranges = rows.groupBy("file").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    zero = F.lit(0).cast("long")
    steps = (rows.groupBy("value").agg(F.count("*").alias("n_items")).withColumns({"begun": zero, "ended": zero})
             .unionByName(ranges.select(F.col("low").alias("value"), zero.alias("n_items"), F.lit(1).alias("begun"), zero.alias("ended")))
             .unionByName(ranges.select(F.col("high").alias("value"), zero.alias("n_items"), zero.alias("begun"), F.lit(1).alias("ended"))))
    steps = steps.groupBy("value").agg(*[F.sum(c).alias(c) for c in ("n_items", "begun", "ended")])
    counted = running_totals(steps, "value", ["begun", "ended"])
    return counted.select("value", "n_items", (F.col("cum_begun") - F.col("cum_ended") + F.col("ended")).alias("n_files"))


def lineitem_two_way_layout_query(spark: SparkSession, data_dir: str, files: int = 144) -> DataFrame:
    """The share of files that a filter on supplier or on ship month has to read, for each of their values."""
    table = Table(f"{scratch_path(spark, 'two-way')}/lineitem")
    store_interleaved(load(spark, data_dir, "lineitem"), table, ["l_suppkey", "l_shipdate"], files)
    stored = read_table(spark, table)
    total = stored.select(F.col("_metadata.file_path").alias("file")).distinct().count()
    month = F.year("l_shipdate") * 12 + F.month("l_shipdate") - 1
    by_supplier = files_per_value(stored, F.col("l_suppkey")).select(
        F.lit("l_suppkey").alias("filter_column"), F.col("value").cast("string").alias("filter_value"), "n_items", "n_files")
    by_month = files_per_value(stored, month.cast("long")).select(
        F.lit("l_shipdate").alias("filter_column"), F.format_string("%04d-%02d", F.expr("value div 12"), F.col("value") % 12 + 1).alias("filter_value"),
        "n_items", "n_files")
    return by_supplier.union(by_month).withColumn("files_total", F.lit(total).cast("long"))
