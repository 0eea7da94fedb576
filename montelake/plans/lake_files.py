"""What the lake's tables occupy in the object store, and which files can go."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from montelake.operators.joins import join_lookup
from montelake.plans.estimates import load

#: Time of the file listing that the registered retention job works on, in UTC.
LISTED_AT = "2026-03-02 00:00:00"


def lake_table_health(commits: DataFrame, files: DataFrame) -> DataFrame:
    """Per table: its live version, the replaced versions that are still stored, leftover files, and all sizes.

    A file without a committed write of its table is a leftover. Files are summed per write first,
    so one row per write meets the commit history.
    """
    versions = (commits.where(F.col("status") == "committed")
                .select("table_path", "commit_id", "committed_at", F.col("num_files").cast("long").alias("num_files")))
    stored = files.groupBy("table_path", "commit_id").agg(F.count("*").alias("n"), F.sum("size_bytes").alias("bytes"))
    tables = commits.select("table_path").distinct()
    rows = (versions.join(stored, ["table_path", "commit_id"], "full")
            .withColumns({"n": F.coalesce("n", F.lit(0)), "bytes": F.coalesce("bytes", F.lit(0))})
            .unionByName(tables, allowMissingColumns=True))
    version = F.col("committed_at").isNotNull()
    kept = version & (F.col("n") > 0)
    found = rows.groupBy("table_path").agg(
        F.max(F.when(version, F.struct("committed_at", "commit_id", "num_files", "n", "bytes"))).alias("live"),
        F.count_if(kept).alias("n_kept"), F.coalesce(F.sum(F.when(kept, F.col("bytes"))), F.lit(0)).alias("kept_bytes"),
        F.min(F.when(kept, F.col("committed_at"))).alias("oldest"),
        F.coalesce(F.sum(F.when(~version, F.col("n"))), F.lit(0)).alias("n_leftover"),
        F.coalesce(F.sum(F.when(~version, F.col("bytes"))), F.lit(0)).alias("leftover_bytes"))
    live_bytes = F.coalesce("live.bytes", F.lit(0))
    n_replaced = F.col("n_kept") - F.coalesce((F.col("live.n") > 0).cast("long"), F.lit(0))
    return found.select(
        "table_path", F.col("live.commit_id").alias("live_commit_id"), F.col("live.committed_at").alias("live_committed_at"),
        live_bytes.alias("live_bytes"), (F.col("live.n") == F.col("live.num_files")).alias("live_complete"),
        n_replaced.alias("n_replaced"), (F.col("kept_bytes") - live_bytes).alias("replaced_bytes"),
        F.when(n_replaced > 0, F.col("oldest")).alias("oldest_replaced_at"), "n_leftover", "leftover_bytes")


def lake_table_health_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake_table_health(*load(spark, data_dir, "table_commits", "lake_files"))


LAKE_TABLE_HEALTH_SQL = """
WITH v AS (SELECT *, row_number() OVER (PARTITION BY table_path ORDER BY committed_at DESC, commit_id DESC) = 1 AS live
           FROM table_commits WHERE status = 'committed'),
f AS (SELECT l.table_path, l.size_bytes, v.commit_id, v.committed_at, v.live
      FROM lake_files l LEFT JOIN v ON v.table_path = l.table_path AND v.commit_id = l.commit_id),
t AS (SELECT table_path FROM table_commits UNION SELECT table_path FROM lake_files),
s AS (SELECT table_path, coalesce(sum(size_bytes) FILTER (WHERE live), 0) AS live_bytes, count(*) FILTER (WHERE live) AS n_live,
             count(DISTINCT commit_id) FILTER (WHERE NOT live) AS n_replaced,
             coalesce(sum(size_bytes) FILTER (WHERE NOT live), 0) AS replaced_bytes,
             min(committed_at) FILTER (WHERE NOT live) AS oldest_replaced_at,
             count(*) FILTER (WHERE live IS NULL) AS n_leftover,
             coalesce(sum(size_bytes) FILTER (WHERE live IS NULL), 0) AS leftover_bytes FROM f GROUP BY table_path)
SELECT t.table_path, v.commit_id AS live_commit_id, v.committed_at AS live_committed_at,
       coalesce(live_bytes, 0)::BIGINT AS live_bytes, coalesce(n_live, 0) = v.num_files AS live_complete,
       coalesce(n_replaced, 0) AS n_replaced, coalesce(replaced_bytes, 0)::BIGINT AS replaced_bytes, oldest_replaced_at,
       coalesce(n_leftover, 0) AS n_leftover, coalesce(leftover_bytes, 0)::BIGINT AS leftover_bytes
FROM t LEFT JOIN s USING (table_path) LEFT JOIN v ON v.table_path = t.table_path AND v.live
"""


def removable_files(commits: DataFrame, files: DataFrame, as_of: str, retention_days: int = 7) -> DataFrame:
    """Files of versions replaced, and leftovers written, at least ``retention_days`` before ``as_of`` (UTC).

    A version was replaced by then exactly when it is older than the last version committed by
    then, so one row per table decides and no history is sorted.
    """
    cutoff = F.expr(f"timestamp'{as_of}+00:00' - INTERVAL {int(retention_days)} DAYS")
    versions = commits.where(F.col("status") == "committed").select(
        "table_path", "commit_id", F.struct("committed_at", "commit_id").alias("version"))
    current = (versions.where(F.col("version.committed_at") <= cutoff)
               .groupBy("table_path").agg(F.max("version").alias("current")))
    placed = join_lookup(files.join(versions, ["table_path", "commit_id"], "left"), current, "table_path", "left")
    reason = (F.when(F.col("version") < F.col("current"), "replaced")
              .when(F.col("version").isNull() & (F.col("modified_at") <= cutoff), "leftover"))
    return placed.select("file_id", "table_path", "size_bytes", reason.alias("reason")).where("reason IS NOT NULL")


def lake_retention_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return removable_files(*load(spark, data_dir, "table_commits", "lake_files"), LISTED_AT)


LAKE_RETENTION_SQL = """
WITH v AS (SELECT *, lead(committed_at) OVER (PARTITION BY table_path ORDER BY committed_at, commit_id) AS replaced_at
           FROM table_commits WHERE status = 'committed'),
f AS (SELECT l.*, v.commit_id AS version, v.replaced_at
      FROM lake_files l LEFT JOIN v ON v.table_path = l.table_path AND v.commit_id = l.commit_id)
SELECT file_id, table_path, size_bytes, CASE WHEN version IS NULL THEN 'leftover' ELSE 'replaced' END AS reason FROM f
WHERE CASE WHEN version IS NULL THEN modified_at ELSE replaced_at END <= '2026-02-23 00:00:00+00'::TIMESTAMPTZ
"""
