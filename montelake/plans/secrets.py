"""Connection records, secret detection and redaction.

Stored connection records (``conn_settings``) hold database passwords and
object-store keys. These jobs turn them into the settings jobs need without
exposing any secret, find clear-text copies of the secrets in task logs and
run settings, and produce redacted logs.

The secrets are few (one table of connection records), so they are gathered
into a single row, checked for size, and attached to every text row with a
broadcast. They travel as data, never as literals in a query plan, so they do
not show up in ``explain`` output or in logged plans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from montelake.functions.text import strip_space, trimmed_lower
from montelake.operators.joins import bounded_broadcast
from montelake.plans.estimates import load

MASK = "******"
# At most this many secrets are attached to each text row.
MAX_SECRETS = 10_000


def extra_value(extra, key: str) -> Column:
    """A top-level value of a JSON settings object whose key may contain dots."""
    return F.get_json_object(extra, f"$['{key}']")


def connection_settings_resolution(conns: DataFrame) -> DataFrame:
    """JDBC URLs and object-store endpoints per connection, with secrets reduced to flags."""
    ctype = trimmed_lower("conn_type")
    host = trimmed_lower("host")
    port = F.coalesce(F.col("port"), F.lit(5432)).cast("string")
    url = F.when(F.col("host").isNotNull() & F.col("db_name").isNotNull(),
                 F.concat(F.lit("jdbc:postgresql://"), host, F.lit(":"), port, F.lit("/"), F.col("db_name")))
    endpoint = strip_space(extra_value("extra", "s3a.endpoint"))
    access = extra_value("extra", "s3a.access.key")
    secret = extra_value("extra", "s3a.secret.key")
    has_keys = F.coalesce((F.length(access) > 0) & (F.length(secret) > 0), F.lit(False))
    is_pg, is_http = ctype == "postgres", ctype == "http"
    return conns.where(ctype.isin("postgres", "http")).select(
        "conn_id", "conn_type",
        F.when(is_pg, url).alias("jdbc_url"),
        F.when(is_http, endpoint).alias("endpoint"),
        F.col("login").alias("user"),
        F.coalesce(F.length("password") > 0, F.lit(False)).alias("password_set"),
        F.when(is_http, has_keys).otherwise(F.lit(False)).alias("has_keys"),
    )


def connection_settings_resolution_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return connection_settings_resolution(load(spark, data_dir, "conn_settings"))


CONNECTION_SETTINGS_RESOLUTION_SQL = """
SELECT conn_id, conn_type,
  CASE WHEN lower(trim(conn_type)) = 'postgres' AND host IS NOT NULL AND db_name IS NOT NULL
       THEN 'jdbc:postgresql://' || lower(trim(host)) || ':' || coalesce(port, 5432) || '/' || db_name END AS jdbc_url,
  CASE WHEN lower(trim(conn_type)) = 'http' THEN trim(json_extract_string(extra, '$."s3a.endpoint"')) END AS endpoint,
  login AS "user",
  coalesce(length(password) > 0, false) AS password_set,
  CASE WHEN lower(trim(conn_type)) = 'http'
       THEN coalesce(length(json_extract_string(extra, '$."s3a.access.key"')) > 0
                     AND length(json_extract_string(extra, '$."s3a.secret.key"')) > 0, false)
       ELSE false END AS has_keys
FROM conn_settings WHERE lower(trim(conn_type)) IN ('postgres', 'http')
"""


def stored_secrets(conns: DataFrame) -> DataFrame:
    """conn_id and secret: each non-empty password and object-store secret key."""
    pw = conns.select("conn_id", F.col("password").alias("secret"))
    key = conns.select("conn_id", extra_value("extra", "s3a.secret.key").alias("secret"))
    return pw.unionByName(key).where(F.length("secret") > 0).distinct()


def _secret_row(conns: DataFrame) -> DataFrame:
    """All secrets in one row, longest first (ties by text), as ``secrets``."""
    s = stored_secrets(conns)
    one = s.agg(F.array_sort(
        F.collect_list(F.struct(
            (-F.length("secret")).alias("neg_len"), F.col("secret"), F.col("conn_id"))),
    ).alias("secrets"))
    if s.limit(MAX_SECRETS + 1).count() > MAX_SECRETS:
        raise ValueError(f"more than {MAX_SECRETS} stored secrets")
    return bounded_broadcast(one, 1)


def _with_secrets(texts: DataFrame, conns: DataFrame) -> DataFrame:
    # the secret row is a global aggregate: exactly one row, so each text row gets one copy
    return texts.crossJoin(_secret_row(conns))


def occurrences(text: Column, secret: Column) -> Column:
    """Non-overlapping occurrences of ``secret`` in ``text``, scanning left to right."""
    return ((F.length(text) - F.length(F.replace(text, secret, F.lit("")))) / F.length(secret)).cast("long")


def secret_leaks(texts: DataFrame, conns: DataFrame, source: str, id_col: str, text_col: str) -> DataFrame:
    """Rows (source, record_id, conn_id, n_occurrences) for every secret found in ``text_col``."""
    base = texts.select(F.col(id_col).cast("long").alias("record_id"), F.col(text_col).alias("t")) \
        .where(F.col("t").isNotNull())
    hits = _with_secrets(base, conns).select(
        "record_id",
        F.explode(F.transform("secrets", lambda s: F.struct(
            s["conn_id"].alias("conn_id"), occurrences(F.col("t"), s["secret"]).alias("n")))).alias("h"),
    ).where(F.col("h.n") > 0)
    return hits.groupBy("record_id", F.col("h.conn_id").alias("conn_id")).agg(
        F.sum("h.n").cast("long").alias("n_occurrences")
    ).select(F.lit(source).alias("source"), "record_id", "conn_id", "n_occurrences")


def secret_leak_scan(conns: DataFrame, attempts: DataFrame, runs: DataFrame) -> DataFrame:
    """Task logs and run settings that contain a stored secret in clear text."""
    return secret_leaks(attempts, conns, "task_attempts", "attempt_id", "log_excerpt").unionByName(
        secret_leaks(runs, conns, "sim_runs", "run_id", "conf"))


def secret_leak_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    conns, attempts, runs = load(spark, data_dir, "conn_settings", "task_attempts", "sim_runs")
    return secret_leak_scan(conns, attempts, runs)


_SECRETS_SQL = """
SELECT DISTINCT conn_id, secret FROM (
  SELECT conn_id, password AS secret FROM conn_settings
  UNION ALL SELECT conn_id, json_extract_string(extra, '$."s3a.secret.key"') FROM conn_settings)
WHERE length(secret) > 0
"""

SECRET_LEAK_SCAN_SQL = f"""
WITH s AS ({_SECRETS_SQL}),
t AS (SELECT 'task_attempts' AS source, attempt_id AS record_id, log_excerpt AS txt FROM task_attempts
      UNION ALL SELECT 'sim_runs', run_id, conf FROM sim_runs)
SELECT source, record_id, s.conn_id,
       sum((length(txt) - length(replace(txt, s.secret, ''))) // length(s.secret))::BIGINT AS n_occurrences
FROM t, s WHERE txt IS NOT NULL AND contains(txt, s.secret)
GROUP BY source, record_id, s.conn_id
"""


def redact(text: Column, secrets: Column) -> Column:
    """``text`` with every occurrence of each secret replaced by the mask, longest first."""
    return F.aggregate(secrets, text, lambda acc, s: F.replace(acc, s["secret"], F.lit(MASK)))


def redact_task_logs(attempts: DataFrame, conns: DataFrame) -> DataFrame:
    """attempt_id and the log with every stored secret masked; null logs stay null."""
    base = attempts.select("attempt_id", "log_excerpt")
    return _with_secrets(base, conns).select(
        "attempt_id", redact(F.col("log_excerpt"), F.col("secrets")).alias("log_excerpt"))


def redact_task_logs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task logs with secrets masked, stored as the shareable log table and read back."""
    from montelake.plans.refresh_jobs import scratch_lake
    from montelake.sources.tables import overwrite_table, read_table

    attempts, conns = load(spark, data_dir, "task_attempts", "conn_settings")
    table = scratch_lake(spark, "redacted-logs").table("gold", "task_logs_redacted")
    overwrite_table(redact_task_logs(attempts, conns), table)
    return read_table(spark, table)
