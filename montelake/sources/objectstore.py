"""Settings for S3-compatible object stores and the Delta table format.

Spark reads these at session start, so they are returned as plain dicts for
whoever builds the session (``SparkSession.builder.config(map=...)`` or
``spark-submit --conf``); operators never change a running session.
"""

from __future__ import annotations


class Secret(str):
    """A string whose ``repr`` hides its value."""

    def __repr__(self) -> str:
        return "Secret('******')"


def s3a_conf(endpoint: str, access_key: str, secret_key: str,
             path_style: bool = True) -> dict:
    """Hadoop S3A settings for a custom endpoint with static keys and V4 signing."""
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.access.key": access_key,
        "spark.hadoop.fs.s3a.secret.key": Secret(secret_key),
        "spark.hadoop.fs.s3a.path.style.access": "true" if path_style else "false",
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
        "spark.hadoop.fs.AbstractFileSystem.s3a.impl": "org.apache.hadoop.fs.s3a.S3A",
        "spark.hadoop.fs.s3a.aws.credentials.provider":
            "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider",
        "spark.hadoop.com.amazonaws.services.s3.enableV4": "true",
    }


def delta_conf() -> dict:
    """Session settings that enable the Delta format when its jar is present."""
    return {
        "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
        "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
    }


def redacted(conf: dict) -> dict:
    """A copy of a settings dict safe to print or log."""
    hidden = ("secret", "password", "access.key", "token")
    return {k: ("******" if any(h in k.lower() for h in hidden) else v)
            for k, v in conf.items()}
