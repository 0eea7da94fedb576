"""Stored tables addressed by location and format.

A :class:`Table` is a path plus a format. Reads fail loudly on a missing
location or an unavailable format; they never substitute an empty table.
Overwrites replace every row, keep the stored schema unless a change is
explicitly allowed, and leave the previous version readable if the write fails.

Parquet has no transaction log, so a Parquet overwrite writes the new rows to a
sibling staging directory first and then swaps directories by rename. The
replaced version stays beside the table (``_<name>.replaced-<stamp>``) for the
retention policy of the deployment to prune. The swap assumes one writer per
table and is two renames, not one atomic step. A note beside the table names both
directories while it lasts: a reader between them, or after a writer that
stopped there, reads the previous version, and the next write puts it back
first. A table that was removed has no swap under way and stays removed. With Delta the format's own
transaction log gives the same guarantees atomically and for concurrent
writers, and is the recommended format on object stores where a rename is a
copy.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SUPPORTED_FORMATS = ("parquet", "delta", "orc", "json", "csv")


class SchemaMismatchError(ValueError):
    """A write would change the stored schema without permission."""


class FormatUnavailableError(RuntimeError):
    """The requested table format has no connector in this session."""


@dataclass(frozen=True)
class Table:
    """A stored table: its location and format."""

    path: str
    fmt: str = "parquet"
    options: dict = field(default_factory=dict, hash=False, compare=False)

    def __post_init__(self):
        if self.fmt not in SUPPORTED_FORMATS:
            raise FormatUnavailableError(f"unknown table format {self.fmt!r}")


def source_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs_and_path(spark: SparkSession, path: str):
    jvm = _jvm(spark)
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def _require_format(spark: SparkSession, fmt: str) -> None:
    """Raise unless the session can resolve the data source ``fmt``."""
    if fmt in ("parquet", "orc", "json", "csv"):
        return
    jvm = _jvm(spark)
    try:
        jvm.org.apache.spark.sql.execution.datasources.DataSource.lookupDataSource(
            fmt, spark._jsparkSession.sessionState().conf()
        )
    except Exception as exc:  # py4j wraps the JVM's ClassNotFound / DATA_SOURCE_NOT_FOUND
        raise FormatUnavailableError(
            f"table format {fmt!r} is not available in this session"
        ) from exc


def _swap_note(spark: SparkSession, target):
    return _jvm(spark).org.apache.hadoop.fs.Path(target.getParent(), f"_{target.getName()}.swap")


def _current_path(spark: SparkSession, table: Table) -> str | None:
    """Where the latest complete version lies: the table's path, or the version moved aside
    by an overwrite that stopped before the new one was in place."""
    fs, target = _fs_and_path(spark, table.path.rstrip("/"))
    if fs.exists(target):
        return table.path
    note = _swap_note(spark, target)
    if table.fmt == "delta" or not fs.exists(note):
        return None
    stream = fs.open(note)
    try:
        kept, staged = _jvm(spark).org.apache.commons.io.IOUtils.toString(stream, "UTF-8").splitlines()
    finally:
        stream.close()
    kept, staged = (_fs_and_path(spark, path)[1] for path in (kept, staged))
    # once the new version has left its staging place the swap was complete, and the table was removed later
    return kept.toString() if fs.exists(kept) and fs.exists(staged) else None


def _recover(spark: SparkSession, table: Table) -> None:
    """Before a write: put the version back that a stopped overwrite had moved aside."""
    current = _current_path(spark, table)
    if current is not None and current != table.path:
        fs, target = _fs_and_path(spark, table.path.rstrip("/"))
        if not fs.rename(_fs_and_path(spark, current)[1], target):
            raise OSError(f"could not restore the previous version of {table.path}")


def table_exists(spark: SparkSession, table: Table) -> bool:
    if _current_path(spark, table) is None:
        return False
    if table.fmt == "delta":
        return path_exists(spark, table.path.rstrip("/") + "/_delta_log")
    return True


def read_table(spark: SparkSession, table: Table, schema: StructType | None = None) -> DataFrame:
    """The latest stored state of ``table``: every row and column as stored."""
    _require_format(spark, table.fmt)
    current = _current_path(spark, table)
    if current is None:
        raise FileNotFoundError(f"no table at {table.path}")
    reader = spark.read.format(table.fmt).options(**table.options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(current)


def schema_signature(schema: StructType) -> list[tuple[str, str]]:
    """Names and types in order, ignoring nullability and metadata."""
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(stored: StructType, new: StructType) -> None:
    """Raise :class:`SchemaMismatchError` when names or types differ."""
    old_sig, new_sig = schema_signature(stored), schema_signature(new)
    if old_sig != new_sig:
        old_d, new_d = dict(old_sig), dict(new_sig)
        changed = sorted(
            {n for n in set(old_d) | set(new_d) if old_d.get(n) != new_d.get(n)}
        )
        raise SchemaMismatchError(
            f"schema differs from the stored table in columns {changed}; "
            "pass overwrite_schema=True to replace it"
        )


def _stored_schema(spark: SparkSession, table: Table) -> StructType | None:
    if not table_exists(spark, table):
        return None
    return read_table(spark, table).schema


def overwrite_table(df: DataFrame, table: Table, overwrite_schema: bool = False) -> Table:
    """Create ``table`` or replace all of its rows with ``df``.

    The stored schema is kept unless ``overwrite_schema`` is set: a changed
    column name, type or column set raises before anything is written.
    Empty input leaves an empty table with its schema.
    """
    spark = df.sparkSession
    _require_format(spark, table.fmt)
    _recover(spark, table)
    stored = _stored_schema(spark, table)
    if stored is not None and not overwrite_schema:
        check_schema(stored, df.schema)
    if table.fmt == "delta":
        writer = df.write.format("delta").mode("overwrite").options(**table.options)
        if overwrite_schema:
            writer = writer.option("overwriteSchema", "true")
        writer.save(table.path)
        return table
    _swap_in(df, table)
    return table


def _token() -> str:
    return f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


def _staging_for(spark: SparkSession, table: Table, token: str):
    fs, target = _fs_and_path(spark, table.path.rstrip("/"))
    jvm = _jvm(spark)
    return fs, target, jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_{target.getName()}.staging-{token}")


def _place(spark: SparkSession, fs, staged, target, token: str, table: Table) -> None:
    """Move a fully written staging directory into the table's place."""
    jvm = _jvm(spark)
    if fs.exists(target):
        kept = jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_{target.getName()}.replaced-{token}")
        note = _swap_note(spark, target)
        out = fs.create(note, True)
        try:
            out.write(bytearray(f"{kept.toString()}\n{staged.toString()}".encode()))
        finally:
            out.close()
        if not fs.rename(target, kept):
            raise OSError(f"could not move the previous version of {table.path} aside")
        if not fs.rename(staged, target):
            fs.rename(kept, target)
            raise OSError(f"could not move the new version of {table.path} in place")
        fs.delete(note, False)  # our own note from this call
    else:
        fs.mkdirs(target.getParent())
        if not fs.rename(staged, target):
            raise OSError(f"could not move the new table into {table.path}")


def _swap_in(df: DataFrame, table: Table) -> None:
    spark = df.sparkSession
    token = _token()
    fs, target, staging = _staging_for(spark, table, token)
    try:
        df.write.format(table.fmt).options(**table.options).mode("errorifexists").save(
            staging.toString()
        )
    except BaseException:
        if fs.exists(staging):
            fs.delete(staging, True)  # our own staging directory from this call
        raise
    _place(spark, fs, staging, target, token, table)


def overwrite_split(df: DataFrame, reason: str, clean: Table, quarantine: Table,
                    overwrite_schema: bool = False) -> None:
    """Replace two tables from one pass over ``df``.

    Rows whose ``reason`` is null replace ``clean`` (without the reason
    column); the others replace ``quarantine``, stored partitioned by reason.
    The data is computed and written once, partitioned by ``reason``, and the
    partition directories are then moved into place, so an expensive input
    (a deduplicating shuffle, say) is never evaluated twice.
    """
    spark = df.sparkSession
    if clean.fmt != "parquet" or quarantine.fmt != "parquet":
        raise FormatUnavailableError("split overwrite writes Parquet tables")
    _recover(spark, clean)
    _recover(spark, quarantine)
    clean_df, quarantine_df = df.drop(reason), df
    for table, part in ((clean, clean_df), (quarantine, quarantine_df)):
        stored = _stored_schema(spark, table)
        if stored is not None and not overwrite_schema:
            check_schema(stored, _reorder_partition_last(part, reason) if table is quarantine else part.schema)
    token = _token()
    fs, _, staging = _staging_for(spark, quarantine, token)
    try:
        df.write.mode("errorifexists").partitionBy(reason).parquet(staging.toString())
    except BaseException:
        if fs.exists(staging):
            fs.delete(staging, True)  # our own staging directory from this call
        raise
    jvm = _jvm(spark)
    default = jvm.org.apache.hadoop.fs.Path(staging, f"{reason}=__HIVE_DEFAULT_PARTITION__")
    cfs, ctarget, cstaging = _staging_for(spark, clean, token)
    if fs.exists(default):
        if not fs.rename(default, cstaging):
            raise OSError("could not move the clean rows out of the staging directory")
    else:
        clean_df.limit(0).write.parquet(cstaging.toString())
    has_parts = any(st.isDirectory() for st in fs.listStatus(staging))
    if not has_parts:
        q_empty = jvm.org.apache.hadoop.fs.Path(staging.getParent(), f"{staging.getName()}-empty")
        ordered = [c for c in quarantine_df.columns if c != reason] + [reason]
        quarantine_df.select(*ordered).limit(0).write.parquet(q_empty.toString())
        staging = q_empty
    _place(spark, cfs, cstaging, ctarget, token, clean)
    _, qtarget = _fs_and_path(spark, quarantine.path.rstrip("/"))
    _place(spark, fs, staging, qtarget, token, quarantine)


def _reorder_partition_last(df: DataFrame, column: str) -> StructType:
    fields = [f for f in df.schema.fields if f.name != column] + [df.schema[column]]
    return StructType(fields)


def upsert_table(df: DataFrame, table: Table, key: list[str]) -> Table:
    """Replace the rows of ``table`` whose ``key`` occurs in ``df`` and add the new ones.

    Delta tables use ``MERGE``. A Parquet table is recomputed from the stored
    rows without those keys plus ``df`` and swapped in, so it suits keyed
    summary tables (one row per run, per window), not the raw facts.
    Applying the same rows twice leaves the same table.
    """
    spark = df.sparkSession
    _recover(spark, table)
    if not table_exists(spark, table):
        return overwrite_table(df, table)
    if table.fmt == "delta":
        _require_format(spark, "delta")
        view = f"upsert_source_{uuid.uuid4().hex[:8]}"
        df.createOrReplaceTempView(view)
        match = " AND ".join(f"t.`{k}` = s.`{k}`" for k in key)
        try:
            spark.sql(f"MERGE INTO delta.`{table.path}` t USING {view} s ON {match} "
                      "WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *")
        finally:
            spark.catalog.dropTempView(view)
        return table
    kept = read_table(spark, table).join(df.select(*key), key, "left_anti")
    return overwrite_table(kept.unionByName(df), table)


def append_table(df: DataFrame, table: Table) -> Table:
    """Append rows to ``table`` after checking its schema."""
    spark = df.sparkSession
    _require_format(spark, table.fmt)
    _recover(spark, table)
    stored = _stored_schema(spark, table)
    if stored is not None:
        check_schema(stored, df.schema)
    df.write.format(table.fmt).options(**table.options).mode("append").save(table.path)
    return table


@dataclass(frozen=True)
class Lake:
    """One root location per layer (bronze, silver, gold, ...) and a format.

    Roots are any Hadoop URI (``file:``, ``hdfs:``, ``s3a:``); object-store
    credentials belong in the session settings (see ``objectstore.s3a_conf``),
    never in a root or a table path.
    """

    roots: dict
    fmt: str = "parquet"

    def __post_init__(self):
        for layer, root in self.roots.items():
            if "@" in root.split("://", 1)[-1].split("/", 1)[0]:
                raise ValueError(f"root of layer {layer!r} carries credentials")

    def table(self, layer: str, name: str) -> Table:
        try:
            root = self.roots[layer]
        except KeyError:
            raise KeyError(f"unknown layer {layer!r}; known: {sorted(self.roots)}") from None
        return Table(f"{root.rstrip('/')}/{name}", self.fmt)

    def __repr__(self) -> str:
        return f"Lake(layers={sorted(self.roots)}, fmt={self.fmt!r})"
