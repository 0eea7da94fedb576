"""Where jobs put intermediate tables and checkpoints.

Jobs never pick a machine-local folder: scratch space lives under the shared
directory the cluster names in ``spark.checkpoint.dir`` (or the checkpoint
directory already set on the context), so any executor can read what another
one wrote and lineage can be cut with reliable checkpoints.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint directory; raises when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        # single-machine mode: every executor shares this machine's disk
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="montelake-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "no shared checkpoint directory: set spark.checkpoint.dir for the cluster"
    )


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique location under the shared directory for one job run."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialize ``df`` to the reliable checkpoint directory and return the copy.

    Used where a plan is read by several later jobs or must not be recomputed
    from non-replayable inputs after an executor is lost.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers.

    Jobs that run Python on the workers (UDFs, ``mapInPandas``) refer to
    functions of this package; the package is zipped once per application
    into the shared directory and added with ``addPyFile``, the way any
    Spark application distributes its Python code.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    target = f"{scratch_path(spark, 'pyfiles')}/montelake.zip"
    jvm = sc._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(target)
    out = hpath.getFileSystem(sc._jsc.hadoopConfiguration()).create(hpath, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
