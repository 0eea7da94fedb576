"""Run one job from the command line, typically through ``spark-submit``.

``land``, ``refine`` and ``publish`` run one stage of a refresh on given locations (see ``plans.submitted``):

    spark-submit --py-files montelake.zip -m montelake refine \\
        --bronze s3a://bronze/orders --silver s3a://silver/orders --as-of 2026-03-05 --connections /config/conn_settings

Any other name is a job over the tables of a folder:

    spark-submit --py-files montelake.zip -m montelake late_arrivals_report \\
        --data-dir s3a://landing/ --out s3a://gold/late_arrivals/

Jobs are the ``<name>_query`` functions of the job modules (or ``<name>``
itself); each reads ``<data-dir>/<table>.parquet`` and its result is written
to ``--out`` (Parquet, replacing earlier rows) or shown when no output is given.
"""

from __future__ import annotations

import argparse
import importlib
import sys
from pkgutil import iter_modules

from montelake import plans
from montelake.plans import submitted


def find_job(name: str):
    for mod_name in [*(f"montelake.plans.{m.name}" for m in iter_modules(plans.__path__)), "montelake.streaming.jobs"]:
        mod = importlib.import_module(mod_name)
        for attr in (f"{name}_query", name):
            fn = getattr(mod, attr, None)
            if callable(fn) and fn.__code__.co_argcount >= 2 and fn.__code__.co_varnames[:2] == ("spark", "data_dir"):
                return fn
    raise SystemExit(f"unknown job {name!r}")


def _session(job: str):
    from pyspark.sql import SparkSession

    return SparkSession.builder.appName(f"montelake-{job}").config("spark.ui.enabled", "false").getOrCreate()


def main(argv=None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] in submitted.JOBS:
        submitted.parser().parse_args(argv)  # wrong arguments fail before a session starts
        print(submitted.run_job(_session(argv[0]), argv))
        return
    parser = argparse.ArgumentParser(prog="montelake", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("--data-dir", required=True)
    parser.add_argument("--out")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when no --out is given")
    args = parser.parse_args(argv)

    from montelake.sources.tables import Table, overwrite_table

    spark = _session(args.job)
    result = find_job(args.job)(spark, args.data_dir)
    if args.out:
        overwrite_table(result, Table(args.out), overwrite_schema=True)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
