"""Run one job over a folder of tables: ``python -m dqforge JOB FOLDER [--show N | --output PATH]``.

``JOB`` is the name of a job function in ``dqforge.plans`` or
``dqforge.streaming`` (for example ``profile_tables`` or
``check_orphans``); ``--list`` prints them all. ``--namespace NAME`` instead
injects the standard defects into the tables stored there. The result is shown, or
written as Parquet to ``--output``. On a cluster, submit this module with the
cluster's own Spark settings; locally it starts a ``local[*]`` session.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from dqforge.plans import cleansing, events, formats, generation, history, injection, order_states, profiling, relations, segments, storage, validation
from dqforge.streaming import quality, settlement

MODULES = (cleansing, injection, validation, profiling, relations, segments, order_states, events, formats, history, generation, storage, quality, settlement)


def jobs() -> dict[str, object]:
    """Every public function of the job modules taking ``spark, folder`` and nothing else that is required."""
    found = {}
    for module in MODULES:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or function.__module__ != module.__name__:
                continue
            parameters = list(inspect.signature(function).parameters.values())
            names = [p.name for p in parameters]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in parameters[2:])
            if names[:2] == ["spark", "folder"] and rest_optional:
                found[name] = function
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m dqforge", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--output", help="write the result as Parquet to this path instead of showing it")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints, if the session has none")
    parser.add_argument("--namespace", help="inject defects into the retail tables of this catalog namespace, instead of running a job")
    parser.add_argument("--run-id", default="run_001", help="label of the injection run")
    parser.add_argument("--seed", type=int, default=42, help="seed of the injection run")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not (args.job or args.namespace):
        for name in sorted(available):
            summary = (inspect.getdoc(available[name]) or "").splitlines()[0]
            print(f"{name:38s} {summary}")
        return 0
    if not args.namespace and (args.job not in available or not args.folder):
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    spark = SparkSession.builder.appName(f"dqforge-{args.job or 'inject'}").getOrCreate()
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    if args.namespace:
        result = storage.inject_namespace(spark, args.namespace, args.run_id, args.seed)
    else:
        result = available[args.job](spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
