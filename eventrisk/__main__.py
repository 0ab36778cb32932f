"""Run one job from the command line and store its result as Parquet.

    python -m eventrisk <job> <input_dir> <output_dir> [--models folder] [--conf key=value ...]

Under ``spark-submit``, ship the package with ``--py-files`` and call
:func:`main` from a small launcher script.

``job`` is the name of any job in ``eventrisk.plans.preparation``, ``modeling``,
``inspection``, ``location`` or ``validation`` taking
``(spark, input_dir)``. The output folder must not exist yet. ``--models`` names
the folder of a model registry: fitting jobs append to it, and scoring jobs use
its newest model.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from eventrisk.plans import inspection, location, modeling, preparation, validation
from eventrisk.sources.store import TableStore


def available_jobs() -> dict:
    jobs = {}
    for module in (preparation, modeling, inspection, location, validation):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "input_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None, spark=None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="eventrisk", description="Run one eventrisk job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("input_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--models", help="folder of the model registry to fit into or score from")
    parser.add_argument("--conf", action="append", default=[], help="Spark setting key=value")
    args = parser.parse_args(argv)
    if args.models and "models" not in inspect.signature(jobs[args.job]).parameters:
        parser.error(f"{args.job} uses no model registry")
    if spark is None:
        from eventrisk.session import build_session
        conf = dict(item.split("=", 1) for item in args.conf)
        spark = build_session(conf=conf)
    registry = {"models": TableStore(spark, args.models)} if args.models else {}
    result = jobs[args.job](spark, args.input_dir, **registry)
    result.write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
