"""Run one job from the command line.

    python -m cardlake JOB FOLDER [--out PATH] [--show N] [--master URL]

JOB is the name of a job in ``cardlake.plans`` or ``cardlake.streaming.jobs``
(for example ``card_master`` or ``quality_report``); FOLDER holds the tables as
``<name>.parquet``. The result is written as Parquet to ``--out`` or shown.
"""

from __future__ import annotations

import argparse
import inspect

from cardlake.plans import cards, quality, reports, warehouse
from cardlake.session import build_session
from cardlake.streaming import jobs as streams

MODULES = (reports, cards, quality, warehouse, streams)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and fn.__module__ == module.__name__:
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m cardlake", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(args.master)
    result = job(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
