"""Run one job from the command line.

    python -m lakeflat <job> <input-folder> [--out PATH] [--format parquet|csv|json] [--show N]
                           [--set NAME=VALUE ...]
    python -m lakeflat --list

``<input-folder>`` holds the input tables as ``<table>.parquet``. With ``--out`` the result
is written there (replacing what was there); otherwise ``--show`` rows are printed. The
session comes from ``spark-submit`` settings when launched that way, else a local one.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from lakeflat.jobs import films, weather


def available_jobs() -> dict:
    """Every runnable job: public functions of the job modules taking (spark, root)."""
    jobs = {}
    for module in (weather, films):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m lakeflat", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job, such as run_date=2026-04-21")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.list:
        for name, fn in sorted(jobs.items()):
            print(f"{name:34} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in jobs or not args.root:
        parser.error(f"give a job and an input folder; jobs: {', '.join(sorted(jobs))}")

    parameters = inspect.signature(jobs[args.job]).parameters
    known = list(parameters)[2:]
    settings = dict(pair.partition("=")[::2] for pair in args.set)
    if wrong := sorted(set(settings) - set(known)):
        parser.error(f"{args.job} has no parameter {', '.join(wrong)}; it has: {', '.join(known) or 'none'}")

    for name, value in settings.items():  # numbers are taken as such where the default is one
        kind = type(parameters[name].default)
        if kind in (int, float):
            try:
                settings[name] = kind(value)
            except ValueError:
                parser.error(f"{name} must be a number, not {value!r}")

    from lakeflat.session import build_session

    spark = build_session()
    result = jobs[args.job](spark, args.root, **settings)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true").option("escape", '"')
        getattr(writer, args.format)(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
