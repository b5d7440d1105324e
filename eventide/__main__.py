"""Run one job from the command line.

    python -m eventide <job> <data_dir> --out <folder> [--master local[8]] [--conf k=v ...]

``<job>`` is a job function of ``eventide.plans`` (for example
``windowed_word_count``, ``board_churn``, ``topic_snapshot``); ``--list``
prints them. The job's result is written to ``<folder>/result`` as Parquet;
jobs that publish logs write them under ``<folder>`` too.
"""

from __future__ import annotations

import argparse
import inspect

from eventide.plans import churn, counts, logs, streams, wordcount
from eventide.session import build_session

MODULES = (wordcount, counts, churn, logs, streams)


def jobs() -> dict:
    """Public job functions of the plan modules, by name."""
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m eventide", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="folder for the result and published logs")
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], help="Spark setting key=value")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            print(f"{name}: {(registry[name].__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in registry or not args.data_dir or not args.out:
        parser.error("give a known job, a data folder and --out")
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(f"eventide-{args.job}", master=args.master, conf=conf)
    fn = registry[args.job]
    kwargs = {"out_dir": f"{args.out.rstrip('/')}/run"} if "out_dir" in inspect.signature(fn).parameters else {}
    fn(spark, args.data_dir, **kwargs).write.mode("errorifexists").parquet(f"{args.out.rstrip('/')}/result")
    spark.stop()


if __name__ == "__main__":
    main()
