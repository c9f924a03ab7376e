"""Run one job from the command line and write its result as Parquet.

    python -m logweave trending.hot_items /data/tables /data/out/hot_items
    python -m logweave streaming.trending.hot_items_stream /data/tables /data/out/hot_items_stream

The job is named as ``<module>.<function>`` below ``logweave.plans`` (or
``streaming.<module>.<function>`` for stream jobs), exactly as listed in
the README.  Every job takes the session and the data folder.
"""

from __future__ import annotations

import argparse
import importlib

from logweave.session import build_session


def resolve(name: str):
    """The job function for a dotted name such as ``trending.hot_items``."""
    module, _, func = name.rpartition(".")
    if not module:
        raise SystemExit(f"name a job as <module>.<function>, got {name!r}")
    package = "logweave." + module if module.startswith("streaming.") else "logweave.plans." + module
    job = getattr(importlib.import_module(package), func, None)
    if not callable(job):
        raise SystemExit(f"no job {name!r}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m logweave", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job name, e.g. trending.hot_items")
    parser.add_argument("data_dir", help="folder holding one <table>.parquet per input table")
    parser.add_argument("out", help="folder to write the result to, as Parquet")
    parser.add_argument("--master", default=None, help="Spark master; default from the environment")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session(f"logweave {args.job}", args.master)
    job(spark, args.data_dir).write.parquet(args.out)


if __name__ == "__main__":
    main()
