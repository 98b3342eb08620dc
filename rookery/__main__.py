"""Command line: ``python -m rookery <job> <data_dir> [--master URL]``.

``report`` runs the end-to-end job (parse once, four reports, timings); any other name runs
that job from ``rookery.plans`` and shows its result.
"""

from __future__ import annotations

import argparse
import importlib

from rookery.session import build_session

MODULES = ["games", "reports", "profile", "exports", "quality", "players", "estimates", "feed",
           "streams", "runs"]


def find_job(name: str):
    for module in MODULES:
        mod = importlib.import_module(f"rookery.plans.{module}")
        job = getattr(mod, name, None)
        if callable(job):
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="rookery", description=__doc__)
    parser.add_argument("job", help="'report' or the name of a job in rookery.plans")
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--rows", type=int, default=50, help="rows to show")
    args = parser.parse_args(argv)
    spark = build_session(f"rookery-{args.job}", master=args.master)
    if args.job == "report":
        find_job("first_move_advantage_run")(spark, args.data_dir, show=True).show()
    else:
        find_job(args.job)(spark, args.data_dir).show(args.rows, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
