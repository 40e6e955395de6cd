"""Run one job from the command line and write its result as Parquet.

    python -m furlong JOB ROOT OUTPUT [--master local[8]]

JOB is a function name in :mod:`furlong.plans.jobs` (for example
``transform_horse_results``), ROOT the folder holding the tables and OUTPUT
the folder to write. The output folder must not exist yet.
"""

from __future__ import annotations

import argparse

from furlong.plans import jobs
from furlong.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m furlong")
    parser.add_argument("job")
    parser.add_argument("root")
    parser.add_argument("output")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job, None)
    if job is None or args.job.startswith("_"):
        parser.error(f"unknown job {args.job!r}")
    spark = build_session(args.master, app=f"furlong-{args.job}")
    job(spark, args.root).write.mode("errorifexists").parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
