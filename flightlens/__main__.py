"""Run one job from the command line.

    spark-submit --py-files flightlens.zip flightlens/__main__.py JOB DATA_DIR [options]
    python -m flightlens JOB DATA_DIR [--out PATH] [--show N] [--day D] [--start D --end D] [--out-dir P]

JOB is a job name from ``flightlens.plans`` (for example ``route_delay_stats``
or ``score_day``); DATA_DIR holds the input tables. The result is written as
Parquet to ``--out`` or, with ``--show``, printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from flightlens.plans import batch, model_jobs, model_watch, reports, stream_jobs
from flightlens.session import build_session

MODULES = (reports, model_jobs, model_watch, batch, stream_jobs)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and getattr(job, "__module__", "") == module.__name__ and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="flightlens", description="Run one flightlens job.")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result here as Parquet, replacing it")
    parser.add_argument("--show", type=int, default=0, help="print this many rows instead")
    parser.add_argument("--day", help="ISO date for daily jobs (default: the latest request day)")
    parser.add_argument("--start", help="first ISO date of a date-range job")
    parser.add_argument("--end", help="last ISO date of a date-range job")
    parser.add_argument("--out-dir", help="folder for the files a job writes (default: under spark.checkpoint.dir)")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    accepted = inspect.signature(job).parameters
    options = {name: value for name, value in
               {"day": args.day, "start": args.start, "end": args.end, "out_dir": args.out_dir}.items()
               if value is not None}
    unknown = sorted(set(options) - set(accepted))
    if unknown:
        parser.error(f"{args.job} takes no {', '.join('--' + u.replace('_', '-') for u in unknown)}")
    spark = build_session(f"flightlens-{args.job}")
    result = job(spark, args.data_dir, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
