"""Command line: run one job over a folder of input tables.

    python -m jobpulse role_share /data/jobs --show 20
    python -m jobpulse api_postings_load /data/jobs --output /data/out/stored_postings
    python -m jobpulse latest_run_upsert /data/jobs --stored-dir /data/stored_postings
    python -m jobpulse load_run /data/jobs --run-id 7 --stored-dir /data/stored_postings --extract-dir /data/extracts
    python -m jobpulse --list

Without a master in the environment the job runs on local cores; under
spark-submit it uses the cluster session.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from jobpulse.plans import api, exports, history, listings, streams

MODULES = [listings, history, api, exports, streams]


def jobs() -> dict:
    """Every public job: functions of (spark, base_dir) in the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="jobpulse", description="Run one job-market job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("input", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--stored-dir", help="folder of the stored postings table that loads read and replace")
    parser.add_argument("--extract-dir", help="folder that CSV extracts are written to, replacing earlier ones")
    parser.add_argument("--run-id", type=int, help="the fetch run that load_run merges")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.input:
        parser.error(f"unknown job {args.job!r} or missing input folder; see --list")
    accepted = inspect.signature(available[args.job]).parameters
    options = {name: getattr(args, name) for name in ("stored_dir", "extract_dir", "run_id") if getattr(args, name) is not None}
    for name in options:
        if name not in accepted:
            parser.error(f"{args.job} takes no --{name.replace('_', '-')}")
    for name, parameter in list(accepted.items())[2:]:
        if parameter.default is parameter.empty and name not in options:
            parser.error(f"{args.job} needs --{name.replace('_', '-')}")
    from jobpulse.session import build_session

    spark = build_session()
    result = available[args.job](spark, args.input, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
