"""Run one report from the command line.

    python -m wreckon county_rates --data /data/landing --out /data/reports/county_rates
    python -m wreckon county_rates --data /data/landing --show 20
    python -m wreckon hourly_counts --data /data/landing --state TX --period 2018 --county Travis
    python -m wreckon hourly_counts --data /data/landing --incidents /data/incidents
    python -m wreckon --list

The report name is looked up as ``<name>_job`` in the plan and streaming modules.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys
from dataclasses import replace

from wreckon.config import DEFAULT

MODULES = [
    "wreckon.plans.prepare", "wreckon.plans.maintenance", "wreckon.plans.dimensions",
    "wreckon.plans.demographics", "wreckon.plans.rates", "wreckon.plans.conditions",
    "wreckon.plans.temporal", "wreckon.plans.spatial", "wreckon.plans.quality",
    "wreckon.plans.browse", "wreckon.plans.browse_index", "wreckon.plans.placement",
    "wreckon.plans.secondary", "wreckon.plans.durations", "wreckon.plans.forecast",
    "wreckon.plans.dashboard", "wreckon.plans.model", "wreckon.streaming.incident_stream",
]


def find_job(name: str):
    for module_name in MODULES:
        module = importlib.import_module(module_name)
        job = getattr(module, f"{name}_job", None)
        if callable(job) and job.__module__ == module.__name__:
            return job
    raise SystemExit(f"unknown report {name!r}; see --list")


def report_names() -> list[str]:
    names = []
    for module_name in MODULES:
        module = importlib.import_module(module_name)
        names += [n[: -len("_job")] for n, f in vars(module).items()
                  if n.endswith("_job") and callable(f) and f.__module__ == module.__name__]
    return sorted(names)


def chosen_arguments(job, state: str | None, period: str | None, incidents: str | None = None) -> dict:
    """The job's arguments for a state, period and stored incident table; one that the job doesn't have is an error."""
    cfg = replace(DEFAULT, state=state or DEFAULT.state, incidents=incidents)
    wanted = {"cfg": cfg if state or incidents else None, "period": period}
    wanted = {name: value for name, value in wanted.items() if value is not None}
    for name in wanted:
        if name not in inspect.signature(job).parameters:
            raise SystemExit(f"this report can't be run for one {name}" if name == "period" else "this report takes neither a state nor stored incidents")
    return wanted


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m wreckon", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?", help="report name, for example county_rates")
    parser.add_argument("--data", help="folder holding the landed tables")
    parser.add_argument("--out", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--state", help="report this state, for example TX")
    parser.add_argument("--period", help="one year, or all years as 2016-2019")
    parser.add_argument("--county", help="keep only this county's rows; ranks stay those among all counties")
    parser.add_argument("--incidents", help="read this stored incident table instead of preparing the raw feed")
    parser.add_argument("--list", action="store_true", help="list the report names")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(report_names()))
        return 0
    if not args.report or not args.data:
        parser.error("a report name and --data are required")
    job = find_job(args.report)
    chosen = chosen_arguments(job, args.state, args.period, args.incidents)
    from wreckon.session import build_session

    spark = build_session()
    df = job(spark, args.data, **chosen)
    if args.county:
        if "county" not in df.columns:
            raise SystemExit("this report has no rows by county")
        df = df.where(df["county"] == args.county)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        df.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
