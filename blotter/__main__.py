"""Run one job from the command line.

    python -m blotter JOB --source TABLES [--output FOLDER] [--since "YYYY-MM-DD HH:MM:SS"] [--show N]
    python -m blotter stream NAME --landing FOLDER --checkpoint FOLDER --output FOLDER [--keep-running]
    python -m blotter list

Jobs that write files take --output; every job prints its first rows with
--show. Spark settings come from spark-submit or the environment as usual.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from blotter.plans import (
    areas,
    arrest_model,
    csv_reports,
    estimates,
    history,
    hot_spots,
    legacy_reports,
    linkage,
    loading,
    periods,
    records_reports,
    saved_counts,
    series,
    spelling,
    text_reports,
    versions,
)

MODULES = [legacy_reports, csv_reports, records_reports, saved_counts, loading, versions, estimates, spelling, arrest_model, text_reports, history, hot_spots, periods, series, linkage, areas]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = inspect.signature(fn).parameters
            required = [p for p, v in params.items() if v.default is inspect.Parameter.empty]
            if required in (["spark", "source"], ["spark", "path"], ["spark", "root"]):
                found[name] = fn
    return found


def streams() -> dict:
    from blotter.streaming import bursts, jobs as stream_jobs

    prefix = "start_"
    return {
        name[len(prefix):]: fn
        for module in (stream_jobs, bursts)
        for name, fn in inspect.getmembers(module, inspect.isfunction)
        if name.startswith(prefix)
    }


def run_stream(argv: list[str]) -> int:
    parser = argparse.ArgumentParser(prog="blotter stream", description="Start a streaming job")
    parser.add_argument("name", choices=sorted(streams()))
    parser.add_argument("--landing", required=True, help="folder the landed files arrive in")
    parser.add_argument("--checkpoint", required=True, help="folder for the stream's progress")
    parser.add_argument("--output", required=True, help="output folder")
    parser.add_argument("--keep-running", action="store_true", help="keep polling instead of stopping when caught up")
    args = parser.parse_args(argv)
    from blotter.session import build_session

    spark = build_session(f"blotter-stream-{args.name}")
    started = streams()[args.name](spark, args.landing, args.checkpoint, args.output, available_now=not args.keep_running)
    for query in started if isinstance(started, list) else [started]:
        query.awaitTermination()
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["stream"]:
        return run_stream(argv[1:])
    parser = argparse.ArgumentParser(prog="blotter", description="Incident report jobs on Spark")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("--source", help="folder holding the Parquet tables; for jobs over text, the text file or folder")
    parser.add_argument("--output", help="output folder, for jobs that write")
    parser.add_argument("--since", help="UTC cutoff for incremental jobs")
    parser.add_argument("--on-bad-date", choices=["keep_aside", "error"], help="what the year report does with a date without a year")
    parser.add_argument("--old-reading", action="store_true", help="load a text export as the old jobs read it: every comma splits, header lines stay")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        for name in sorted(registry):
            print(name)
        for name in sorted(streams()):
            print(f"stream {name}")
        return 0
    if args.job not in registry or not args.source:
        parser.error("unknown job or missing --source; try 'list'")
    from blotter.session import build_session

    spark = build_session(f"blotter-{args.job}")
    fn = registry[args.job]
    kwargs = {}
    params = inspect.signature(fn).parameters
    if args.output and "output" in params:
        kwargs["output"] = args.output
    if args.since and "since" in params:
        kwargs["since"] = args.since
    if args.on_bad_date and "on_bad_date" in params:
        kwargs["on_bad_date"] = args.on_bad_date
    if args.old_reading and "quoted" in params:
        kwargs |= {"quoted": False, "header": False}
    result = fn(spark, args.source, **kwargs)
    if "output" not in kwargs:  # what was written needs no second run
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
