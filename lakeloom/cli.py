"""Command line for the whole jobs.

    python -m lakeloom warehouse-load /data/bikeshare
    python -m lakeloom music-load-json /data/music --database music
    python -m lakeloom event-tables-csv /data/events/csv --output /lake/lookups
    python -m lakeloom report duration_by_weekday_hour /data/bikeshare

Table folders hold ``<table>.parquet`` datasets unless the job name says
otherwise.  Each job prints the small summary it returns.
"""

from __future__ import annotations

import argparse

from lakeloom.session import build_session


def _jobs():
    from lakeloom.plans import event_jobs, music_jobs, payroll, warehouse
    from lakeloom.plans.bikeshare import BikeshareStar
    from lakeloom.tables import read_table

    return {
        "warehouse-load": lambda s, a: warehouse.bikeshare_warehouse_load_query(s, a.input),
        "warehouse-load-csv": lambda s, a: warehouse.warehouse_pipeline(s, a.input, sep=a.sep),
        "external-export": lambda s, a: warehouse.bikeshare_external_export(
            s, BikeshareStar.from_folder(s, a.input), a.output),
        "medallion-load": lambda s, a: warehouse.bikeshare_medallion_load(s, warehouse._sources(s, a.input), a.output),
        "music-load": lambda s, a: music_jobs.music_star_load_query(s, a.input),
        "music-load-json": lambda s, a: music_jobs.music_pipeline(s, a.input, a.database or "music"),
        "event-tables": lambda s, a: event_jobs.event_query_tables_load(
            s, read_table(s, a.input, "event_rows"), a.output),
        "event-tables-csv": lambda s, a: event_jobs.event_tables_from_csv(s, a.input, a.output),
        "payroll-load": lambda s, a: payroll.payroll_integration_load_query(s, a.input),
    }


def _report(name: str):
    from lakeloom.plans import bikeshare_activity, bikeshare_checks, listening, payroll, reports

    for module in (reports, listening, bikeshare_activity, bikeshare_checks, payroll):
        fn = getattr(module, f"{name}_query", None)
        if fn is not None:
            return fn
    raise SystemExit(f"unknown report: {name}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="lakeloom", description="Run a lakeloom job or report.")
    parser.add_argument("job", help="a job name, or 'report'")
    parser.add_argument("args", nargs="+", help="input folder (for 'report': report name, then input folder)")
    parser.add_argument("--output", help="output folder for jobs that write files")
    parser.add_argument("--database", help="catalog database for the music load")
    parser.add_argument("--sep", default=",", help="field separator of headerless feeds")
    parser.add_argument("--rows", type=int, default=50, help="rows of the result to print")
    ns = parser.parse_args(argv)
    spark = build_session(app_name=f"lakeloom-{ns.job}")
    if ns.job == "report":
        name, ns.input = ns.args[0], ns.args[1]
        result = _report(name)(spark, ns.input)
    else:
        jobs = _jobs()
        if ns.job not in jobs:
            raise SystemExit(f"unknown job {ns.job}; one of: {', '.join(sorted(jobs))}")
        ns.input = ns.args[0]
        result = jobs[ns.job](spark, ns)
    result.show(ns.rows, truncate=False)


if __name__ == "__main__":
    main()
