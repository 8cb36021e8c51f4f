"""Run a named job from the command line.

    python -m millrace list
    python -m millrace run JOB TABLES_DIR [--out PATH] [--show N] [--master URL]

``run`` computes the job over the tables in TABLES_DIR and either writes the
result as Parquet to PATH or prints its first N rows.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from millrace.plans import cell_jobs, feed_jobs, graph_jobs, log_jobs, model_jobs, people_jobs, stream_jobs, text_jobs

MODULES = (text_jobs, log_jobs, people_jobs, feed_jobs, cell_jobs, graph_jobs, model_jobs, stream_jobs)


def jobs() -> dict:
    """Every public ``job(spark, tables_dir)`` function of the plans modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="millrace")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--master", default=None, help="Spark master (default: the launcher's)")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            summary = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:28s} {summary}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'python -m millrace list'")
    from millrace.session import build_session

    spark = build_session(args.master) if args.master else build_session()
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
