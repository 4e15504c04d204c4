"""Run one job from the command line and store its result.

    python -m faultline <job> <data_dir> <output_path> [--master local[8]]
    python -m faultline search_page <data_dir> <output_path> --keyword K --brand B --page 2
    python -m faultline analyse_csv <csv_folder> <output_path>
    python -m faultline ask <data_dir> <output_path> --sql "SELECT ..."
    python -m faultline --list

A job reads the landed tables under ``data_dir`` and its result is written to
``output_path``, a new folder, as Parquet. ``analyse_csv`` starts from raw CSV files
instead and writes the cleaned table and the six rollups; run again on the same
folder, it replaces them. ``ask`` answers one SQL query, given as text or with ``--sql-file``,
over ``complaints`` and the rollups, and saves the rows as CSV with a header line.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from faultline.jobs import JOBS
from faultline.plans.batch_run import analyse_csv
from faultline.plans.own_sql import save_answer
from faultline.session import build_session


def from_one(text: str) -> int:
    """A whole number of at least 1."""
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"must be a whole number of at least 1, not {text}")
    return int(text)


FILTERS = [("keyword", str, "text that the cases must hold"), ("brand", str, "brand of the cases"),
           ("status", str, "status of the cases"), ("page", from_one, "page of the list, from 1"),
           ("size", from_one, "cases on a page")]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="faultline", description="Run a faultline job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding one Parquet dataset per table")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    for name, kind, meaning in FILTERS:
        parser.add_argument(f"--{name}", type=kind, help=meaning)
    sql = parser.add_mutually_exclusive_group()
    sql.add_argument("--sql", help="query for ask")
    sql.add_argument("--sql-file", help="file that holds the query for ask")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in sorted(JOBS):
            doc = " ".join((JOBS[name].__doc__ or "").strip().split("\n\n")[0].split())
            print(f"{name}: {doc}" if doc else name)
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("job, data_dir and output are required")
    filters = {name: getattr(args, name) for name, *_ in FILTERS if getattr(args, name) is not None}
    job = {"analyse_csv": analyse_csv, "ask": save_answer}.get(args.job) or JOBS.get(args.job)
    if job is None:
        parser.error(f"unknown job {args.job!r}; see --list")
    unknown = filters.keys() - inspect.signature(job).parameters.keys()
    if unknown:
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    if (job is save_answer) != bool(args.sql or args.sql_file):
        parser.error("ask needs --sql or --sql-file; other jobs take neither")
    logging.basicConfig(level=logging.INFO)
    spark = build_session(args.master)
    if job is analyse_csv:
        analyse_csv(spark, args.data_dir, args.output)
    elif job is save_answer:
        query = args.sql or spark.read.text(args.sql_file, wholetext=True).first()[0]
        try:
            save_answer(spark, args.data_dir, query, args.output)
        except ValueError as wrong:
            parser.error(str(wrong))
    else:
        job(spark, args.data_dir, **filters).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
