"""Command line: run one named job over a tables folder, or build the tables from raw logs.

    python -m evotrace.cli NAME TABLES_DIR [--out DIR] [--show N] [--master URL]
    python -m evotrace.cli ingest TABLES_DIR [--logs DIR] [--results DIR] [--monitor DIR]
    python -m evotrace.cli --list
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from evotrace.catalog import JOBS
from evotrace.operators.entries import LOG_ROOT
from evotrace.operators.points import MONITOR_ROOT
from evotrace.operators.readings import RESULTS_ROOT
from evotrace.session import build_session
from evotrace.sources.files import ingest_tree
from evotrace.sources.tables import CONSOLE_LINES, METRIC_LINES, POPULATION_LINES, table_path


def ingest(argv: list[str]) -> int:
    """Read raw log trees into the line tables of a tables folder."""
    parser = argparse.ArgumentParser(prog="evotrace ingest")
    parser.add_argument("tables", help="folder to hold the <table>.parquet outputs")
    parser.add_argument("--logs", help="root of the node console logs")
    parser.add_argument("--results", help="root of the per-population metric files")
    parser.add_argument("--monitor", help="root of the population monitor logs")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    owned = SparkSession.getActiveSession() is None
    spark = build_session(args.master)
    for root, name, glob, stored in ((args.logs, CONSOLE_LINES, "console.log*", LOG_ROOT),
                                     (args.results, METRIC_LINES, None, RESULTS_ROOT),
                                     (args.monitor, POPULATION_LINES, "console.log*", MONITOR_ROOT)):
        if root:
            ingest_tree(spark, root, table_path(args.tables, name), glob, stored_root=stored)
            print(f"{name}: {table_path(args.tables, name)}")
    if owned:
        spark.stop()
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] == "ingest":
        return ingest(argv[1:])
    parser = argparse.ArgumentParser(prog="evotrace", description=__doc__.splitlines()[0])
    parser.add_argument("name", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--mode", default="errorifexists",
                        help="save mode for --out (default: fail if the folder exists)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--checkpoint-dir", help="shared folder for stream state and lineage cuts")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    if args.list or not args.name:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.name not in JOBS or not args.tables:
        parser.error("give a known job name and a tables folder")
    owned = SparkSession.getActiveSession() is None
    spark = build_session(args.master, checkpoint_dir=args.checkpoint_dir)
    df = JOBS[args.name](spark, args.tables)
    if args.out:
        df.write.mode(args.mode).parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    if owned:  # a session the caller already had is left running
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
