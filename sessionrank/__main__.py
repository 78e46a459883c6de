"""Command line: run the leaderboard, conversion and generation jobs on Spark.

    python -m sessionrank top-users --input PATH --source csv --n 50 --platform iOS --output OUT
    python -m sessionrank convert --input PATH --source lines --output STORE
    python -m sessionrank generate --rows 1000000 --users 100 --output CSV_FOLDER

Submit it with ``spark-submit -m``-style launchers or run it locally; the
session comes from ``SparkSession.builder`` with this package's defaults.
"""

from __future__ import annotations

import argparse
import sys

from sessionrank.operators import cleaning, ranking, sessions, synthetic
from sessionrank.plans import files, landing
from sessionrank.plans.store import store_leaderboard
from sessionrank.session import build_session
from sessionrank.sinks import writers
from sessionrank.sources import landing as L
from sessionrank.sources.tables import read_activity, read_lines, read_store

SOURCES = ("activity", "store", "lines", "csv")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sessionrank", description=__doc__.split("\n\n")[0])
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)

    top = sub.add_parser("top-users", help="top N users per platform by distinct sessions")
    top.add_argument("--input", required=True, help="table, store folder, line table or CSV folder")
    top.add_argument("--source", choices=SOURCES, default="csv")
    top.add_argument("--n", type=int, default=3)
    top.add_argument("--platform", action="append", help="limit to a platform (repeatable)")
    top.add_argument("--output", required=True, help="folder for the one-file CSV result")

    convert = sub.add_parser("convert", help="CSV to the platform-partitioned Parquet store")
    convert.add_argument("--input", required=True)
    convert.add_argument("--source", choices=("lines", "csv"), default="csv")
    convert.add_argument("--output", required=True)
    convert.add_argument("--no-cast", action="store_true", help="keep activity_time as text (csv source)")
    convert.add_argument("--no-filter", action="store_true", help="keep sentinel rows (csv source)")

    generate = sub.add_parser("generate", help="write a synthetic activity data set as CSV")
    generate.add_argument("--rows", type=int, default=1_000_000)
    generate.add_argument("--users", type=int, default=100)
    generate.add_argument("--seed", type=int, default=42)
    generate.add_argument("--output", required=True)
    return parser


def _top_users(spark, args) -> None:
    if args.source == "csv":
        files.top_users_from_csv(spark, args.input, args.n, "infer", args.platform, args.output)
        return
    if args.source == "store":
        top = store_leaderboard(read_store(spark, args.input, args.platform), args.n)
    elif args.source == "lines":
        rows = cleaning.select_platforms(L.well_formed(L.parse_lines(read_lines(spark, args.input))), args.platform)
        top = landing.csv_leaderboard(rows, args.n)
    else:
        keys = cleaning.select_platforms(cleaning.drop_unused_columns(read_activity(spark, args.input)), args.platform)
        top = ranking.top_n_per_group(sessions.session_counts(cleaning.clean(keys)), args.n)
    writers.write_result_csv(top, args.output, ranking.result_order(top))


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(args.master)
    if args.command == "top-users":
        _top_users(spark, args)
    elif args.command == "convert":
        if args.source == "lines":
            writers.write_store(landing.converted_rows(L.parse_lines(read_lines(spark, args.input))), args.output)
        else:
            files.convert_csv_files(spark, args.input, args.output, not args.no_cast, not args.no_filter)
    else:
        writers.write_csv(synthetic.generate_activity(spark, args.rows, args.users, args.seed), args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
