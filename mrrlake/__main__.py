"""Command line: run one query over a folder of input tables.

    python -m mrrlake list
    python -m mrrlake run <query> <data_dir> [--out <folder>] [--show N]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet to that (new) folder. Spark settings come from the usual places (spark-submit,
spark-defaults.conf); on a cluster set ``spark.checkpoint.dir`` to a shared
folder, where publishing queries write their tables.
"""

from __future__ import annotations

import argparse

from mrrlake.queries.catalog import all_queries
from mrrlake.session import session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="mrrlake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query")
    run.add_argument("data_dir")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    queries = all_queries()
    if args.command == "list":
        for name, fn in queries.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    spark = session(f"mrrlake-{args.query}")
    df = queries[args.query](spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
