"""Run a ready-made query over a folder of tables from the command line.

    python -m trendline <query> <tables_dir> [--out PATH] [--rows N]

Without ``--out`` the first rows are printed; with it the result is written as
Parquet to ``PATH``.  ``python -m trendline --list`` names the queries.
"""

from __future__ import annotations

import argparse
import sys

from trendline.plans import dashboard, history, refresh, regions, requests, search_log, searches
from trendline.session import build_session

MODULES = (dashboard, regions, requests, refresh, search_log, searches, history)


def available() -> dict:
    """Query name -> function of ``(spark, tables_dir)``."""
    out = {}
    for module in MODULES:
        for name in getattr(module, "__dict__"):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and fn.__code__.co_varnames[:2] == ("spark", "tables_dir")):
                out[name] = fn
    return out


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="trendline", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    queries = available()
    if args.list or not args.query:
        print("\n".join(sorted(queries)))
        return 0
    if args.query not in queries or not args.tables_dir:
        parser.error(f"unknown query {args.query!r} or missing tables_dir")
    spark = build_session()
    df = queries[args.query](spark, args.tables_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
