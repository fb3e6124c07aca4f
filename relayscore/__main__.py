"""Run one named query over a table folder and write its result.

    python -m relayscore QUERY TABLE_FOLDER OUTPUT [--format parquet|json|csv] [--master local[*]]
    python -m relayscore --list

The result is written in full to OUTPUT, which must not exist yet. Queries
that keep state (sinks, checkpoints, models) put it under the session's
spark.checkpoint.dir.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from relayscore.plans import catalog


def named_queries() -> dict:
    """Public functions of the catalog that take (spark, folder)."""
    found = {}
    for name, fn in inspect.getmembers(catalog, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != catalog.__name__:
            continue
        params = list(inspect.signature(fn).parameters.values())
        named = [p.name for p in params[:2]] == ["spark", "folder"]
        if named and all(p.default is not inspect.Parameter.empty for p in params[2:]):
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="relayscore", description="Run a named query over a folder of tables.")
    parser.add_argument("query", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the query names")
    args = parser.parse_args(argv)
    queries = named_queries()
    if args.list:
        for name, fn in sorted(queries.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.query and args.tables and args.output):
        parser.error("QUERY, TABLE_FOLDER and OUTPUT are required")
    if args.query not in queries:
        parser.error(f"unknown query {args.query!r}; see --list")
    from relayscore.session import build_session

    spark = build_session(f"relayscore-{args.query}", args.master)
    result = queries[args.query](spark, args.tables)
    result.write.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
