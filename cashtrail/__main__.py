"""Command line: run queries over a folder of extracts.

    spark-submit -m cashtrail SOURCE_DIR full_refresh_run
    python -m cashtrail SOURCE_DIR exception_detection case_top25 --output s3://bucket/results

Each query's result is shown (``--show`` rows) or, with ``--output``, written
as Parquet to ``<output>/<query>`` (a new folder; an existing one is an error).
Session settings come from spark-submit / spark-defaults as usual.
"""

from __future__ import annotations

import argparse
import inspect

from cashtrail.plans import jobs


def available_queries() -> dict:
    out = {}
    for name, f in vars(jobs).items():
        if name.startswith("_") or not callable(f) or getattr(f, "__module__", "") != jobs.__name__:
            continue
        if list(inspect.signature(f).parameters)[:2] == ["spark", "source_dir"]:
            out[name] = f
    return out


def main(argv: list[str] | None = None) -> None:
    queries = available_queries()
    parser = argparse.ArgumentParser(prog="cashtrail", description="Order-to-cash exception analytics")
    parser.add_argument("source_dir", help="folder with raw_<table>.parquet extracts and case_updates.parquet")
    parser.add_argument("queries", nargs="+", choices=sorted(queries), metavar="QUERY",
                        help="query names: " + ", ".join(sorted(queries)))
    parser.add_argument("--output", help="write each result as Parquet under this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName("cashtrail").getOrCreate()
    for name in args.queries:
        result = queries[name](spark, args.source_dir)
        if args.output:
            result.write.mode("errorifexists").parquet(f"{args.output.rstrip('/')}/{name}")
        else:
            print(f"== {name}")
            result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
