"""Run one named query over a folder of tables and write its result.

Usage::

    python -m tessera MODULE.QUERY TABLES_DIR OUT_DIR [--format parquet|json|csv]

``MODULE`` is one of the query modules in ``tessera.plans``
(``degree_queries``, ``run_queries``, ``camera_queries``, ``traffic_queries``,
``stream_queries``, ``graph_queries``) and ``QUERY`` one of its functions of
``(spark, tables_dir)``, for example ``traffic_queries.daily_peak_sensor``.
The session comes from ``spark-submit`` or the local defaults; job folders go
under its ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

MODULES = ("degree_queries", "run_queries", "camera_queries", "traffic_queries", "stream_queries", "graph_queries")


def resolve(name: str):
    module, _, query = name.partition(".")
    if module not in MODULES or not query or query.startswith("_"):
        raise SystemExit(f"unknown query {name!r}; expected MODULE.QUERY with MODULE one of {', '.join(MODULES)}")
    fn = getattr(importlib.import_module(f"tessera.plans.{module}"), query, None)
    if not callable(fn):
        raise SystemExit(f"{module} has no query {query!r}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__.splitlines()[0])
    parser.add_argument("query", help="MODULE.QUERY, e.g. degree_queries.degree_distribution")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("out_dir", help="where the result is written")
    parser.add_argument("--format", default="parquet", choices=("parquet", "json", "csv"))
    args = parser.parse_args(argv)
    query = resolve(args.query)
    spark = SparkSession.builder.appName(f"tessera {args.query}").getOrCreate()
    writer = query(spark, args.tables_dir).write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", True)
    getattr(writer, args.format)(args.out_dir)


if __name__ == "__main__":
    main()
