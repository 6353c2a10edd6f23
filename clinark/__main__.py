"""Command line: ``python -m clinark {clean,all,reports} --out DIR [--raw DIR] [options]``.

Runs the cleaning job (``clean``), the default job ending with the stored
wide table (``all``), or the reports on the wide table that ``all`` stored in
the same output folder (``reports``), in the active Spark session
(``spark-submit``) or a local one.  Prints the per-table row counts, the wide
table's row count, or the rows of each report.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from .plans import jobs
from .session import DEFAULT_CONF, ensure_checkpoint_dir


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName("clinark")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clinark", description=__doc__)
    parser.add_argument("job", choices=["clean", "all", "reports"])
    parser.add_argument("--raw", help="folder with <table>.parquet raw tables (not for reports)")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--workbooks", help="folder of condition workbooks to stage and clean")
    parser.add_argument("--csv", default="",
                        help="comma-separated raw tables to read from <raw>/<name>.csv instead of Parquet")
    parser.add_argument("--jdbc-url", help="database to publish the cleaned tables to")
    parser.add_argument("--jdbc-user")
    parser.add_argument("--jdbc-password")
    parser.add_argument("--jdbc-driver", help="JDBC driver class (default PostgreSQL)")
    parser.add_argument("--jdbc-connections", type=int, default=16, help="most connections to write a table with")
    parser.add_argument("--single-line-csv", action="store_true",
                        help="no CSV field holds a line break, so large files can be split")
    parser.add_argument("--no-csv", action="store_true", help="skip the CSV exports")
    args = parser.parse_args(argv)
    if args.job != "reports" and not args.raw:
        parser.error("--raw is needed")

    spark = _session()
    ensure_checkpoint_dir(spark)
    props = {k: v for k, v in (("user", args.jdbc_user), ("password", args.jdbc_password),
                                ("driver", args.jdbc_driver)) if v}
    csv_tables = tuple(t for t in args.csv.split(",") if t)
    common = dict(conditions_workbooks=args.workbooks, csv_tables=csv_tables, jdbc_url=args.jdbc_url,
                  jdbc_properties=props, csv_export=not args.no_csv, jdbc_connections=args.jdbc_connections,
                  csv_multi_line=not args.single_line_csv)
    if args.job == "clean":
        for row in jobs.run_cleaning(spark, args.raw, args.out, **common).collect():
            print(f"{row.table_name}\t{row.rows_read}\t{row.rows_written}")
    elif args.job == "reports":
        for row in jobs.run_reports(spark, args.out).groupBy("report").count().orderBy("report").collect():
            print(f"{row.report}\t{row['count']}")
    else:
        wide = jobs.run_all(spark, args.raw, args.out, **common)
        print(f"wide table rows\t{wide.count()}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
