"""Run the order job end to end with spark-submit or ``python -m orderlake``.

    spark-submit -m orderlake --landing s3://bucket/landing_files --work s3://bucket/runs/2024-01-02
    spark-submit -m orderlake --csv-customers .../customers/ --csv-orders .../orders/ --work ...

``--landing`` names a Parquet landing table (file_name, dataset, content);
``--csv-customers`` / ``--csv-orders`` name folders of CSV export files.
The warehouse is a Parquet table under the work folder unless ``--jdbc-url``
and ``--jdbc-table`` are given (user and password from ``--jdbc-user`` and
the ``ORDERLAKE_JDBC_PASSWORD`` environment variable).
"""

from __future__ import annotations

import argparse
import logging
import os

from pyspark.sql import SparkSession

from orderlake.plans.pipeline import orders_etl_run
from orderlake.session import apply_recommended_conf
from orderlake.sources.csv_files import read_csv_files
from orderlake.sources.warehouse import JdbcTable, ParquetTable


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="orderlake", description=__doc__.splitlines()[0])
    parser.add_argument("--landing", help="Parquet landing table of CSV file texts")
    parser.add_argument("--csv-customers", help="folder of customers CSV export files")
    parser.add_argument("--csv-orders", help="folder of orders CSV export files")
    parser.add_argument("--work", required=True, help="output folder for this run")
    parser.add_argument("--jdbc-url")
    parser.add_argument("--jdbc-table")
    parser.add_argument("--jdbc-user")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName("orderlake").getOrCreate()
    apply_recommended_conf(spark)
    if args.landing:
        files = spark.read.parquet(args.landing)
    elif args.csv_customers and args.csv_orders:
        files = read_csv_files(spark, args.csv_customers, "customers").unionByName(
            read_csv_files(spark, args.csv_orders, "orders")
        )
    else:
        parser.error("give --landing, or both --csv-customers and --csv-orders")
    work = args.work.rstrip("/")
    if args.jdbc_url and args.jdbc_table:
        props = {"user": args.jdbc_user or "", "password": os.environ.get("ORDERLAKE_JDBC_PASSWORD", "")}
        warehouse = JdbcTable(args.jdbc_url, args.jdbc_table, props)
    else:
        warehouse = ParquetTable(f"{work}/warehouse")
    result = orders_etl_run(spark, files, work, warehouse, f"{work}/report")
    for stage, rows in result.stage_rows.items():
        print(f"{stage}\t{rows}")
    spark.stop()


if __name__ == "__main__":
    main()
