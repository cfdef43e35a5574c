"""Write a corpus report as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from skyledger.llm import queries
from skyledger.session import build_session

REPORTS = {
    name: report for name, report in vars(queries).items() if name.endswith("_report")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="skyledger.llm", description=__doc__)
    parser.add_argument("report", choices=list(REPORTS))
    parser.add_argument(
        "data",
        help="a folder with documents.parquet and whatever else the report reads",
    )
    parser.add_argument("output", help="a new folder for the result")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    REPORTS[args.report](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
