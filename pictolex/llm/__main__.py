"""Run one training-data query over a dataset folder and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pictolex.llm.queries import QUERIES
from pictolex.runtime import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(prog="python -m pictolex.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "data_dir", help="a folder with the tables, each as <name>.parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    spark = spark or build_session(f"pictolex {args.query}")
    queries_by_name[args.query](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
