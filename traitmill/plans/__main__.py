"""``python -m traitmill.plans NAME DATA_DIR`` runs one plan and prints or writes its result."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from traitmill.plans.catalogue import discover_plans
from traitmill.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the plan specified on the command line."""
    plans = discover_plans()
    parser = ArgumentParser(
        "python -m traitmill.plans",
        description="Run one of the bank's ready-made plans.",
    )
    parser.add_argument(
        "name", choices=plans, metavar="NAME", help="one of: %(choices)s"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="folder with one <table>.parquet per input"
    )
    parser.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; else its first rows are shown",
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    args = parser.parse_args(argv)

    result = plans[args.name](spark or build_session(args.master), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
