"""Run a corpus plan on a directory of tables and write the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from milepost.llm.plans import PLANS


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected plan."""
    plans_by_name = {plan.__name__: plan for plan in PLANS}
    parser = argparse.ArgumentParser(
        prog="python -m milepost.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}: {plan.__doc__}" for name, plan in plans_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("plan", choices=plans_by_name, metavar="plan")
    parser.add_argument(
        "folder", help="holds documents.parquet, and labels or embeddings alike"
    )
    parser.add_argument("output", help="a new folder for the result")
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    plans_by_name[options.plan](spark, options.folder).write.parquet(options.output)


if __name__ == "__main__":
    main()
