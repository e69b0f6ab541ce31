"""Command-line interface: `python -m ladinglab.llm <query> <data_dir> <output_dir>`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ladinglab.llm import queries
from ladinglab.session import build_session
from ladinglab.sources.scratch import releasing_steps


@releasing_steps()
def main(argv: Sequence[str] | None = None) -> None:
    """Apply one corpus operator to its table, and write the result as Parquet."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: query for name, query in functions if query.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(prog="ladinglab.llm", description=main.__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("data_dir")
    parser.add_argument("output_dir", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    queries_by_name[args.query](spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
