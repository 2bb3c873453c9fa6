"""Run one corpus operator on a data directory: ``python -m curbcount.llm NAME DATA OUTPUT``."""

import argparse

from curbcount.llm.queries import all_queries
from curbcount.session import build_session
from curbcount.sources.workspace import staging_scope


def main() -> None:
    """Write the named query's result as Parquet and clean up its intermediate files."""
    parser = argparse.ArgumentParser(prog="python -m curbcount.llm")
    parser.add_argument("name", choices=all_queries())
    parser.add_argument("data", help="the folder of input tables")
    parser.add_argument("output", help="a new folder for the result")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    options = parser.parse_args()
    with staging_scope(spark := build_session(options.master)):
        all_queries()[options.name](spark, options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
