"""Apply one corpus operator to the input tables, and show or save its result."""

import argparse
import inspect
from collections.abc import Sequence

from blockflow.cli import parse_settings
from blockflow.llm import queries
from blockflow.runtime import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected query."""
    queries_by_name = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
    parser = argparse.ArgumentParser(prog="blockflow.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("--data-dir", required=True, help="folder of the input tables")
    parser.add_argument("--save", help="a new folder for the result as Parquet")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    options = parser.parse_args(argv)
    query = queries_by_name[options.query]
    kwargs = parse_settings(query, options.set)
    result_df = query(build_session(), options.data_dir, **kwargs)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
