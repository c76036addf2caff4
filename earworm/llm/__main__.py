"""Run one of the corpus queries over a folder of tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from earworm.llm.queries import QUERIES
from earworm.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m earworm.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:<22}{query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query",
        choices=queries_by_name,
        metavar="QUERY",
        help="one of the queries below",
    )
    parser.add_argument("--data", required=True, help="the folder of the input tables")
    parser.add_argument("--result", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    queries_by_name[args.query](start_session({}), args.data).write.parquet(args.result)


if __name__ == "__main__":
    main()
