"""Run a corpus operator with its production settings and write the result to <output>/<name>."""

import json
from argparse import ArgumentParser

from offerlake.llm import queries
from offerlake.queries.discovery import get_module_queries
from offerlake.session import build_session
from offerlake.sources.files import overwrite_table


def main() -> None:
    """Run the CLI in its own Spark session and print the number of rows written."""
    choices = get_module_queries(queries)
    parser = ArgumentParser("python -m offerlake.llm", description=__doc__)
    parser.add_argument("name", choices=sorted(choices))
    parser.add_argument(
        "--data",
        required=True,
        metavar="PATH",
        help="folder of tables, each called <name>.parquet",
    )
    parser.add_argument(
        "--output", required=True, metavar="PATH", help="folder for the result"
    )
    args = parser.parse_args()
    with build_session(f"offerlake {args.name}") as spark:
        print(
            json.dumps(
                {
                    args.name: overwrite_table(
                        choices[args.name](spark, args.data), args.output, args.name
                    ).count()
                }
            )
        )


if __name__ == "__main__":
    main()
