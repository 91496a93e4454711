"""Apply one corpus operator to the tables of a data folder, and write its result as a new Parquet table."""

from argparse import ArgumentParser
from collections.abc import Sequence

from gatetake.llm.queries import QUERIES
from gatetake.session import build_session
from gatetake.storage.scratch import release_scratch


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="gatetake.llm", description=__doc__)
    parser.add_argument("name", choices=sorted(QUERIES))
    parser.add_argument(
        "data", help="folder with documents.parquet and the other tables"
    )
    parser.add_argument("target", help="folder to create for the result")
    parser.add_argument(
        "--master", help="Spark master URL, where spark-submit does not set one"
    )
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    try:
        QUERIES[args.name](spark, args.data).write.parquet(args.target)
    finally:
        release_scratch(spark)


if __name__ == "__main__":
    main()
