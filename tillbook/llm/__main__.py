"""Run one corpus job and save its result: `python -m tillbook.llm JOB DATA_DIR OUTPUT`."""

import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from tillbook.errors import TillbookError
from tillbook.llm.queries import JOBS
from tillbook.session import build_session
from tillbook.storage.workspace import save


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and return its exit code: 0 on success, 1 on a `TillbookError`."""
    parser = ArgumentParser(
        prog="tillbook.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0].replace("%", "%%")
        )
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    try:
        save(JOBS[args.job](build_session(), args.data_dir), args.output)
    except TillbookError as error:
        print(f"Error: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
