"""Run a corpus job from the command line and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from starforge.jobs import get_package_jobs
from starforge.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job from :mod:`starforge.llm.jobs`."""
    jobs = get_package_jobs("llm")
    parser = argparse.ArgumentParser(
        prog="python -m starforge.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        job_parser = subparsers.add_parser(name, help=inspect.getdoc(job))
        job_parser.add_argument(
            "--data", required=True, help="a folder of Parquet tables"
        )
        job_parser.add_argument(
            "--out", required=True, help="a new folder for the result"
        )
    args = parser.parse_args(argv)
    jobs[args.job](build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
