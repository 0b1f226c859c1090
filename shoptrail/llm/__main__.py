"""Command-line interface: ``python -m shoptrail.llm <job> <source> [options]``."""

from shoptrail import cli
from shoptrail.llm import jobs

JOBS = cli.discover_jobs(jobs)

if __name__ == "__main__":
    cli.main(jobs=JOBS)
