"""Command-line entry point: ``python -m ledgerlace.llm JOB SOURCE [options]``."""

import sys

from ledgerlace.cli import main
from ledgerlace.jobs.catalog import discover_jobs
from ledgerlace.llm import jobs

if __name__ == "__main__":
    sys.exit(
        main(
            jobs=discover_jobs(jobs),
            purpose="Preparing text for training language models.",
        )
    )
