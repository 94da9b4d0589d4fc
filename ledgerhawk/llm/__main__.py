"""CLI entry point for the corpus jobs: ``python -m ledgerhawk.llm JOB DATA_DIR [options]``."""

import sys

from ledgerhawk.catalog import get_module_jobs
from ledgerhawk.cli import main
from ledgerhawk.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=get_module_jobs(jobs)))
