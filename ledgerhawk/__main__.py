"""Entry point for ``python -m ledgerhawk`` and ``spark-submit``."""

import sys

from ledgerhawk.cli import main

if __name__ == "__main__":
    sys.exit(main())
