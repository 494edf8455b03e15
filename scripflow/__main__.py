"""CLI entry point for `python -m scripflow` and spark-submit."""

import sys

from scripflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
