"""CLI entry point: ``python -m lakemart --help``."""

import sys

from lakemart.cli import main

if __name__ == "__main__":
    sys.exit(main())
