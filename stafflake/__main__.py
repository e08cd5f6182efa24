"""CLI entry point: ``python -m stafflake --help``."""

import sys

from stafflake.cli import main

if __name__ == "__main__":
    sys.exit(main())
