"""CLI entry point for ``python -m quotemill`` and ``spark-submit``."""

import sys

from quotemill.cli import main

if __name__ == "__main__":
    sys.exit(main())
