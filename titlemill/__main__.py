"""CLI entry point for ``python -m titlemill`` and ``spark-submit``."""

import sys

from titlemill.cli import main

if __name__ == "__main__":
    sys.exit(main())
