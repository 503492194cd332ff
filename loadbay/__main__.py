"""CLI entry point. Run with ``python -m loadbay`` or pass this file to ``spark-submit``."""

import sys

from loadbay.cli import main

if __name__ == "__main__":
    sys.exit(main())
