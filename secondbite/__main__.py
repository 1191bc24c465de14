"""CLI entry point: ``python -m secondbite`` or ``spark-submit secondbite/__main__.py``."""

import sys

from secondbite.cli import main

if __name__ == "__main__":
    sys.exit(main())
