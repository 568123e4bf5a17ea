"""CLI entry point for ``python -m meritflow`` and ``spark-submit``."""

import sys

from meritflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
