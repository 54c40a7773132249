"""CLI entry point for ``python -m hemline`` and ``spark-submit``."""

import sys

from hemline.cli import main

if __name__ == "__main__":
    sys.exit(main())
