"""CLI entry point for ``python -m docklens`` and ``spark-submit docklens/__main__.py``."""

import sys

from docklens.cli import main

if __name__ == "__main__":
    sys.exit(main())
