"""CLI entry point for `python -m barograph` and `spark-submit barograph/__main__.py`."""

import sys

from barograph.cli import main

if __name__ == "__main__":
    sys.exit(main())
