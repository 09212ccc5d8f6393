"""Entry point for `python -m tartan` and spark-submit."""

import sys

from tartan.cli import main

if __name__ == "__main__":
    sys.exit(main())
