"""Entry point for `python -m adweave` and for `spark-submit`."""

import sys

from adweave.cli import main

if __name__ == "__main__":
    sys.exit(main())
