"""CLI entry point: run `python -m oncostage` or pass this file to `spark-submit`."""

import sys

from oncostage.cli import main

if __name__ == "__main__":
    sys.exit(main())
