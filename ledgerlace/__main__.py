"""Entry point for ``python -m ledgerlace`` and for spark-submit."""

import sys

from ledgerlace.cli import main

if __name__ == "__main__":
    sys.exit(main())
