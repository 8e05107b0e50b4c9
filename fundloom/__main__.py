"""Entry point for ``python -m fundloom`` and for ``spark-submit``."""

import sys

from fundloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
