"""Entry point for ``python -m quaywork`` and for ``spark-submit``."""

import sys

from quaywork.cli import main

if __name__ == "__main__":
    sys.exit(main())
