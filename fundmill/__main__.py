"""Entry point for ``python -m fundmill`` and for ``spark-submit``."""

import sys

from fundmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
